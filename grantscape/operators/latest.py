"""Keeping the latest version of each record, and stacking parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Where a landed record sits in its crawl: run, result page, place on the page.
LANDING_ORDER = ("run_id", "page", "pos")


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Null keys form their own group.  ``max_by`` is a partial aggregate, so each
    map task keeps one row per key before the shuffle and a key with millions of
    versions never lands whole in one task.  Rows equal in ``order`` are copies,
    so ties need no further breaking.
    """
    cols = df.columns
    picked = df.groupBy(*[F.col(k) for k in keys]).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_latest")
    )
    # Key columns come straight from the grouping, so the result is known to be
    # hash-partitioned by them and later per-key work needs no new shuffle.
    return picked.select([F.col(c) if c in keys else F.col("_latest")[c].alias(c) for c in cols])


def union_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack parts by column name, keeping duplicates and null-filling absent columns."""
    if not parts:
        raise ValueError("union_parts needs at least one part")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
