"""Which fields the records of a crawl run have, and how that changes from run to run."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscape.operators.schemas import record_key_name
from grantscape.sources.pages import ALL_ENDPOINTS, fetch_facts, page_choice

_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array"}
_SUMMARY = pa.schema([("endpoint", pa.string()), ("run_id", pa.int64()), ("path", pa.string()), ("type", pa.string()), ("n", pa.int64())])


def _walk(value: object, path: str, found: set[tuple[str, str | None]]) -> None:
    """Adds the path and type of ``value`` and of all within it; a null has a path but no type."""
    if path:
        found.add((path, None))
        if value is not None:
            found.add((path, _TYPES[type(value)]))
    if isinstance(value, dict):
        for key, inner in value.items():
            _walk(inner, f"{path}.{key}" if path else key, found)
    elif isinstance(value, list):
        for inner in value:
            _walk(inner, f"{path}[]", found)


def field_summary(pages: DataFrame) -> DataFrame:
    """``(endpoint, run_id, path, type, n)``: how many records of a run have a path, with each type and (null) with any.

    Of every page the latest usable fetch counts.  Each task adds up its own pages, so what
    is shuffled grows with the number of distinct fields, not of records.
    """
    counted = page_choice(fetch_facts(pages)).select("endpoint", "run_id", "page", "fetched_at")
    bodies = pages.join(counted, ["endpoint", "run_id", "page", "fetched_at"], "left_semi").select("endpoint", "run_id", "body")
    keys = {endpoint: record_key_name(endpoint) for endpoint in ALL_ENDPOINTS}

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for endpoint, run, body in zip(*(batch.column(x).to_pylist() for x in ("endpoint", "run_id", "body"))):
                for record in json.loads(body, strict=False)[keys[endpoint]]:
                    if isinstance(record, dict):
                        found: set = set()
                        _walk(record, "", found)
                        total.update((endpoint, run, *x) for x in found)
                        total[endpoint, run, "", None] += 1  # the record itself, which may have no field
        rows = [(*x, n) for x, n in total.items()]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, _SUMMARY.types)], schema=_SUMMARY)

    parts = bodies.mapInArrow(summed, "endpoint string, run_id long, path string, type string, n long")
    return parts.groupBy("endpoint", "run_id", "path", "type").agg(F.sum("n").alias("n"))


def changed_fields(summary: DataFrame) -> DataFrame:
    """One row per endpoint, run and path of that run or the one before: ``n_records``, ``types`` and ``change``.

    ``change`` is first (no earlier run), new, missing, retyped (both runs have types, and
    others) or same.
    """
    fields = summary.groupBy("endpoint", "run_id", "path").agg(F.max(F.when(F.col("type").isNull(), F.col("n"))).alias("n"), F.array_sort(F.collect_set("type")).alias("types"))
    order = Window.partitionBy("endpoint").orderBy("run_id")
    runs = fields.select("endpoint", "run_id").distinct().select("endpoint", "run_id", F.lag("run_id").over(order).alias("before"), F.lead("run_id").over(order).alias("after"))
    known = fields.where("path != ''").join(runs, ["endpoint", "run_id"])
    own = known.select("endpoint", "run_id", "path", "n", "types", F.lit(None).cast("array<string>").alias("earlier"))
    last = known.where("after is not null").select("endpoint", F.col("after").alias("run_id"), "path", F.lit(None).cast("long").alias("n"), F.lit(None).cast("array<string>").alias("types"), F.col("types").alias("earlier"))
    both = own.union(last).groupBy("endpoint", "run_id", "path").agg(*(F.max(x).alias(x) for x in ("n", "types", "earlier"))).join(runs, ["endpoint", "run_id"])
    retyped = (F.size("types") > 0) & (F.size("earlier") > 0) & (F.col("types") != F.col("earlier"))
    change = (F.when(F.col("before").isNull(), "first").when(F.col("earlier").isNull(), "new").when(F.col("types").isNull(), "missing")
              .when(retyped, "retyped").otherwise("same"))
    return both.select("endpoint", "run_id", "path", F.coalesce("n", F.lit(0)).cast("long").alias("n_records"), F.coalesce("types", F.array().cast("array<string>")).alias("types"), change.alias("change"))
