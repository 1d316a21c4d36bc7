"""Idempotent micro-batch upserts into a versioned Parquet table.

Every attempt at a micro-batch writes a new folder ``batch_id=<id>/attempt=<uuid>``;
nothing is ever overwritten or deleted.  Spark's commit protocol makes an
attempt's files visible only when it completes, and a replayed batch carries
the same rows, so readers keep exactly one attempt per batch id.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscape.operators.latest import latest_by_key
from grantscape.storage import materialize, new_run_dir


def attempt_path(path: str, batch_id: int) -> str:
    """A fresh folder for one attempt at micro-batch ``batch_id``."""
    return f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch attempt to its own folder under ``path``.

    A ``transform`` may read the batch several times: it gets the batch as a written table, as
    each reading would otherwise go through the source and all state again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if transform is not None:
            batch = transform(materialize(batch, new_run_dir(batch.sparkSession, "stream_batches")))
        batch.write.mode("errorifexists").parquet(attempt_path(path, batch_id))

    return write


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All written rows, one completed attempt per micro-batch (``attempt`` column dropped)."""
    rows = spark.read.parquet(path)
    # One small row per micro-batch; partition values alone, so no rows are moved.
    chosen = rows.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Latest version of every key across all written batches."""
    return latest_by_key(read_versions(spark, path), list(keys), order=tuple(order))


def run_available(query_builder) -> None:
    """Start a query with ``trigger(availableNow=True)`` and wait until it has processed all input."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def state_latest(stream: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Streaming aggregate keeping, per key, the row with the greatest ``order`` (state-store backed)."""
    cols = stream.columns
    agg = stream.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_latest"))
    return agg.select([F.col(k) if k in keys else F.col("_latest")[k].alias(k) for k in cols])
