"""Cutting an ordered table into consecutive fixed-size batches.

The 0-based index of a row in a global order is found without a global window:
the table is range-partitioned and sorted, each row gets its place inside its
partition, and a tiny table of per-partition counts (one row per partition)
gives each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscape import storage

_LOW_BITS = (1 << 33) - 1


def with_row_index(df: DataFrame, order_col: str, index_col: str = "row_index") -> DataFrame:
    """Add the 0-based index of each row in ascending ``order_col`` order."""
    ordered = df.orderBy(F.col(order_col).asc()).withColumn("_mid", F.monotonically_increasing_id())
    ordered = storage.checkpointed(ordered)
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    j = ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return j.withColumn(index_col, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).drop(
        "_part", "_offset", "_mid")


def assign_batches(df: DataFrame, order_col: str, size: int = 100) -> DataFrame:
    """Add ``batch``: ``s`` followed by ``row_index div size`` in ``order_col`` order."""
    idx = with_row_index(df, order_col)
    return idx.withColumn("batch", F.concat(F.lit("s"), F.floor(F.col("row_index") / size).cast("string"))).drop(
        "row_index")


def write_batches(df: DataFrame, path: str) -> None:
    """Write each batch as its own Parquet partition, replacing those batches if present."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))
