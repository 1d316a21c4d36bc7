"""Where jobs keep intermediate and final tables.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``.
When a local session has none (a laptop, a test), the folder falls back to one under
the SQL warehouse and is registered as the checkpoint folder, so ``checkpoint()``
and written tables share one root.  Each job run writes under its own fresh
sub-folder, so a run never deletes what another run wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared work folder, registering a fallback if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_grantscape_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/grantscape/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    This cuts the lineage: a lost executor re-reads the written files instead of
    recomputing the plan, and several consumers share one computation.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder; keeps the output partitioning.

    The rows are cached while the checkpoint is written, so the plan runs once
    rather than once for the job and again for the checkpoint files; the cache
    is dropped as soon as the files exist.
    """
    from pyspark import StorageLevel

    shared_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist(blocking=False)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle parallelism, used to spread CPU-heavy per-document work."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(df: DataFrame, weight: Column, most: int) -> int:
    """How many partitions ``df`` needs for the sum of ``weight`` in each to stay near ``most``; at least the session's."""
    total = df.agg(F.sum(weight)).first()[0] or 0
    return max(shuffle_partitions(df.sparkSession), -(-int(total) // most))
