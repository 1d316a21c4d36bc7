"""Reading the landed Parquet tables by name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    Only the columns a job selects are read (Catalyst prunes the scan), and
    filters on plain columns are pushed into the Parquet reader.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_if_there(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a stored Parquet table; a table that has not been written yet is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    Dictionary tables (stop lists, aliases, term vectors, taxonomy topics) are
    small by nature, but their size is checked, never assumed: above the limit
    the table is joined by shuffle like any other.
    """
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
