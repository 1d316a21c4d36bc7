"""Binary files written and read by Spark's own file sources.

Spark commits the files, so a lost executor or a repeated task leaves no trace, and any
file system that Spark knows can hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def write_binary_files(files: DataFrame, path: str, ending: bytes) -> None:
    """Write each row of the one binary column of ``files`` as a file under ``path``.

    All files must end in the same bytes, ``ending``, and rows hold what comes before.  The
    text writer puts out a row's bytes and then the line separator: with one row a file
    and ``ending`` as separator, each file is exact to the byte.
    """
    text = files.select(F.col(files.columns[0]).cast("string"))
    text.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", ending.decode("latin-1")).text(path)


def read_binary_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """``path``, ``length`` and ``content`` of the files under ``path`` whose names fit ``pattern``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
