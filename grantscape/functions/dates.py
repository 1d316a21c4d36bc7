"""Epoch-millisecond conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _local_ntz(ms: Column, tz: str) -> Column:
    utc = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def epoch_date(ms: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds as a ``yyyy-MM-dd`` string in ``tz``; null stays null."""
    return F.to_date(_local_ntz(ms, tz)).cast("string")


def epoch_year(ms: Column, tz: str = "UTC") -> Column:
    """Calendar year of epoch milliseconds in ``tz``; null stays null."""
    return F.year(_local_ntz(ms, tz))
