"""Expressions over the API's nested records (wrapped lists, structs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_match(items: Column, field: str, value: str) -> Column:
    """The first element of ``items`` whose ``field`` equals ``value``; null if none.

    ``get`` is used rather than ``[0]`` so an empty match is null, not an error
    under ANSI mode.  A null array gives null.
    """
    return F.get(F.filter(items, lambda x: x[field] == F.lit(value)), 0)


def unwrap_prune(wrapper: Column, inner: str, fields: Sequence[str]) -> Column:
    """Unwrap ``wrapper.inner`` (a list of structs) keeping only ``fields`` of each item.

    A null wrapper or list stays null; an absent field is null.
    """
    return F.transform(wrapper.getField(inner), lambda x: F.struct(*[x[f].alias(f) for f in fields]))


def flatten_struct(df: DataFrame, struct_col: str, prefix: str, exclude: Sequence[str] = ()) -> list[Column]:
    """Columns lifting every field of ``struct_col`` to ``prefix + field``, minus ``exclude``."""
    field_names = df.schema[struct_col].dataType.fieldNames()
    return [F.col(struct_col)[f].alias(prefix + f) for f in field_names if f not in set(exclude)]
