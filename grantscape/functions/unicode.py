"""Unicode normalisation, which Spark SQL has no built-in for.

A vectorised (Arrow-batched) pandas UDF applies NFC to a whole column batch;
it is the only Python step, and it runs inside the tasks that already hold
the rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda x: unicodedata.normalize("NFC", x) if isinstance(x, str) else None)


_nfc = pandas_udf(_nfc_batch, T.StringType())


def nfc(col: Column) -> Column:
    """``col`` in Unicode normal form C; null stays null."""
    return _nfc(col)
