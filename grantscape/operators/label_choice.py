"""Choosing labels by their scores: parts that text classifiers share.

A document takes every label scoring at least ``ratio`` times its best score, the ratio
being chosen on the training documents to maximise micro-averaged F1 over a fixed grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATIOS = (1.0, 0.95, 0.9, 0.85, 0.8, 0.75, 0.7, 0.6, 0.5)


def doc_terms(docs: DataFrame, stops: DataFrame) -> DataFrame:
    """``(doc, term, tf)`` from ``(doc, text)``: lower-cased word tokens of 2+ characters, minus stop words."""
    from grantscape.functions.text import word_tokens

    t = docs.select("doc", F.explode(word_tokens(F.col("text"))).alias("term")).filter(F.length("term") >= 2)
    t = t.join(stops.select(F.col("term").alias("_s")), F.col("term") == F.col("_s"), "left_anti")
    return t.groupBy("doc", "term").agg(F.count(F.lit(1)).alias("tf"))


def best_ratio(counts: dict[float, tuple[int, int]], n_true: int) -> float:
    """The ratio of ``RATIOS`` with the best micro-F1, from how many labels each takes and how many of these are true."""
    f1 = lambda n, hits: 2 * hits / max(n + n_true, 1)
    return max(RATIOS, key=lambda r: f1(*counts.get(r, (0, 0))))
