"""Keyphrases by an outside language model, which encodes texts between two jobs.

The first job writes every distinct text and candidate phrase.  The model, wherever it runs,
turns each into a vector.  The second job ranks phrases by the vectors that come back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscape.operators.vectors import vector_size


def candidate_phrases(terms: DataFrame, max_len: int = 3) -> DataFrame:
    """Distinct ``(id, phrase)`` of 1 to ``max_len`` consecutive rows of ``(id, pos, lower)``."""
    order = Window.partitionBy("id").orderBy("pos")
    words = terms.select("id", *(F.lead("lower", k).over(order).alias(f"w{k}") for k in range(max_len)))
    grams = [F.when(F.col(f"w{n - 1}").isNotNull(), F.concat_ws(" ", *(f"w{k}" for k in range(n)))) for n in range(1, max_len + 1)]
    return words.select("id", F.explode(F.array(*grams)).alias("phrase")).where("phrase is not null").distinct()


def texts_to_encode(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every text of ``(id, text)`` and every phrase, each distinct one once."""
    return docs.select("text").union(phrases.select("phrase")).where("text is not null").distinct()


def closest_phrases(docs: DataFrame, phrases: DataFrame, encoded: DataFrame, k: int = 5) -> DataFrame:
    """``(id, keybert_keywords)``: each document's ``k`` phrases of greatest cosine to its text, ties in binary order.

    ``encoded`` holds a ``vector`` per ``text``.  All must be equally long, whatever that
    length is.  Scores are rounded to nine decimals, so they don't hang on the order of sums.
    """
    vector_size(encoded)
    # Each join hashes its side without phrase vectors, the smaller one: sorting would write all vectors to disk.
    hashed = lambda rows: rows.hint("shuffle_hash")
    own = encoded.join(hashed(docs), "text").select("id", F.col("vector").alias("whole"))
    # Phrases take the name ``text``: were it the other way round, all vectors would be shuffled again for them.
    pairs = encoded.join(hashed(phrases.withColumnRenamed("phrase", "text")), "text").join(hashed(own), "id").select("id", F.col("text").alias("phrase"), "vector", "whole")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 4096) for b in batches for at in range(0, b.num_rows, 4096)):
            a, b = (np.asarray(batch.column(x).flatten(), float).reshape(batch.num_rows, -1) for x in ("vector", "whole"))
            length = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
            score = np.divide((a * b).sum(axis=1), length, out=np.zeros(len(a)), where=length > 0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("phrase"), pa.array(score)], ["id", "phrase", "score"])

    scores = pairs.mapInArrow(scored, "id string, phrase string, score double").withColumn("score", F.round("score", 9))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.col("score").desc(), "phrase"))
    best = scores.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "phrase"))).alias("r")).select("id", F.col("r.phrase").alias("keybert_keywords"))
