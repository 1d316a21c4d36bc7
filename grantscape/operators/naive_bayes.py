"""Multi-label text classification from label evidence and per-label naive Bayes, as joins.

Two kinds of evidence score a document ``d`` for a label ``L``:

* name words -- the words of ``L``'s own name, as seen in the training rows,
  each weighted by how rare it is among label names (``log(#labels / #labels
  with the word)``), summed over the words present in ``d``;
* learned words -- for every term, the log-likelihood ratio of seeing it in a
  training document with ``L`` against one without it (Bernoulli naive Bayes
  with add-one smoothing, documents counted by label weight, kept where
  positive, and smaller the fewer documents of ``L`` hold it); the strongest one present in ``d`` counts, times
  ``learned_weight``.

A document takes every label scoring at least ``ratio`` times its best
positive score, ``ratio`` being chosen on the training documents to maximise
micro-averaged F1 (all candidate ratios are scored in one pass).  There are up to as many
scores as documents times labels, so tasks score a few documents at a time and keep only
the labels they take, or how many each ratio would take.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscape import storage
from grantscape.functions.text import word_tokens
from grantscape.operators import shared_words
from grantscape.operators.label_choice import RATIOS, best_ratio


@dataclass
class LabelModel:
    weights: DataFrame  # (label, term, kind, w); kind is "name" or "learned"
    learned_weight: float
    ratio: float

    def save(self, path: str) -> None:
        self.weights.write.parquet(f"{path}/weights")
        self.weights.sparkSession.createDataFrame(
            [(self.learned_weight, self.ratio)], "learned_weight double, ratio double").write.parquet(f"{path}/params")


def _numbered(weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(label, number)`` of every label, and what each term says for the numbers."""
    numbers = storage.checkpointed(weights.select("label").distinct().withColumn("number", F.monotonically_increasing_id()))
    of = lambda kind: F.when(F.col("kind") == kind, F.col("w")).otherwise(0.0).alias(kind)
    return numbers, weights.join(numbers, "label").select("term", "number", of("name"), of("learned"))


def _scores(entry: dict[str, np.ndarray], learned_weight: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, label number, score and share of the text's best score, for all texts and labels that share a word."""
    numbers, rank = np.unique(entry["number"], return_inverse=True)
    pair = entry["text"] * len(numbers) + rank
    order = np.argsort(pair, kind="stable")
    pair = pair[order]
    start = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
    score = np.add.reduceat(entry["name"][order], start) + learned_weight * np.maximum.reduceat(entry["learned"][order], start)
    text, number = pair[start] // len(numbers), numbers[pair[start] % len(numbers)]
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    best = np.repeat(np.maximum.reduceat(score, first), np.diff(np.r_[first, len(text)]))
    return text, number, score, score / best


def _texts(terms: DataFrame) -> DataFrame:
    """``(doc, terms)`` of ``(doc, term)`` rows, each term once."""
    dealt = terms.select("doc", "term").repartition(storage.shuffle_partitions(terms.sparkSession), "doc")
    return dealt.groupBy("doc").agg(F.collect_set("term").alias("terms"))


def name_weights(label_names: DataFrame) -> DataFrame:
    """``(label, term, kind, w)`` from ``(label, name)``: each name word weighted by its rarity among labels."""
    words = label_names.select("label", F.explode(word_tokens(F.col("name"))).alias("term")).distinct()
    n_labels = label_names.select("label").distinct().count()
    per_word = words.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return words.join(per_word, "term").select(
        "label", "term", F.lit("name").alias("kind"), F.log(F.lit(n_labels) / F.col("n")).alias("w")).filter(
        F.col("w") > 0)


def train(terms: DataFrame, labels: DataFrame, label_names: DataFrame | None = None,
          learned_weight: float = 0.5) -> LabelModel:
    """Fit on ``terms`` ``(doc, term, ...)``, ``labels`` ``(doc, label, weight)`` and optional ``(label, name)``."""
    # A label's documents count by their weight (1 for plain labels, the
    # topic share for weighted ones).
    lab = labels.groupBy("doc", "label").agg(F.least(F.sum("weight"), F.lit(1.0)).alias("weight"))
    own = lab.groupBy("doc").agg(F.collect_list(F.struct("label", "weight")).alias("own"))
    n = own.count()
    texts = storage.checkpointed(_texts(terms).join(own, "doc"))
    df_t = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_l = lab.groupBy("label").agg(F.sum("weight").alias("n_l"))
    df_lt = texts.select("terms", F.explode("own").alias("o")).select("o.*", F.explode("terms").alias("term")).groupBy("label", "term").agg(F.sum("weight").alias("df_l"))
    j = df_lt.join(df_t, "term").join(n_l, "label")
    p_with = (F.col("df_l") + 1) / (F.col("n_l") + 2)
    p_without = (F.col("df") - F.col("df_l") + 1) / (F.lit(n) - F.col("n_l") + 2)
    sure = F.pow(F.col("df_l") / (F.col("df_l") + 1), 2)  # words seen with a label once or twice say little
    weights = j.select("label", "term", F.lit("learned").alias("kind"), (F.log(p_with / p_without) * sure).alias("w")).filter(
        F.col("w") > 0)
    if label_names is not None:
        weights = weights.unionByName(name_weights(label_names))
    weights = storage.checkpointed(weights)
    numbers, entries = _numbered(weights)
    true = lab.join(numbers, "label").groupBy("doc").agg(F.collect_list("number").alias("true"))

    def counted(parts) -> Iterator[pa.RecordBatch]:
        """How many labels each ratio takes, and how many of them are true."""
        for docs, entry in parts:
            text, number, score, share = _scores(entry, learned_weight)
            lists = docs.column("true").combine_chunks()
            known = set(zip(np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()).tolist(), lists.flatten().to_pylist()))
            right = np.fromiter((x in known for x in zip(text.tolist(), number.tolist())), bool, len(text))
            taken = [(score > 0) & (share >= r) for r in RATIOS]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (list(RATIOS), [int(x.sum()) for x in taken], [int((x & right).sum()) for x in taken])], ["ratio", "n", "hits"])

    found = shared_words.compare(texts.select("doc", "terms").join(true, "doc", "left"), entries, counted, "ratio double, n long, hits long")
    counts = {r.ratio: (r.n, r.hits) for r in found.groupBy("ratio").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).collect()}  # a row per ratio
    return LabelModel(weights, learned_weight, best_ratio(counts, lab.count()))


def predict(model: LabelModel, terms: DataFrame) -> DataFrame:
    """``(doc, label, score)`` chosen for every document in ``terms``."""
    numbers, entries = _numbered(model.weights)
    learned_weight, ratio = model.learned_weight, model.ratio

    def picked(parts) -> Iterator[pa.RecordBatch]:
        for docs, entry in parts:
            text, number, score, share = _scores(entry, learned_weight)
            kept = (score > 0) & (share >= ratio)
            yield pa.RecordBatch.from_arrays([docs.column("doc").combine_chunks().take(pa.array(text[kept])), pa.array(number[kept]), pa.array(score[kept])], ["doc", "number", "score"])

    kind = terms.schema["doc"].dataType.simpleString()
    found = shared_words.compare(_texts(terms), entries, picked, f"doc {kind}, number long, score double")
    return found.join(numbers, "number").select("doc", "label", "score")
