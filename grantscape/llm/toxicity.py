"""How toxic a text is, by cumulative-link ordinal regression on its words.

Grades run from 0 (clean) upwards.  One score, the sum of the weights of the words a
text holds, is compared with an ordered threshold for every grade, so all grades share
the weights: P(grade > k) = logistic(score - threshold_k).  A text's features are its
distinct words and their first four and six bytes, which also catch words with unseen endings;
an L1 penalty leaves weights on few of them, so long clean texts gather no score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from grantscape.llm.texts import ALPHANUMERIC, slices, span_hashes, text_bytes, word_spans

#: Labelled rows the model is fitted on, the first in order of their ids' hashes.
SAMPLE_ROWS = 8_000
#: Features, out of all in the sample, that may get a weight.
FEATURES = 4_000
#: Lengths of the word beginnings that count as features of their own.
STEM_BYTES = (4, 6)


@dataclass
class SeverityModel:
    keys: np.ndarray  # hashes of the features with a weight, ascending
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for every text and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -40, 40)))


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct feature of each text."""
    data, offsets = text_bytes(column)
    starts, ends, row = word_spans(data, offsets, ALPHANUMERIC)
    rows, keys = [row], [span_hashes(data, starts, ends)]
    for length in STEM_BYTES:
        long = ends - starts > length
        rows.append(row[long])
        keys.append(span_hashes(data, starts[long], starts[long] + length) ^ np.uint64(1))
    return np.concatenate(rows), np.concatenate(keys)


def _distinct(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    first = np.append(True, (row[1:] != row[:-1]) | (key[1:] != key[:-1])) if len(row) else np.zeros(0, bool)
    return row[first], key[first]


def _sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label_id: str, grade: str, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grades of the sampled texts, and row and hash of their features."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            row, key = _distinct(*_features(part.column("text")))
            cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_pydict({"grade": part.column("grade"), "keys": pa.array([key[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    graded = (labels.where(F.col(grade).isNotNull() & F.col(label_id).isNotNull()).groupBy(F.col(label_id).alias("id")).agg(F.max(grade).cast("int").alias("grade"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(graded), "id")  # at most ``rows`` small rows
    texts = texts.groupBy("id").agg(F.max("grade").alias("grade"), F.max("text").alias("text"))  # where ids repeat in docs, one text counts
    table = texts.select("grade", "text").mapInArrow(read, "grade int, keys binary").toArrow()
    keys = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
    grades = np.asarray(table.column("grade"), np.int64)
    return grades, np.repeat(np.arange(len(keys), dtype=np.int32), [len(x) for x in keys]), np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _telling(grades: np.ndarray, row: np.ndarray, key: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` features whose texts' grades differ most from the mean; row and number of each use."""
    keys, number = np.unique(key, return_inverse=True)
    seen = np.bincount(number, minlength=len(keys))
    excess = np.bincount(number, grades[row] - grades.mean(), len(keys)) / np.sqrt(seen)
    excess[seen < 3] = 0
    chosen = np.sort(np.argsort(-np.abs(excess), kind="stable")[:most])
    place = np.full(len(keys), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[number] >= 0
    return keys[chosen], row[used], place[number[used]]


def fit(grades: np.ndarray, row: np.ndarray, key: np.ndarray, features: int = FEATURES, penalty: float = 0.5, steps: int = 400) -> SeverityModel:
    """Fit weights and thresholds by accelerated proximal gradient steps; without two grades, nothing scores."""
    top = int(grades.max()) if len(grades) else 0
    if top == 0 or grades.min() == top:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(max(top, 1), 40.0))
    keys, row, column = _telling(grades, row, key, features)
    n = len(grades)
    per_text = np.bincount(row, minlength=n) + 1.0
    scale = np.bincount(column, per_text[row], len(keys)) / 4 + 1
    share = np.array([np.clip((grades > k).mean(), 1 / n, 1 - 1 / n) for k in range(top)])
    thresholds = np.log((1 - share) / share) + np.arange(top) * 1e-3
    weights = ahead = np.zeros(len(keys))
    momentum = 1.0
    for _ in range(steps):
        above = SeverityModel(keys, ahead, thresholds).above(np.bincount(row, ahead[column], n))
        padded = np.hstack((np.ones((n, 1)), above, np.zeros((n, 1))))
        low, high = padded[np.arange(n), grades], padded[np.arange(n), grades + 1]
        step = ahead + np.bincount(column, (1 - low - high)[row], len(keys)) / scale
        new = np.sign(step) * np.maximum(np.abs(step) - penalty / scale, 0)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / faster * (new - weights), new, faster
        gap = np.maximum(low - high, 1e-12)
        for k in range(top):
            slope = np.where(grades == k + 1, low * (1 - low), 0) - np.where(grades == k, high * (1 - high), 0)
            thresholds[k] -= (slope / gap).sum() / (per_text.mean() * (above[:, k] * (1 - above[:, k])).sum() + 1)
        thresholds = np.maximum.accumulate(thresholds + np.arange(top) * 1e-6)
    used = weights != 0
    return SeverityModel(keys[used], weights[used], thresholds)


def fit_severity(docs: DataFrame, labels: DataFrame, grade: str, doc_id: str = "doc_id", text: str = "text", label_id: str = "doc_id", rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Learn grades 0, 1, 2 ... from at most ``rows`` labelled documents.

    Labels without id, grade or document are left out; an id labelled twice counts with
    its higher grade.
    """
    return fit(*_sample(docs, labels, doc_id, text, label_id, grade, rows))


def fit_severity_from_flags(docs: DataFrame, labels: DataFrame, flag: str, doc_id: str = "doc_id", text: str = "text", label_id: str = "doc_id", rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Learn three grades where labels only say toxic or not.

    Texts flagged toxic are graded 1, or 2 if they hold more distinct telling words than
    the median flagged text.
    """
    flags, row, key = _sample(docs, labels, doc_id, text, label_id, flag, rows)
    flags = (flags > 0).astype(np.int64)
    rough = fit(flags, row, key)
    telling = np.isin(key, rough.keys[rough.weights > 0])
    held = np.bincount(row[telling], minlength=len(flags))
    middle = np.median(held[flags == 1]) if flags.any() else 0
    return fit(flags + ((flags == 1) & (held > middle)), row, key)


def _severity(column: pa.Array, model: SeverityModel) -> tuple[np.ndarray, np.ndarray]:
    """Expected grade, and chance of any grade above 0."""
    row, key = _features(column)
    if len(model.keys):
        filled = np.zeros(1 << 16, bool)
        filled[(model.keys >> np.uint64(48)).astype(np.int64)] = True
        maybe = filled[(key >> np.uint64(48)).astype(np.int64)]
        row, key = row[maybe], key[maybe]
        at = np.minimum(np.searchsorted(model.keys, key), len(model.keys) - 1)
        hit = model.keys[at] == key
        row, at = _distinct(row[hit], at[hit])
        score = np.bincount(row, model.weights[at], len(column))
    else:
        score = np.zeros(len(column))
    above = model.above(score)
    return above.sum(1), above[:, 0]


def score_severity(docs: DataFrame, model: SeverityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``severity`` (the expected grade) and ``toxic`` (a grade above 0 is likelier than not) of every row.

    Null and empty texts hold no words and score as such; repeated rows stay.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            severity, toxic = _severity(part.column("text"), model)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(severity), pa.array(toxic > 0.5)], ["doc_id", "severity", "toxic"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, severity double, toxic boolean")


def drop_toxic(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is more likely toxic than not."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, text)):
            yield part.filter(pa.array(_severity(part.column(text), model)[1] <= 0.5))

    return docs.mapInArrow(clean, docs.schema)
