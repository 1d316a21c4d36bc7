"""Log probability of texts under a context tree of bytes.

Every byte is eight binary decisions.  For each decision the contexts of 0 to DEPTH
preceding bytes each hold a Krichevsky-Trofimov estimate, and context-tree weighting
mixes the estimates of all depths: a context's weight is the probability it gives to the
training text, against that of all longer contexts below it.

The tree is learned from counts of byte strings (context and next byte), summed by
Spark over all texts.  Tasks weigh the tree in parts whose contexts end alike; only its top,
the contexts of at most TOP bytes, is joined on the driver and sent back.  Strings that only
held-out texts have are listed with count 0, so the finished table gives a probability for
every position of every text, and scoring is one lookup a byte.  The table is sent to the
tasks in blocks of at most BLOCK_STRINGS strings; more strings take more passes over the
texts, whose results add up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from grantscape.llm.texts import slices, text_bytes
from grantscape.storage import materialize, new_run_dir

DEPTH = 5
BLOCK_STRINGS = 4_000_000
#: Strings that one task weighs together, on average.
PART_STRINGS = 100_000
#: Text whose strings are counted before they are sent on.
COUNTED_BYTES = 8 << 20
#: The driver joins contexts of up to this many bytes, so at most 65,536 with 255 nodes each.
TOP = 2

_STRING = np.uint64((1 << 8 * (DEPTH + 1)) - 1)


def strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of each lower-cased text, and for its end: the DEPTH bytes before it and itself.

    Each is a number whose highest byte is the byte itself and whose next is its nearest
    neighbour.  Zero bytes stand before a text, and one is its end.  Also returns the
    offsets of the rows.
    """
    data, offsets = text_bytes(column)
    ends = offsets[1:] + np.arange(1, len(column) + 1) * (DEPTH + 1)
    padded = np.zeros(int(ends[-1]) + 8, np.uint8)
    keep = np.ones(int(ends[-1]), bool)
    for start, stop, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), ends.tolist()):
        padded[end - 1 - stop + start:end - 1] = data[start:stop]
        keep[end - DEPTH:end] = False
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    return (eight[:len(keep)] & _STRING)[keep], offsets + np.arange(len(column) + 1)


def count_strings(texts: DataFrame) -> DataFrame:
    """``string`` and ``n``, how often texts that are not ``held_out`` have it; columns ``text`` and ``held_out``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text", COUNTED_BYTES)):
            found, offsets = strings(part.column("text"))
            used = np.repeat(~np.asarray(part.column("held_out")).astype(bool), np.diff(offsets))
            key, n = np.unique(found[used], return_counts=True)
            other = np.setdiff1d(found[~used], key)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((key, other)).view(np.int64)), pa.array(np.concatenate((n, np.zeros(len(other), np.int64))))], ["string", "n"])

    return texts.select("text", "held_out").mapInArrow(counted, "string long, n long").groupBy("string").agg(F.sum("n").alias("n"))


_HALF_LOG_PI = 0.5 * math.log(math.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after shifting the argument by six."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


class Level:
    """The nodes of one depth for one of a byte's eight decisions.

    A node's key holds the context's bytes, nearest first, above the byte's bits so far.
    """

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        estimate = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - 2 * _HALF_LOG_PI
        self.keys, self.zeros, self.ones = keys, zeros, ones
        self.one = (ones + 0.5) / (zeros + ones + 1)
        self.weighted = estimate if below is None else np.logaddexp(estimate, below) - math.log(2)
        self.own = np.ones(len(keys)) if below is None else np.exp(np.minimum(estimate - math.log(2) - self.weighted, 0))

    def above(self, depth: int) -> Level:
        """The nodes whose contexts are one byte shorter than ``depth``."""
        keys, parent = np.unique(_shorter(self.keys, depth), return_inverse=True)
        total = lambda x: np.bincount(parent, x, len(keys))
        return Level(keys, total(self.zeros), total(self.ones), total(self.weighted))


def _shorter(keys: np.ndarray, depth: int) -> np.ndarray:
    """Node keys without the farthest of ``depth`` context bytes."""
    return keys & np.uint64((1 << 8 * depth) - 1)


def _nodes(found: np.ndarray, bit: int) -> np.ndarray:
    """Keys at full depth: context bytes from nearest to farthest, above the decision reached in the next byte."""
    key = np.uint64(1 << bit) | (found >> np.uint64(8 * DEPTH)) >> np.uint64(8 - bit)
    for i in range(DEPTH):  # the nearest byte is the highest of the context
        key |= ((found >> np.uint64(8 * (DEPTH - 1 - i))) & np.uint64(255)) << np.uint64(8 * (i + 1))
    return key


def _levels(found: np.ndarray, n: np.ndarray, bit: int, least: int) -> list[Level]:
    """Levels from full depth down to ``least``."""
    one = (found >> np.uint64(8 * DEPTH + 7 - bit)) & np.uint64(1) == 1
    keys, number = np.unique(_nodes(found, bit), return_inverse=True)
    out = [Level(keys, np.bincount(number, n * ~one, len(keys)), np.bincount(number, n * one, len(keys)), None)]
    for depth in range(DEPTH, least, -1):
        out.append(out[-1].above(depth))
    return out


_NODE = {"keys": np.uint64, "zeros": np.float64, "ones": np.float64, "one": np.float64, "weighted": np.float64, "own": np.float64}


def _top(nodes: pa.Table) -> list[list[Level]]:
    """For every decision, the levels from depth TOP to 0, from the nodes at depth TOP."""
    out, bits = [], np.asarray(nodes.column("bit"))
    for bit in range(8):
        level, rows = Level.__new__(Level), np.flatnonzero(bits == bit)
        rows = rows[np.argsort(np.asarray(nodes.column("keys")).view(np.uint64)[rows])]
        for name, kind in _NODE.items():
            setattr(level, name, np.asarray(nodes.column(name)).view(kind)[rows])
        chain = [level]
        for depth in range(TOP, 0, -1):
            chain.append(chain[-1].above(depth))
        out.append(chain)
    return out


def _strings_and_counts(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(group.column("string")).view(np.uint64), np.asarray(group.column("n"))


def string_probabilities(counts: DataFrame) -> DataFrame:
    """``(string, n)`` with ``value``, the log10 of the chance that each string's last byte follows its context."""
    near = F.shiftright("string", 8 * (DEPTH - TOP)).bitwiseAND(F.lit((1 << 8 * TOP) - 1))
    parts = counts.withColumn("part", F.pmod(F.xxhash64(near), F.lit(counts.count() // PART_STRINGS + 1))).groupBy("part")

    def weigh(group: pa.Table) -> pa.Table:
        found, n = _strings_and_counts(group)
        levels = [_levels(found, n, bit, TOP)[-1] for bit in range(8)]
        columns = {name: np.concatenate([getattr(x, name).astype(kind) for x in levels]) for name, kind in _NODE.items()}
        return pa.table({"bit": np.repeat(np.arange(8), [len(x.keys) for x in levels]), **columns, "keys": columns["keys"].view(np.int64)})

    nodes = parts.applyInArrow(weigh, "bit long, keys long, zeros double, ones double, one double, weighted double, own double").toArrow()
    top = counts.sparkSession.sparkContext.broadcast(_top(nodes))

    def score(group: pa.Table) -> pa.Table:
        return pa.table({"string": group.column("string"), "n": group.column("n"), "value": log_probabilities(*_strings_and_counts(group), top.value)})

    return parts.applyInArrow(score, "string long, n long, value double")


def log_probabilities(found: np.ndarray, n: np.ndarray, top: list[list[Level]]) -> np.ndarray:
    """log10 of the chance that each string's last byte follows its context."""
    total = np.zeros(len(found))
    for bit in range(8):
        node = _nodes(found, bit)
        one = (found >> np.uint64(8 * DEPTH + 7 - bit)) & np.uint64(1) == 1
        chance = np.full(len(found), 0.5)
        for depth, level in zip(range(DEPTH, -1, -1), [*_levels(found, n, bit, TOP)[:-1], *top[bit]]):
            at = np.searchsorted(level.keys, node & np.uint64((1 << 8 * (depth + 1)) - 1))
            chance = level.own[at] * level.one[at] + (1 - level.own[at]) * chance
        total += np.log10(np.where(one, chance, 1 - chance))
    return total


class Table:
    """Looks up numbers: most in a hashed table, those that lost their place to a commoner one in a sorted list."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, n: np.ndarray):
        self.bits = max(10, len(keys).bit_length())
        order = np.argsort(n, kind="stable")  # of two with the same place, the commoner comes last and stays
        self.keys, self.values = np.full(1 << self.bits, np.uint64(1 << 63)), np.zeros(1 << self.bits, np.float32)
        place = self._place(keys)
        self.keys[place[order]], self.values[place[order]] = keys[order], values[order]
        lost = self.keys[place] != keys
        rest = np.argsort(keys[lost])
        self.rest, self.rest_values = np.append(keys[lost][rest], np.uint64(1 << 63)), np.append(values[lost][rest], 0).astype(np.float32)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The numbers' values; 0 for a number the table does not have."""
        place = self._place(keys)
        out = self.values[place]
        other = np.flatnonzero(self.keys[place] != keys)
        at = np.searchsorted(self.rest, keys[other])
        out[other] = np.where(self.rest[at] == keys[other], self.rest_values[at], 0)
        return out


def _score(texts: DataFrame, text: str, table: Table) -> DataFrame:
    """``texts`` with the table's values added to ``score``."""
    shared = texts.sparkSession.sparkContext.broadcast(table)
    names = texts.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, text)):
            found, offsets = strings(part.column(text))
            new = np.add.reduceat(shared.value.get(found).astype(np.float64), offsets[:-1]) + np.asarray(part.column("score"))
            yield pa.RecordBatch.from_arrays([pa.array(new) if x == "score" else part.column(x) for x in names], names)

    return texts.mapInArrow(scored, texts.schema)


def score_texts(docs: DataFrame, held_out: str = "held_out", text: str = "text") -> DataFrame:
    """``docs`` with a column ``score``, the log10 probability of each text and its end; it replaces one of that name.

    The tree learns from the rows where the boolean column ``held_out`` is not true.  A-Z
    count as a-z; a null text is empty, so only its end is scored; repeated rows stay.
    The code length per byte is ``-score / log10(2) / bytes``.
    """
    spark = docs.sparkSession
    counts = materialize(count_strings(docs.select(F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))), new_run_dir(spark, "context_tree"))
    table = materialize(string_probabilities(counts), new_run_dir(spark, "context_tree"))
    blocks = -(-table.count() // BLOCK_STRINGS) or 1
    scored = docs.withColumn("score", F.lit(0.0))
    for number in range(blocks):
        if number:
            scored = materialize(scored, new_run_dir(spark, "context_tree"))  # so that one block is in memory at a time
        block = table.where(F.pmod(F.xxhash64("string"), F.lit(blocks)) == number).toArrow()
        found, n = _strings_and_counts(block)
        scored = _score(scored, text, Table(found, np.asarray(block.column("value")), n))
    return scored
