"""Benchmark passages inside training texts, found through an FM-index per shard.

Every shard of texts (about 8 MB) becomes a sequence of word numbers.  Words that no
benchmark item holds are borders, and stretches between borders too short for any
phrase are left out, which loses no occurrence.  Over what remains stands an FM-index:
the Burrows-Wheeler transform in a wavelet matrix that counts symbols, and every eighth
suffix position.  All phrases are searched backwards together, one symbol a step;
their occurrences are located by walking to the next sampled position and merged into
spans to remove.

The benchmark is searched block by block: the phrases of at most ``BLOCK_BYTES`` of item text
are sent to the tasks at a time, and a larger benchmark takes more passes over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F, types as T

from grantscape.llm.texts import ALPHANUMERIC, slices, span_hashes, text_bytes, word_spans
from grantscape.storage import materialize, new_run_dir

#: Words of a phrase; an item with fewer is one phrase.
PHRASE_WORDS = 10
#: Item text sent to the tasks in one pass.
BLOCK_BYTES = 16 << 20
SAMPLE_EVERY = 8
#: Phrases searched at once.
SEARCHED = 1 << 16
#: Text in one index.
SHARD_BYTES = 8 << 20


class WaveletMatrix:
    """Counts a symbol's occurrences before a position, for many questions at once."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = max(1, int(n_symbols - 1).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit, dtype=np.int32))))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))

    def _step(self, level: int, at: np.ndarray, one: np.ndarray) -> np.ndarray:
        ones = self.ones[level][at]
        return np.where(one, self.zeros[level] + ones, at - ones)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for level in range(self.levels):
            one = (symbol >> (self.levels - 1 - level)) & 1 == 1
            start, at = self._step(level, start, one), self._step(level, at, one)
        return at - start

    def symbol_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position and how many of it stand before."""
        symbol, start = np.zeros_like(at), np.zeros_like(at)
        for level in range(self.levels):
            one = self.ones[level][at + 1] > self.ones[level][at]
            symbol = symbol * 2 + one
            start, at = self._step(level, start, one), self._step(level, at, one)
        return symbol, at - start


class FMIndex:
    """Full-text index of a sequence of numbers from 0 to ``n_symbols`` - 1."""

    def __init__(self, sequence: np.ndarray, n_symbols: int):
        sequence, n_symbols = np.append(sequence + 1, 0), n_symbols + 1  # a unique end makes every suffix unique
        suffixes = _suffix_order(sequence)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(sequence, minlength=n_symbols))))
        self.transform = WaveletMatrix(sequence[suffixes - 1], n_symbols)
        sampled = suffixes % SAMPLE_EVERY == 0
        self.sampled, self.positions = np.concatenate(([0], np.cumsum(sampled))), suffixes[sampled]
        self.size = len(sequence)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and start of every occurrence; ``phrases`` is padded at its end."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for step in range(phrases.shape[1]):
            live = np.flatnonzero((step < lengths) & (low < high))
            symbol = phrases[live, lengths[live] - 1 - step] + 1
            low[live] = self.before[symbol] + self.transform.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.transform.rank(symbol, high[live])
        found = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), found)
        row = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        start, steps, rest, row = np.zeros(len(row), np.int64), 0, np.arange(len(row)), row.copy()
        while len(rest):
            known = self.sampled[row + 1] > self.sampled[row]
            start[rest[known]] = self.positions[self.sampled[row[known]]] + steps
            rest, row = rest[~known], row[~known]
            symbol, rank = self.transform.symbol_and_rank(row)
            row = self.before[symbol] + rank
            steps += 1
        return start


def _suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Starts of the sequence's suffixes in sorted order, by doubling the compared length."""
    rank, width, n = sequence.astype(np.int64), 1, len(sequence)
    while True:
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -width)
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(n, np.int64)
        rank[order] = new
        width *= 2
        if new[-1] == n - 1:
            return order


class Phrases:
    """The distinct phrases of a block of items, as stretches of the items' numbered words.

    Everything is held in a few flat arrays, which take about four bytes per byte of item text.
    """

    def __init__(self, items: pa.Table, size: int):
        data, offsets = text_bytes(items.column("text").combine_chunks())
        starts, ends, row = word_spans(data, offsets, ALPHANUMERIC)
        hashes = span_hashes(data, starts, ends)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        self.words = (numbers + 1).astype(np.int32)
        bounds = np.searchsorted(row, np.arange(items.num_rows + 1))
        first, end, at = bounds[row], bounds[row + 1], np.arange(len(row))
        start = np.flatnonzero((at + size <= end) | (at == first) & (end - first < size))
        length = np.minimum(end[start] - start, size)
        keys = length.astype(np.uint64)
        for place in range(size):  # a phrase's key sums its words' hashes, each times a number of its place
            inside = place < length
            keys[inside] += hashes[start[inside] + place] * np.uint64(pow(0x9E3779B97F4A7C15, place + 1, 1 << 64))
        _, one, phrase = np.unique(keys, return_index=True, return_inverse=True)
        self.starts, self.lengths, self.size = start[one].astype(np.int32), length[one].astype(np.int32), size
        names, item = np.unique(np.array(items.column("item").to_pylist(), object), return_inverse=True)
        pairs = np.unique(phrase * max(len(names), 1) + item[row[start]])
        self.names, self.holders = names, (pairs % max(len(names), 1)).astype(np.int32)
        self.holder_cuts = np.searchsorted(pairs // max(len(names), 1), np.arange(len(one) + 1)).astype(np.int32)

    def items(self, phrase: int) -> list[str]:
        """The items that hold a phrase."""
        return self.names[self.holders[self.holder_cuts[phrase]:self.holder_cuts[phrase + 1]]].tolist()

    def possible(self, numbers: np.ndarray) -> np.ndarray:
        """The phrases whose words all are among ``numbers``."""
        absent = np.ones(len(self.vocabulary) + 1, bool)
        absent[numbers] = False
        before = np.concatenate(([0], np.cumsum(absent[self.words], dtype=np.int32)))
        return np.flatnonzero(before[self.starts + self.lengths] == before[self.starts])

    def written_out(self, phrases: np.ndarray) -> np.ndarray:
        """A row of word numbers per phrase; what follows a shorter phrase has no meaning."""
        return self.words[np.minimum(self.starts[phrases, None] + np.arange(self.size), len(self.words) - 1)].astype(np.int64)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number; 0 for words of no item."""
        table = np.zeros(1 << 16, bool)
        table[(self.vocabulary >> np.uint64(48)).astype(np.int64)] = True
        maybe = np.flatnonzero(table[(hashes >> np.uint64(48)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        numbers = np.zeros(len(hashes), np.int64)
        numbers[maybe] = np.where(self.vocabulary[at] == hashes[maybe], at + 1, 0)
        return numbers


def occurrences(numbers: np.ndarray, row: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and first word of every occurrence within one row."""
    if not len(numbers) or not len(phrases.lengths):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    border = np.concatenate(([True], (row[1:] != row[:-1]) | (numbers[1:] == 0) | (numbers[:-1] == 0), [True]))
    cuts = np.flatnonzero(border)
    long = (np.diff(cuts) >= phrases.lengths.min()) & (numbers[cuts[:-1]] > 0)
    starts, sizes = cuts[:-1][long], np.diff(cuts)[long] + 1  # one border after each stretch
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    stretch = np.repeat(np.arange(len(starts)), sizes)
    within = np.arange(len(stretch)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    word = starts[stretch] + within
    sequence = np.where(within < sizes[stretch] - 1, numbers[np.minimum(word, len(numbers) - 1)], 0)
    index, wanted, found = FMIndex(sequence, len(phrases.vocabulary) + 1), phrases.possible(sequence), []
    for part in np.split(wanted, range(SEARCHED, len(wanted), SEARCHED)):
        phrase, at = index.search(phrases.written_out(part), phrases.lengths[part])
        found.append((part[phrase], word[at]))
    return tuple(np.concatenate(x) for x in zip(*found))


class Found:
    """The passages found in the rows of one batch."""

    def __init__(self, batch: pa.RecordBatch, text: str, phrases: Phrases, earlier: pa.StructArray | None):
        data, offsets = text_bytes(batch.column(text))
        starts, ends, row = word_spans(data, offsets, ALPHANUMERIC)
        phrase, word = occurrences(phrases.number(span_hashes(data, starts, ends)), row, phrases)
        self.items: list[set[str]] = [set() for _ in range(batch.num_rows)]
        for at, number in np.unique(np.stack((row[word], phrase)), axis=1).T.tolist():
            self.items[at].update(phrases.items(number))
        self.n_words = np.bincount(row, minlength=batch.num_rows)
        first = np.cumsum(self.n_words) - self.n_words
        last = word + phrases.lengths[phrase]
        for at, known in enumerate(earlier.to_pylist() if earlier is not None else ()):
            self.items[at].update(known["items"])
            word = np.append(word, [first[at] + x["word"] for x in known["passages"]]).astype(np.int64)
            last = np.append(last, [first[at] + x["word"] + x["n_words"] for x in known["passages"]]).astype(np.int64)
        depth = np.bincount(word, minlength=len(starts) + 1) - np.bincount(last, minlength=len(starts) + 1)
        hit = np.cumsum(depth)[:-1] > 0
        change = np.append(True, row[1:] != row[:-1]) if len(row) else np.zeros(0, bool)
        begins = np.flatnonzero(hit & (change | ~np.append(False, hit[:-1])[:len(hit)]))
        finishes = np.flatnonzero(hit & np.append(change[1:] | ~hit[1:], True)[:len(hit)])
        self.passages: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for a, b in zip(begins.tolist(), finishes.tolist()):
            text_start = offsets[row[a]]
            start = _characters(data[text_start:starts[a]])
            end = start + _characters(data[starts[a]:ends[b]])
            self.passages[row[a]].append({"start": start, "end": end, "word": a - int(first[row[a]]), "n_words": b - a + 1})

    def column(self) -> pa.Array:
        rows = [{"n_words": n, "passages": p, "items": sorted(i)} for n, p, i in zip(self.n_words.tolist(), self.passages, self.items)]
        return pa.array(rows, _FOUND_ARROW)


def _characters(data: np.ndarray) -> int:
    """Characters in UTF-8 bytes: all bytes but those that continue a character."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


_FOUND = "struct<n_words: bigint, passages: array<struct<start: int, end: int, word: int, n_words: int>>, items: array<string>>"
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("passages", pa.list_(pa.struct([(x, pa.int32()) for x in ("start", "end", "word", "n_words")]))), ("items", pa.list_(pa.string()))])


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[pa.Table]:
    """The benchmark in parts of about ``BLOCK_BYTES``."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("string").alias("text")).dropna()
    n = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) or 1
    for block in range(n):
        yield items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block).toArrow()


def _with_passages(docs: DataFrame, benchmark: DataFrame, text: str, item_id: str, item_text: str, phrase_words: int,
                   kept: list[str]) -> tuple[DataFrame, str]:
    """``kept`` columns of every document and a new column, also named in the result, with what was found."""
    column = "found"
    while column in docs.columns:
        column += "_"
    earlier = False
    for items in _blocks(benchmark, item_id, item_text):
        if earlier:  # a further pass starts from written rows, so only one block is in memory
            docs = materialize(docs, new_run_dir(docs.sparkSession, "passages"))

        shared = docs.sparkSession.sparkContext.broadcast(Phrases(items, phrase_words))

        def scan(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared, earlier: bool = earlier) -> Iterator[pa.RecordBatch]:
            phrases = shared.value
            for batch in batches:
                for part in slices(batch, text, SHARD_BYTES):
                    found = Found(part, text, phrases, part.column(column) if earlier else None)
                    yield pa.RecordBatch.from_arrays([*(part.column(x) for x in columns), found.column()], [*columns, column])

        columns = [x for x in docs.columns if x != column]
        docs = docs.mapInArrow(scan, T.StructType([docs.schema[x] for x in columns] + [T.StructField(column, T.DataType.fromDDL(_FOUND))]))
        earlier = True
    return docs.select(*kept, column), column


def find_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """One row per document with the benchmark passages in it.

    Words are runs of digits, ASCII letters (case ignored) and non-ASCII characters.
    A passage is covered by phrases of ``phrase_words`` successive item words, or by a
    whole item with fewer.  Returns the id, ``n_words``, ``passages`` (in order, merged;
    ``start`` and ``end`` count characters, ``word`` is the first word's place) and
    ``items`` (ids as strings, sorted).  Null and empty texts have no words; items
    without id or words are never found; repeated documents keep a row each.
    """
    found, column = _with_passages(docs.select(doc_id, text), benchmark, text, item_id, item_text, phrase_words, [doc_id])
    return found.select(doc_id, f"{column}.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                    phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text; other texts stay as they are, null included."""
    found, column = _with_passages(docs, benchmark, text, item_id, item_text, phrase_words, docs.columns)
    passages = F.col(column)["passages"]
    starts = F.concat(F.array(F.lit(0)), F.transform(passages, lambda x: x["end"]))
    ends = F.concat(F.transform(passages, lambda x: x["start"]), F.array(F.char_length(F.col(text))))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(F.col(text), a + 1, b - a))
    rest = F.when(F.size(passages) > 0, F.array_join(pieces, "")).otherwise(F.col(text))
    return found.select(*(rest.alias(x) if x == text else F.col(x) for x in docs.columns))
