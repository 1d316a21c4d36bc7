"""Stretches of text that repeat themselves, such as looped output and pasted rows, found and collapsed.

A run is a longest stretch of words with a period: words that far apart are equal.  Every
run holds a Lyndon word as long as its smallest period that no longer one continues, for
the order of words or for its reverse.  So those words are the only candidates, and each is
extended both ways by two longest-common-extension queries, one on the text's suffix tree
and one on that of its reversal.  Time and memory grow in line with the text.

Trees are only built over parts that can hold a run: a run repeats a window of its words
at a distance of at most its period, so words under no such window belong to none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from grantscape.llm.texts import NOT_SPACE, slices, span_hashes, text_bytes, word_spans


def suffix_tree(symbols: list[int], width: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's suffix tree of symbols from 0 to ``width - 1``, the last of which occurs nowhere else.

    Returns the edges (node * width + first symbol, to the node below) and where each
    node's edge starts and ends in ``symbols``; the root is node 0.
    """
    n = len(symbols)
    edges, starts, ends, links = {}, [0], [0], [0]
    node = at = length = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                at = i
            key = node * width + symbols[at]
            below = edges.get(key)
            if below is None:
                edges[key] = len(starts)
                starts.append(i)
                ends.append(n)
                links.append(0)
                if unlinked:
                    links[unlinked] = node
                    unlinked = 0
            else:
                start = starts[below]
                size = ends[below] - start
                if length >= size:
                    node = below
                    length -= size
                    at += size
                    continue
                if symbols[start + length] == symbol:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                middle = len(starts)
                edges[key] = middle
                edges[middle * width + symbol] = middle + 1
                edges[middle * width + symbols[start + length]] = below
                starts += start, i
                ends += start + length, n
                links += 0, 0
                starts[below] = start + length
                if unlinked:
                    links[unlinked] = middle
                unlinked = middle
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                at = i - waiting + 1
    return edges, starts, ends


class Extensions:
    """Longest common extensions of any two places of a text, each in constant time.

    An Euler tour of the suffix tree passes the leaves in the order of their suffixes.
    Between two leaves, its highest point is their lowest common ancestor, whose depth is
    the length sought; a table of minima over the tour finds it.
    """

    def __init__(self, symbols: np.ndarray):
        """``symbols`` are numbers from 1."""
        n, width = len(symbols) + 1, int(symbols.max(initial=0)) + 1
        edges, starts, ends = suffix_tree([*symbols.tolist(), 0], width)
        keys, below = np.fromiter(edges.keys(), np.int64, len(edges)), np.fromiter(edges.values(), np.int64, len(edges))
        del edges
        order = np.argsort(-keys)  # each node's children together, the last first, as a stack takes them
        parents, below = keys[order] // width, below[order]
        first = np.searchsorted(-parents, -np.arange(len(starts)), "left").tolist()
        last = np.searchsorted(-parents, -np.arange(len(starts)), "right").tolist()
        below = below.tolist()
        depths, leaves, turns = [0] * len(starts), [], []
        stack, turn = [0], 0
        while stack:
            node = stack.pop()
            if node < 0:  # the tour comes back to this node between two of its children
                turn = depths[~node]
                continue
            a, b = first[node], last[node]
            if a == b:
                leaves.append(depths[node])
                turns.append(turn)
                continue
            depth = depths[node]
            for child in below[a:b]:
                depths[child] = depth + ends[child] - starts[child]
                stack += child, ~node
            stack.pop()
            # the first child comes at once; before each other one the tour passes the node
        self.order = n - np.array(leaves, np.int64)
        self.rank = np.empty(n, np.int64)
        self.rank[self.order] = np.arange(n)
        self.minima = [np.array(turns, np.int32)]
        while 2 << len(self.minima) - 1 < n:
            step = 1 << len(self.minima) - 1
            self.minima.append(np.minimum(self.minima[-1][:-step], self.minima[-1][step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, for arrays of two different places each."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for x in np.unique(level):
            rows = np.flatnonzero(level == x)
            out[rows] = np.minimum(self.minima[x][low[rows]], self.minima[x][high[rows] - (1 << x)])
        return out


def _next_smaller(values: list[int]) -> np.ndarray:
    """For each value the place of the next smaller one; their number if there is none."""
    found, open_ = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            found[open_.pop()] = i
        open_.append(i)
    return np.array(found)


def find_runs(words: np.ndarray, least: int, times: int) -> np.ndarray:
    """Rows of start, length and smallest period of all runs of at least ``least`` words and ``times`` periods (two or more)."""
    symbols = np.unique(words, return_inverse=True)[1] + 1
    n = len(symbols)
    onward, back = Extensions(symbols), Extensions(symbols[::-1])
    found = []
    for ranks in (onward.rank, -onward.rank):  # the order of suffixes, and its reverse
        end = _next_smaller(ranks.tolist())[:n]
        start = np.flatnonzero(end <= n)
        end = end[start]
        left = back.common(n - start, n - end)
        length = end - start + left + onward.common(start, end)
        period = end - start
        long = length >= np.maximum(least, times * period)
        found.append(np.stack((start - left, length, period), axis=1)[long])
    return np.unique(np.concatenate(found), axis=0)


def _window_hashes(keys: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` (a power of two) words from each place on."""
    step = 1
    while step < size:
        keys = (keys[:-step] * np.uint64(0x9E3779B97F4A7C15) ^ keys[:-step] >> np.uint64(29)) + keys[step:] * np.uint64(0xD6E8FEB86659FD93)
        step *= 2
    return keys


def repetitive_parts(keys: np.ndarray, row: np.ndarray, least: int, times: int) -> list[tuple[int, int]]:
    """Start and end of the parts of ``keys`` outside of which no run lies; no part crosses a row.

    A run of length n and period p holds equal windows of n - p words at distance p, and
    n - p is at least ``least - least // times``.
    """
    size = 1 << (least - least // times).bit_length() - 1
    if len(keys) < least:
        return []
    hashes = _window_hashes(keys, size)
    at = np.flatnonzero(row[:len(hashes)] == row[size - 1:])
    part = row.astype(np.uint64)
    lengths = np.bincount(row)[row]
    while True:
        hashed = hashes[at] ^ part[at] * np.uint64(0xA0761D6478BD642F)
        order = np.argsort(hashed, kind="stable")
        near = (hashed[order[1:]] == hashed[order[:-1]]) & ((at[order[1:]] - at[order[:-1]]) * times <= lengths[at[order[1:]]])
        twins = np.unique(np.concatenate((at[order[1:]][near], at[order[:-1]][near])))
        if not len(twins):
            return []
        covered = np.zeros(len(keys) + 1, np.int32)
        np.add.at(covered, twins, 1)
        np.add.at(covered, twins + size, -1)
        covered = np.cumsum(covered)[:-1] > 0
        first = covered & np.r_[True, ~covered[:-1] | (row[1:] != row[:-1])]
        last = covered & np.r_[~covered[1:] | (row[1:] != row[:-1]), True]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        if len(twins) == len(at):
            return [(a, b) for a, b in zip(starts.tolist(), ends.tolist()) if b - a >= least]
        at = twins
        number = np.cumsum(first)  # within smaller parts, fewer windows have a twin
        part, lengths = number.astype(np.uint64), np.r_[0, ends - starts][number]


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 24, times: int = 3) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (start, length, period; ordered by start, then period) and ``text`` without their repeats.

    Words are separated by ASCII white space.  Of every run only the first period is kept,
    unless another run drops it; the words kept are joined by one space.  A null text has
    no words; repeated rows keep a row each; an empty table gives an empty result.
    """
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            data, offsets = text_bytes(part.column("text"), lower=False)
            starts, ends, row = word_spans(data, offsets, NOT_SPACE)
            keys, n_words = span_hashes(data, starts, ends), np.bincount(row, minlength=len(part))
            before = np.cumsum(n_words) - n_words
            runs, kept = [[] for _ in range(len(part))], np.ones(len(starts), bool)
            for a, b in repetitive_parts(keys, row, least, times):
                for start, length, period in find_runs(keys[a:b], least, times).tolist():
                    runs[row[a]].append({"start": a + start - int(before[row[a]]), "length": length, "period": period})
                    kept[a + start + period:a + start + length] = False
            starts, ends, row = starts[kept], ends[kept], row[kept]
            # One byte of the white space behind a word stays, as a space, unless the word is its text's last.
            ends = ends + np.r_[row[1:] == row[:-1], False][:len(row)]
            data[ends[np.r_[row[1:] == row[:-1], False][:len(row)]] - 1] = 0x20
            inside = np.zeros(len(data) + 1, np.int8)
            inside[starts] += 1
            inside[ends] -= 1
            texts = data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
            cuts = np.r_[0, np.cumsum(np.bincount(row, ends - starts, len(part)).astype(np.int64))]
            column = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(cuts), pa.py_buffer(texts))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(runs, run), column.cast(pa.string())], ["doc_id", "n_words", "runs", "text"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(collapsed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
