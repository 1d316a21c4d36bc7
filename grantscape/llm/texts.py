"""Words of many texts at once, as numpy arrays over one Arrow text column.

The bytes of a column lie in one buffer, so word borders and word hashes of a whole
batch come from a few array operations instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A batch is worked off in slices of about this many bytes, so memory stays bounded.
SLICE_BYTES = 2 << 20

#: ASCII white space, the only bytes that separate plain words.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NOT_SPACE = ~_SPACE

#: Digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

#: Maps A-Z to a-z and leaves every other byte alone.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text is a run of its own."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def text_bytes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null is empty.

    Eight zero bytes follow the last text, so an eight-byte read may start anywhere.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    out = np.zeros(offsets[-1] - offsets[0] + 8, np.uint8)
    part = raw[offsets[0]:offsets[-1]]
    out[:-8] = _LOWER[part] if lower else part
    return out, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of bytes of ``kind``; no word crosses a row."""
    inside = kind[data[:offsets[-1]]]
    filled = offsets[:-1][np.diff(offsets) > 0]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[filled] = inside[filled]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[offsets[1:][np.diff(offsets) > 0] - 1] = inside[offsets[1:][np.diff(offsets) > 0] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _mix(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes.

    Two different words share a hash with a chance of 2**-64, which the callers accept
    as "never": even ten billion distinct words give about three such pairs.
    """
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    length = ends - starts
    h = _mix(length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    rest = np.arange(len(starts))
    at = 0
    while len(rest):
        left = length[rest] - at
        lane = eight[starts[rest] + at]
        short = left < 8
        lane[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        h[rest] = _mix((h[rest] ^ lane) * np.uint64(0x9FB21C651E98DF25))
        at += 8
        rest = rest[left > 8]
    return h
