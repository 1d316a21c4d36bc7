"""Texts as token ids in binary files that give out single documents.

A file is a row of independent Zstandard frames in the public seekable format: each
frame holds one document's ids as little-endian 32-bit numbers, the last one is a
directory (the file's place in the whole and its document ids, as JSON), and
a trailing seek table lists every frame's sizes and checksum.  A reader needs the table
and the directory, and decompresses only the documents asked for.
"""

from __future__ import annotations

import io
import json
import os
import re
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from grantscape.llm.binary_files import read_binary_files, write_binary_files
from grantscape.llm.texts import ALPHANUMERIC, NOT_SPACE, slices, span_hashes, text_bytes

#: A new file starts when the frames of the last have this many bytes.
FILE_BYTES = 8 << 20
#: Distinct pieces, and ids of theirs, that a worker remembers.
REMEMBERED, REMEMBERED_IDS = 1 << 19, 1 << 21

_TABLE_FRAME, _HAS_CHECKSUMS, _TABLE_END = 0x184D2A5E, 0x80, bytes.fromhex("b1ea928f")

_GRAPHIC = np.zeros(256, bool)
_GRAPHIC[0x21:0x7F] = True
_ALPHANUMERIC = ALPHANUMERIC.copy()
_ALPHANUMERIC[0x80:] = False
_PUNCTUATION = np.isin(np.arange(256), list(b",.!?;:$%*&#|"))
_LATIN = 0xC3  # first byte of the letters from U+00C0 to U+00FF, and of two signs that the cut below leaves out

_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Byte-level BPE writes a byte without a visible Latin-1 character as the next letter from U+0100.
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts texts where a byte-level BPE with the usual split pattern never joins two characters.

    That is before white space after a character that is none, and between a letter or
    digit and a punctuation mark.  Where the character before is neither ASCII nor a
    Latin letter, there is no cut, only a longer piece.  Returns start, end and row.
    """
    size = int(offsets[-1])
    text = data[:size]
    cut = np.zeros(size + 1, bool)
    latin = np.zeros(size, bool)
    latin[1:] = (text[:-1] == _LATIN) & (text[1:] != 0x97) & (text[1:] != 0xB7)
    cut[1:size] = ((_GRAPHIC[text] | latin)[:-1] & ~NOT_SPACE[text[1:]]) | ((_ALPHANUMERIC[text] | latin)[:-1] & _PUNCTUATION[text[1:]])
    cut[offsets] = True
    cut[size] = False
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], size)[:len(starts)], np.searchsorted(offsets, starts, "right") - 1


class Encoder:
    """Encodes texts with a byte-level BPE of the tokenizers library, each distinct piece once."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # a text that spells a special token is ordinary text
        self._forget()

    def _forget(self) -> None:
        self.keys, self.places, self.lengths, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        ids, lengths, merge = array("I"), [], self.tokenizer.model.tokenize
        plain = np.array([_WORD.fullmatch(x) is not None for x in texts], bool)
        keys = np.concatenate((keys[plain], keys[~plain]))
        for word in (x for x, is_word in zip(texts, plain) if is_word):  # one word needs no splitting, only the merges
            new = [x.id for x in merge(word.encode().decode("latin-1").translate(_BYTE_LETTERS))]
            ids.extend(new)
            lengths.append(len(new))
        texts = [x for x, is_word in zip(texts, plain) if not is_word]
        for at in range(0, len(texts), 4096):
            for encoded in self.tokenizer.encode_batch_fast(texts[at:at + 4096], add_special_tokens=False):
                new = encoded.ids
                ids.extend(new)
                lengths.append(len(new))
        lengths = np.array(lengths, np.int64)
        places = len(self.ids) + np.cumsum(lengths) - lengths
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys, self.places, self.lengths = (np.insert(old, at, new[order]) for old, new in ((self.keys, keys), (self.places, places), (self.lengths, lengths)))
        self.ids = np.concatenate((self.ids, np.frombuffer(ids, np.uint32)))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a column, one after another, and the offsets of its rows."""
        if len(self.keys) > REMEMBERED or len(self.ids) > REMEMBERED_IDS:
            self._forget()
        data, offsets = text_bytes(column, lower=False)
        starts, ends, row = pieces(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
        keys, first, number = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, np.uint64(0))[at] != keys if len(self.keys) else np.ones(len(keys), bool)
        raw = data.tobytes()
        self._learn(keys[new], [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        at = np.searchsorted(self.keys, keys)[number]
        lengths = self.lengths[at]
        shift = np.cumsum(lengths) - lengths
        ids = self.ids[np.repeat(self.places[at] - shift, lengths) + np.arange(lengths.sum())]
        return ids, np.concatenate(([0], np.cumsum(np.bincount(row, lengths, len(column)).astype(np.int64))))


def _worker_encoder(tokenizer: str) -> Encoder:
    """The encoder of this Python worker, which lives on from task to task.

    Spark sends this module's functions anew with every task, so the encoder is kept in
    the installed library's module, the place that stays.
    """
    import tokenizers

    kept = vars(tokenizers).setdefault("_kept_encoder", {})
    if tokenizer not in kept:
        kept.clear()
        kept[tokenizer] = Encoder(tokenizer)
    return kept[tokenizer]


class SeekableFile:
    """Collects frames and closes them with the seek table; the bytes are held once."""

    def __init__(self) -> None:
        self.data, self.table = io.BytesIO(), []
        self.compressor = zstandard.ZstdCompressor(level=1)

    @property
    def size(self) -> int:
        return self.data.tell()

    def add(self, data: bytes) -> None:
        size = self.data.write(self.compressor.compress(data))
        self.table.append(struct.pack("<III", size, len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self, directory: dict) -> memoryview:
        """The file's bytes, but for ``_TABLE_END`` at its end."""
        self.add(json.dumps(directory).encode())
        table = b"".join(self.table) + struct.pack("<IB", len(self.table), _HAS_CHECKSUMS)
        self.data.write(struct.pack("<II", _TABLE_FRAME, len(table) + len(_TABLE_END)) + table)
        return self.data.getbuffer()


class Frames:
    """Reads single frames of a seekable file, checking each."""

    def __init__(self, data: bytes):
        if data[-4:] != _TABLE_END:
            raise ValueError("no seek table at the end of the file")
        n, self.data = struct.unpack("<I", data[-9:-5])[0], memoryview(data)
        self.table, at = [], 0
        for size, length, checksum in struct.iter_unpack("<III", self.data[len(data) - 9 - 12 * n:len(data) - 9]):
            self.table.append((at, size, length, checksum))
            at += size
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.table)

    def read(self, number: int) -> bytes:
        at, size, length, checksum = self.table[number]
        data = self.decompressor.decompress(self.data[at:at + size], max_output_size=length) if length else b""
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return data


def write_token_files(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end: int = 0, order: list[Column] | None = None) -> None:
    """Write every document's token ids and an ``end`` id, in ascending order of ``order`` or else of ``doc_id``, to files under ``path``.

    ``tokenizer`` is the JSON definition of a byte-level BPE.  A null text is empty, so
    only the end id stands for it; nulls come first; rows with equal ids, or equal in
    ``order``, are ordered by their texts' hashes; an empty table gives a folder without files of documents.
    """
    places = {f"place_{i}": x for i, x in enumerate(order or [F.col(doc_id)])}
    rows = docs.select(*(x.alias(name) for name, x in places.items()), F.col(doc_id).cast("string").alias("name"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ascending = [*map(F.asc_nulls_first, places), F.xxhash64("text").asc()]

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, closing = _worker_encoder(tokenizer), struct.pack("<I", end)
        file, ids, number, part = SeekableFile(), [], 0, TaskContext.get().partitionId()

        def out() -> pa.RecordBatch:
            data = pa.py_buffer(file.close({"part": part, "number": number, "ids": ids}))
            return pa.RecordBatch.from_arrays([pa.BinaryArray.from_buffers(pa.binary(), 1, [None, pa.py_buffer(array("i", [0, data.size])), data])], ["file"])

        for batch in batches:
            for rows in slices(batch, "text"):
                encoded, cuts = encoder.encode(rows.column("text"))
                for name, start, stop in zip(rows.column("name").to_pylist(), cuts, cuts[1:]):
                    file.add(encoded[start:stop].astype("<u4").tobytes() + closing)
                    ids.append(name)
                    if file.size >= FILE_BYTES:
                        yield out()
                        file, ids, number = SeekableFile(), [], number + 1
        if ids:
            yield out()

    binary = rows.repartitionByRange(*ascending).sortWithinPartitions(*ascending).select("name", "text").mapInArrow(files, "file binary")
    write_binary_files(binary, path, _TABLE_END)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return read_binary_files(spark, path, "part-*").select("content")


_PLACE = [("doc_id", pa.string()), ("part", pa.int32()), ("number", pa.int32()), ("at", pa.int64()), ("n_tokens", pa.int64())]


def _documents(spark: SparkSession, path: str, value: Callable[[bytes], object], kind: pa.DataType, sql_kind: str, wanted: list | None = None) -> DataFrame:
    """A row per document: its place and ``value`` of its ids' bytes."""
    chosen = None if wanted is None else {None if x is None else str(x) for x in wanted}
    schema = pa.schema([*_PLACE, ("value", kind)])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (x for batch in batches for x in batch.column("content")):
            frames, at, rows = Frames(content.as_buffer()), 0, []
            directory = json.loads(frames.read(len(frames) - 1))
            for number, name in enumerate(directory["ids"]):
                n = frames.table[number][2] // 4
                if chosen is None or name in chosen:
                    rows.append((name, directory["part"], directory["number"], at, n, value(frames.read(number))))
                at += n
                if len(rows) == 1024 or rows and number == len(directory["ids"]) - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows = []

    return _files(spark, path).mapInArrow(documents, f"doc_id string, part int, number int, at long, n_tokens long, value {sql_kind}")


def read_tokens(spark: SparkSession, path: str, id_type: str = "bigint", doc_ids: list | None = None) -> DataFrame:
    """The documents under ``path`` with their ids in ``tokens``; with ``doc_ids``, only these are decompressed."""
    rows = _documents(spark, path, lambda data: array("I", data).tolist(), pa.list_(pa.int64()), "array<long>", doc_ids)
    return rows.select(F.col("doc_id").cast(id_type), "n_tokens", F.col("value").alias("tokens"))


def token_index(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Where each document stands: ``start`` (ids of all documents before it), ``n_tokens``, and the crc32 of its ids' bytes.

    Only one row per file meets in a single task for the running total.
    """
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (x for batch in batches for x in batch.column("content")):
            frames = Frames(content.as_buffer())
            directory = json.loads(frames.read(len(frames) - 1))
            yield pa.RecordBatch.from_pydict({"part": [directory["part"]], "number": [directory["number"]], "n": [sum(x[2] for x in frames.table[:-1]) // 4]})

    place = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    before = _files(spark, path).mapInArrow(totals, "part long, number long, n long").select(
        "part", "number", F.coalesce(F.sum("n").over(place), F.lit(0)).alias("before"))
    return (_documents(spark, path, zlib.crc32, pa.int64(), "long").join(before, ["part", "number"])
            .select(F.col("doc_id").cast(id_type), (F.col("before") + F.col("at")).alias("start"), "n_tokens", F.col("value").alias("ids_crc32")))
