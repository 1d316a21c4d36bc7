"""Near-duplicate texts by SimHash fingerprints a few bits apart.

Fingerprints are compared with the pigeonring filter.  A 64-bit fingerprint is a ring of
eight segments.  If two fingerprints differ in at most k bits, some place on the ring
starts a chain whose first l segments differ in at most l * k / 8 bits, for every l at
once.  For k = 3 the first five segments of that chain hold one difference at most and
the first two hold none, so two of the next three are equal as well: four equal segments
make the key under which candidates meet.  Longer chains are checked before the full
distance.  Equal fingerprints count once, so copies make no pairs at all.

Fingerprints under one key are compared in blocks, and only links that join groups not
yet joined leave a task; large keys are cut into pairs of blocks that any task can take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from grantscape.llm.texts import slices
from grantscape.operators.graphs import components
from grantscape.sources.tables import broadcast_if_small
from grantscape.storage import materialize, new_run_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints compared with as many others at once.
BLOCK = 4096
#: Longer lists of ids meet the texts by shuffle.
MAX_BROADCAST_IDS = 2_000_000

SEGMENTS, SEGMENT_BITS = 8, 8


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a lower-cased text; 0 for a text without words."""
    words = text.split()
    if not words:
        return 0
    plain = b" ".join(words)
    ends = np.cumsum([len(x) + 1 for x in words])
    starts = (ends - [len(x) + 1 for x in words]).tolist()
    last = (ends - 1).tolist()[shingle_words - 1:] or [len(plain)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(plain[a:b], SEED) for a, b in zip(starts, last)), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the SimHash as a signed long, for every row.

    Words are what ASCII white space separates, A-Z count as a-z, repeated shingles count
    each time, and a text with fewer words is one shingle.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").cast(pa.binary())
                bits = np.array([fingerprint((x.as_py() or b"").lower(), shingle_words) for x in texts], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def _ring_keys(max_bits: int) -> list[tuple[int, int]]:
    """Place on the ring and mask of the equal segments, for each way a chain can begin."""
    if not 0 <= max_bits <= 3:
        raise ValueError("chains are laid out for distances up to 3")
    keys = []
    for start in range(SEGMENTS):
        segment = [0xFF << (SEGMENT_BITS * ((start + i) % SEGMENTS)) for i in range(5)]
        for free in (2, 3, 4):
            keys.append((start, sum(x for i, x in enumerate(segment) if i != free)))
    return keys


def _chain_masks(start: int, max_bits: int) -> list[tuple[np.uint64, int]]:
    """Chains longer than the key, each with the differences it may hold."""
    mask, out = 0, []
    for length in range(1, SEGMENTS + 1):
        mask |= 0xFF << (SEGMENT_BITS * ((start + length - 1) % SEGMENTS))
        if length >= 5:
            out.append((np.uint64(mask), max_bits * length // SEGMENTS))
    return out


class Groups:
    """Joins members of one key and remembers the links that did so."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def links(left: np.ndarray, right: np.ndarray | None, start: int, max_bits: int) -> list[tuple[int, int]]:
    """Links of a spanning forest among ``left``, or between ``left`` and ``right``."""
    other = left if right is None else right
    both = left if right is None else np.concatenate((left, right))
    groups, out, masks = Groups(len(both)), [], _chain_masks(start, max_bits)
    rows = max(1, (1 << 22) // len(other))
    for at in range(0, len(left), rows):
        difference = left[at:at + rows, None] ^ other[None, :]
        a, b = np.nonzero(np.bitwise_count(difference & masks[0][0]) <= masks[0][1])
        for mask, most in masks[1:]:
            keep = np.bitwise_count(difference[a, b] & mask) <= most
            a, b = a[keep], b[keep]
        if right is None:
            keep = a + at < b
            a, b = a[keep], b[keep]
        else:
            b = b + len(left)
        out += [(int(both[i]), int(both[j])) for i, j in zip((a + at).tolist(), b.tolist()) if groups.join(i, j)]
    return out


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a`` - ``b`` between fingerprints (column ``bits``, distinct) at most ``max_bits`` apart.

    The links join exactly the fingerprints that all such pairs would join.
    """
    keys = _ring_keys(max_bits)
    rows = distinct.select("bits", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(mask - (mask >> 63 << 64))) for _, mask in keys))).alias("ring", "key"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Small keys give links; large ones give pairs of blocks."""
        def close(ring: int, members: list[np.ndarray]) -> None:
            bits = np.concatenate(members).view(np.uint64)
            if len(bits) <= BLOCK:
                found.extend(links(bits, None, keys[ring][0], max_bits))
                return
            blocks = [bits[i:i + BLOCK] for i in range(0, len(bits), BLOCK)]
            work.extend((ring, x, y) for i, x in enumerate(blocks) for y in (None, *blocks[i + 1:]))

        def out() -> Iterator[pa.RecordBatch]:
            if found:
                yield _links_batch(found)
                found.clear()
            while work:
                ring, x, y = work.pop()
                yield pa.RecordBatch.from_pydict({"a": pa.nulls(1, pa.int64()), "b": pa.nulls(1, pa.int64()), "ring": pa.array([ring], pa.int32()), "left": pa.array([x.tobytes()], pa.binary()),
                                                  "right": pa.array([None if y is None else y.tobytes()], pa.binary())})

        found, work, open_key, members = [], [], None, []
        for batch in batches:
            ring, key, bits = (np.asarray(batch.column(x)) for x in ("ring", "key", "bits"))
            if not len(ring):
                continue
            cuts = np.concatenate(([0], np.flatnonzero((ring[1:] != ring[:-1]) | (key[1:] != key[:-1])) + 1, [len(ring)]))
            if open_key is not None and open_key != (ring[0], key[0]):
                close(open_key[0], members)
                members = []
            single = np.diff(cuts) == 1
            single[0] = single[-1] = False  # the first and last key may go on in another batch
            for a, b in zip(cuts[:-1][~single].tolist(), cuts[1:][~single].tolist()):
                members.append(bits[a:b].copy())
                if b < len(ring):
                    close(int(ring[a]), members)
                    members = []
            open_key = (ring[-1], key[-1])
            yield from out()
        if members:
            close(int(open_key[0]), members)
        yield from out()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ready = batch.filter(batch.column("a").is_valid()).select(["a", "b"])
            if ready.num_rows:
                yield ready
            for row in batch.filter(batch.column("a").is_null()).to_pylist():
                right = None if row["right"] is None else np.frombuffer(row["right"], np.uint64)
                if found := links(np.frombuffer(row["left"], np.uint64), right, keys[row["ring"]][0], max_bits):
                    yield _links_batch(found).select(["a", "b"])

    return (rows.repartition("ring", "key").sortWithinPartitions("ring", "key")
            .mapInArrow(compared, "a long, b long, ring int, left binary, right binary")
            .repartition(rows.sparkSession.sparkContext.defaultParallelism * 4)
            .mapInArrow(blocks, "a long, b long").distinct())


def _links_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(found, np.uint64).view(np.int64).T
    n = len(found)
    return pa.RecordBatch.from_pydict({"a": pa.array(np.minimum(a, b)), "b": pa.array(np.maximum(a, b)), "ring": pa.nulls(n, pa.int32()), "left": pa.nulls(n, pa.binary()), "right": pa.nulls(n, pa.binary())})


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the least id that can be reached over fingerprints at most
    ``max_bits`` apart.  Null and empty texts have fingerprint 0 and link like any other;
    repeated rows stay; a row with a null id has its group's least id, null if none has one.
    """
    spark = docs.sparkSession
    hashed = materialize(fingerprints(docs, doc_id, text, shingle_words), new_run_dir(spark, "fingerprints"))
    distinct = materialize(hashed.groupBy("bits").agg(F.min("doc_id").alias("first")), new_run_dir(spark, "fingerprints"))
    roots = components(near_links(distinct.select("bits"), max_bits))
    rooted = distinct.join(roots, distinct["bits"] == roots["node"], "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = materialize(rooted.join(least, "root").select("bits", "component_id"), new_run_dir(spark, "fingerprints"))
    return hashed.join(labels, "bits").select("doc_id", "bits", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of every group of near duplicates: that with the least id.

    Of rows that share this id, one stays.  Rows without an id can't be told apart and stay.
    """
    found = near_duplicates(docs, doc_id, text, shingle_words, max_bits).where("doc_id is not null")
    chosen = found.groupBy(F.col("doc_id").alias("_listed")).agg(F.count_if(F.col("doc_id") == F.col("component_id")).alias("n")).where("n != 1")
    chosen = materialize(chosen, new_run_dir(docs.sparkSession, "near_duplicates"))
    # What goes is a short list next to what stays, so whole texts seldom have to be shuffled to meet it.
    listed = lambda rows: broadcast_if_small(rows.select("_listed"), MAX_BROADCAST_IDS)
    once = docs.join(listed(chosen), docs[doc_id] == F.col("_listed"), "left_anti")
    repeated = docs.join(listed(chosen.where("n > 1")), docs[doc_id] == F.col("_listed"), "left_semi")
    return once.union(repeated.dropDuplicates([doc_id]))
