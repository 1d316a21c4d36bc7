"""Log probability of texts by single words, the baseline for better language models.

A word's chance is its smoothed frequency in the training texts.  Common words, of which
there are few by definition, are looked up where the texts lie.  The others grow with the
corpus and fit no single task, so they meet their counts in a shuffle: each task sends the
distinct words of a slice of texts, with the texts that hold them, to buckets of words, and
a bucket sends back one partial sum per text.  The number of buckets grows with the corpus,
so none does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from grantscape.llm.texts import NOT_SPACE, slices, span_hashes, text_bytes, word_spans
from grantscape.storage import materialize, new_run_dir, shuffle_partitions

#: Text whose words are sent together.
SENT_BYTES = 8 << 20
#: A word is common if more than one in so many tokens is that word; there can't be more common words than this.
COMMON = 10_000
#: Training tokens per bucket of words, at most.
BUCKET_TOKENS = 4_000_000

_END = np.uint64(0)  # stands for the end of a text, a word of its own
_ARRAYS = ["words", "uses", "texts", "counts"]


def _slice_words(part: pa.RecordBatch, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a slice, and the word and row of every token."""
    data, offsets = text_bytes(part.column(text))
    starts, ends, row = word_spans(data, offsets, NOT_SPACE)
    words, number = np.unique(np.concatenate((span_hashes(data, starts, ends), np.full(part.num_rows, _END))), return_inverse=True)
    return words, number, np.concatenate((row, np.arange(part.num_rows)))


def word_counts(docs: DataFrame, held_out: str, text: str) -> DataFrame:
    """``(word, n)``: how often each hashed word is in texts that aren't held out."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, text, SENT_BYTES)):
            words, number, row = _slice_words(part, text)
            training = ~np.asarray(part.column(held_out).fill_null(False)).astype(bool)
            n = np.bincount(number[training[row]], minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(words[n > 0].view(np.int64)), pa.array(n[n > 0])], ["word", "n"])

    return docs.select(held_out, text).mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_by_words(docs: DataFrame, held_out: str = "held_out", text: str = "text") -> DataFrame:
    """``docs`` without its text, with counts and a score for every row.

    ``n_tokens`` counts the words (between ASCII white space, A-Z as a-z) and the end;
    ``n_known`` those seen in training texts, where ``held_out`` is not true;
    ``train_tokens`` is the size of all training texts N.  ``base_score`` sums
    log10((c + 1) / (N + V + 1)) for words seen c times among V distinct ones.  Null and
    empty texts have their end only; the new columns replace ones of the same name.
    """
    spark = docs.sparkSession
    new = ["n_tokens", "n_known", "train_tokens", "base_score"]
    kept = [x for x in docs.columns if x != text and x not in new]
    table = materialize(word_counts(docs, held_out, text), new_run_dir(spark, "word_counts"))
    n, v = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = table.where(F.col("n") * COMMON > n).toArrow()
    order = np.argsort(np.asarray(common.column("word")).view(np.uint64))
    common_words, common_counts = np.asarray(common.column("word")).view(np.uint64)[order], np.asarray(common.column("n"))[order]
    buckets = max(n // BUCKET_TOKENS + 1, shuffle_partitions(spark))
    about = T.StructType([docs.schema[x] for x in kept] + [T.StructField("n_tokens", T.LongType()), T.StructField("sum", T.DoubleType()), T.StructField("known", T.LongType())])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        names = ["bucket", "slice", "size", *_ARRAYS, "rows"]
        for part in (x for batch in batches for x in slices(batch, text, SENT_BYTES)):
            size = part.num_rows
            words, used, row = _slice_words(part, text)
            at = np.searchsorted(common_words, words)
            here = np.append(common_words, _END)[at] == words if len(common_words) else np.zeros(len(words), bool)
            here &= at < len(common_words)
            value = np.log10(np.append(common_counts, 0)[at] + 1.0) * here
            own = [pa.array(np.bincount(row, minlength=size)), pa.array(np.bincount(row, value[used], size)), pa.array(np.bincount(row[here[used]], minlength=size))]
            rows = pa.StructArray.from_arrays([*(part.column(x) for x in kept), *own], about.names)
            # The rows need no look-up: they travel as a group of their own, to meet their sums by slice.
            yield pa.RecordBatch.from_arrays([pa.array([-1 - number]), pa.array([number]), pa.array([size], pa.int32()), *(pa.array([b""], pa.binary()) for _ in _ARRAYS),
                                              pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), rows)], names)
            pair, count = np.unique(used[~here[used]] * size + row[~here[used]], return_counts=True)  # in order of words
            used, row = pair // size, pair % size
            bucket = (words % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket[used], kind="stable")
            used, row, count = used[order], row[order], count[order]
            for start, stop in (lambda cuts: zip(cuts, [*cuts[1:], len(used)]))(np.flatnonzero(np.diff(bucket[used], prepend=-1)).tolist()):
                own_words, uses = np.unique(used[start:stop], return_inverse=True)
                arrays = [words[own_words], uses.astype(np.uint32), row[start:stop].astype(np.uint32), count[start:stop].astype(np.uint32)]
                yield pa.RecordBatch.from_arrays([pa.array([int(bucket[used[start]])]), pa.array([number]), pa.array([size], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in arrays),
                                                  pa.ListArray.from_arrays(pa.array([0, 0], pa.int32()), rows[:0])], names)
            number += 1

    def looked_up(sent: pa.Table, counts: pa.Table) -> pa.Table:
        words = np.asarray(counts.column("word")).view(np.uint64)
        order = np.argsort(words)
        words, counts = np.append(words[order], _END), np.append(np.asarray(counts.column("n"))[order], 0)
        read = lambda name, kind: (np.frombuffer(x.as_buffer(), kind) for x in sent.column(name))
        sums, seen = [], []
        for own, used, row, count, size in zip(read("words", np.uint64), read("uses", np.uint32), read("texts", np.uint32), read("counts", np.uint32), sent.column("size").to_pylist()):
            at = np.searchsorted(words[:-1], own)
            n = np.where(words[at] == own, counts[at], 0)[used] if len(own) else np.zeros(0)
            sums.append(np.bincount(row, np.log10(n + 1.0) * count, size).tobytes())
            seen.append(np.bincount(row, (n > 0) * count, size).astype(np.uint32).tobytes())
        return pa.table({"slice": sent.column("slice"), "sums": pa.array(sums, pa.binary()), "seen": pa.array(seen, pa.binary()), "rows": sent.column("rows")})

    def summed(group: pa.Table) -> pa.Table:
        total = lambda name, kind: np.sum([np.frombuffer(x, kind) for x in group.column(name).to_pylist()], axis=0)
        rows = group.column("rows").combine_chunks().flatten()
        return pa.table({"row": rows, "sum": total("sums", np.float64), "n_known": total("seen", np.uint32).astype(np.int64)})

    row_type = about.simpleString()
    sent = docs.select(*kept, text).mapInArrow(spread, f"bucket long, slice long, size int, {', '.join(f'{x} binary' for x in _ARRAYS)}, rows array<{row_type}>")
    rare = table.where(F.col("n") * COMMON <= n)
    bucket = F.expr(f"cast(pmod(cast(word as decimal(20)) + if(word < 0, 18446744073709551616BD, 0BD), {buckets}) as long)")  # of the unsigned number
    found = sent.groupBy("bucket").cogroup(rare.withColumn("bucket", bucket).groupBy("bucket")).applyInArrow(looked_up, f"slice long, sums binary, seen binary, rows array<{row_type}>")
    sums = found.groupBy("slice").applyInArrow(summed, f"row {row_type}, sum double, n_known long")
    base = F.col("row.sum") + F.col("sum") - F.col("row.n_tokens") * F.log10(F.lit(float(n + v + 1)))
    return sums.select(*(F.col("row")[x].alias(x) for x in [*kept, "n_tokens"]), (F.col("row.known") + F.col("n_known")).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"))
