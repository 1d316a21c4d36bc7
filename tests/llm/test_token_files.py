"""Token files: exact round trips and the order of documents."""

import glob
import os
import random
import zlib
from array import array

import pytest
import zstandard
from tokenizers import Tokenizer

import corpus_pipeline
from grantscape.llm import token_files
from grantscape.llm.token_files import Frames, read_tokens, token_index, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def encoded(text):
    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    return [*plain.encode(text or "", add_special_tokens=False).ids, 0]


def texts():
    rng = random.Random(3)
    parts = ["a", "don't", " ", "  ", "\n", "\n\n", "\t", "é", "ß!", "x,y", "3.14", "…", " ", " ", "\x1c", "'s", ",", "漢字", "<|endoftext|>", "\r\n", "😀", "##", "Ab9."]
    return ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]


def test_round_trip_equals_the_library(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 2000)
    rows = [(i * 7 % 300, t, "x") for i, t in enumerate(texts())] + [(500, None, "x"), (501, "", "x"), (502, "long " * 30000, "x"), (-5, "first", "x")]
    out = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5), out, tokenizer)
    expected = {i: encoded(t) for i, t, _ in rows}
    assert {r.doc_id: r.tokens for r in read_tokens(spark, out).collect()} == expected
    assert {r.doc_id: r.tokens for r in read_tokens(spark, out, doc_ids=[500, 7]).collect()} == {i: expected[i] for i in (500, 7)}
    start = 0
    for row in token_index(spark, out).orderBy("doc_id").collect():
        data = array("I", expected[row.doc_id]).tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(data) // 4, zlib.crc32(data))
        start += row.n_tokens
    assert len(glob.glob(f"{out}/part-*")) > 5


def test_files_are_plain_zstandard_with_checked_frames(spark, tokenizer, tmp_path):
    out = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string"), out, tokenizer)
    assert sorted(read_tokens(spark, out).collect(), key=str) == sorted(
        [(i, len(encoded(t)), encoded(t)) for i, t in ((1, "one two"), (1, "one two"), (None, "three"))], key=str)
    for name in glob.glob(f"{out}/part-*"):
        data = open(name, "rb").read()
        frames = Frames(data)
        whole = b"".join(frames.read(i) for i in range(len(frames)))
        assert zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read() == whole
        at = frames.table[1][0] + frames.table[1][1] - 1
        with pytest.raises((ValueError, zstandard.ZstdError)):
            Frames(data[:at] + bytes([data[at] ^ 255]) + data[at + 1:]).read(1)


def test_empty_table(spark, tokenizer, tmp_path):
    out = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), out, tokenizer)
    assert read_tokens(spark, out).collect() == [] == token_index(spark, out).collect()


def test_the_mixed_order_reaches_the_files(spark, tmp_path):
    path = str(tmp_path / "mixed")
    ids = [(i * 37 % 101, f"text {i * 37 % 101}") for i in range(300)]
    spark.createDataFrame(ids, "doc_id long, text string").coalesce(1).write.option("maxRecordsPerFile", 40).parquet(path)
    found = corpus_pipeline.write_tokens(spark, spark.read.parquet(path), "").orderBy("start").collect()
    assert [r.doc_id for r in found] == [i for i, _ in ids]
