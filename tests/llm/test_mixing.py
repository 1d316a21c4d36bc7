"""Mixing: weights, budgets, repeats and blocks, counted by hand."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from grantscape.llm.mixing import bisect, exponent, mix, mixed_documents


def documents(spark):
    return spark.range(4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("abc "), (F.col("id") % 5 + 1).cast("int")).alias("text"),
        F.when(F.col("id") < 2600, "big").when(F.col("id") < 3600, "middle").when(F.col("id") < 3900, "small").alias("source"), F.lit(1).alias("epoch"))


def test_bisect():
    assert bisect(lambda x: x >= 0.3) == pytest.approx(0.3, abs=1e-6)
    assert bisect(lambda x: True) == 0


@pytest.mark.parametrize("max_repeats", [1.0, 2.5])
def test_sources_get_their_weights_in_every_block(spark, max_repeats):
    rows = mix(documents(spark), max_repeats=max_repeats, block_tokens=4000).select("document.doc_id", "document.source", "epoch", "block", F.size(F.split("document.text", " ")).alias("n")).collect()
    uses, tokens, natural = collections.Counter(), collections.Counter(), collections.Counter()
    for r in rows:
        uses[r.doc_id] += 1
        tokens[r.source] += r.n
        natural[r.source] += r.n if r.epoch == 0 else 0
    assert len(uses) == 4000 and max(uses.values()) <= math.ceil(max_repeats)
    share = {s: n / natural["big"] for s, n in natural.items()}
    power = 1 - math.log(max_repeats) / -math.log(min(share.values()))
    for s, n in tokens.items():
        assert n / tokens["big"] == pytest.approx(share[s] ** power, rel=0.05)
    blocks = collections.defaultdict(collections.Counter)
    for r in rows:
        blocks[r.block][r.source] += r.n
    for block in blocks.values():
        assert block["big"] / sum(block.values()) == pytest.approx(tokens["big"] / sum(tokens.values()), abs=0.06)


def test_entropy_target(spark):
    sources = spark.createDataFrame([("a", 800), ("b", 100), ("c", 100)], "source string, tokens long")
    a = exponent(sources, max_repeats=100, entropy=1.2)
    z = [p**a for p in (0.8, 0.1, 0.1)]
    assert -sum(x / sum(z) * math.log2(x / sum(z)) for x in z) == pytest.approx(1.2, abs=1e-4)


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, block string"
    rows = [(1, None, None, "x"), (1, None, None, "x"), (2, "", "s", None), (None, "word " * 9, "s", None)]
    kept = mixed_documents(spark.createDataFrame(rows, schema), max_repeats=1.0)
    assert kept.columns == ["doc_id", "text", "source", "block"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows, key=str)
    assert mixed_documents(spark.createDataFrame([], schema)).collect() == []
