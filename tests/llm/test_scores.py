"""Text scores against the definitions worked out step by step."""

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from grantscape.llm import context_tree, word_frequency
from grantscape.llm.context_tree import DEPTH, score_texts
from grantscape.llm.word_frequency import score_by_words


def documents():
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["the", "then", "Other", "né", "x\ny"]) for _ in range(n))
    rows = [(i, i % 4 == 1, text(rng.randrange(12))) for i in range(30)]
    return rows + [(40, False, None), (41, None, ""), (42, True, "unseen words: zebra"), (None, False, "the"), (3, False, "same"), (3, False, "same")]


def lower(text):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())


def tree_scores(rows):
    """Counts every context's bits, weighs the tree from its leaves, and predicts bit by bit."""
    steps = lambda text: [((b"\0" * DEPTH + text + b"\0")[i:i + DEPTH], (text + b"\0")[i]) for i in range(len(text) + 1)]
    path = lambda context, symbol, bit: [(context[DEPTH - d:], bit, symbol >> (8 - bit)) for d in range(DEPTH + 1)]
    counts, children = collections.defaultdict(lambda: [0, 0]), collections.defaultdict(set)
    for _, held, text in rows:
        for context, symbol in () if held else steps(lower(text)):
            for bit in range(8):
                nodes = path(context, symbol, bit)
                for node in nodes:
                    counts[node][symbol >> (7 - bit) & 1] += 1
                for a, b in zip(nodes, nodes[1:]):
                    children[a].add(b)
    estimate = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
    weighted = {}
    for node in sorted(counts, key=lambda x: -len(x[0])):
        own = estimate(*counts[node])
        below = sum(weighted[x] for x in children[node])
        weighted[node] = own if len(node[0]) == DEPTH else math.log((math.exp(own) + math.exp(below)) / 2)
    out = []
    for _, _, text in rows:
        total = 0
        for context, symbol in steps(lower(text)):
            for bit in range(8):
                chance = 0.5
                for node in reversed(path(context, symbol, bit)):
                    a, b = counts.get(node, (0, 0))
                    share = 1 if len(node[0]) == DEPTH else math.exp(estimate(a, b) - weighted.get(node, 0)) / 2
                    chance = share * (b + 0.5) / (a + b + 1) + (1 - share) * chance
                total += math.log10(chance if symbol >> (7 - bit) & 1 else 1 - chance)
        out.append(total)
    return out


@pytest.mark.parametrize("block", [4_000_000, 150])
def test_context_tree(spark, monkeypatch, block):
    monkeypatch.setattr(context_tree, "BLOCK_STRINGS", block)
    monkeypatch.setattr(context_tree, "PART_STRINGS", block // 3)
    rows = documents()[::3]
    found = score_texts(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, held_out boolean, text string, score string"))
    assert found.columns == ["doc_id", "held_out", "text", "score"]
    expected = sorted(zip((str(r[0]) for r in rows), tree_scores(rows)))
    for (name, score), row in zip(expected, sorted(found.collect(), key=lambda r: (str(r.doc_id), r.score))):
        assert (name, pytest.approx(score, rel=1e-5)) == (str(row.doc_id), row.score)


@pytest.mark.parametrize("common, bucket", [(10_000, 8_000_000), (12, 20), (1, 3)])
def test_word_frequencies(spark, monkeypatch, common, bucket):
    monkeypatch.setattr(word_frequency, "COMMON", common)
    monkeypatch.setattr(word_frequency, "BUCKET_TOKENS", bucket)
    rows = documents()
    tokens = lambda text: [*lower(text).split(), None]
    seen = collections.Counter(t for _, held, text in rows if not held for t in tokens(text))
    n, v = sum(seen.values()), len(seen)
    expected = sorted((str(i), len(tokens(t)), sum(seen[x] > 0 for x in tokens(t)), n, round(sum(math.log10((seen[x] + 1) / (n + v + 1)) for x in tokens(t)), 6)) for i, _, t in rows)
    found = score_by_words(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string").withColumn("n_known", F.lit("x")).repartition(3))
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found.collect()) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, held_out boolean, text string")
    assert score_texts(docs).collect() == [] == score_by_words(docs).collect()
