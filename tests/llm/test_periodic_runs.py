"""Runs of texts made up for the tests, against a plain search by period."""

import random

import numpy as np
from pyspark.sql import functions as F

from grantscape.llm.periodic_runs import collapse_runs, find_runs, repetitive_parts


def plain_runs(words, least, times):
    found = {}
    for period in range(1, len(words) // times + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(least, times * period):
                found.setdefault((i, j + period - i), period)  # the smallest period comes first
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looped(draw, n, kinds):
    words = [draw.randrange(kinds) for _ in range(n)]
    for _ in range(draw.randrange(3)):
        a, period = draw.randrange(n), draw.randrange(1, 12)
        b = draw.randrange(a, n)
        words[a:b] = [words[min(a + i % period, n - 1)] for i in range(b - a)]
    return words


def test_equals_plain_search():
    draw = random.Random(1)
    for _ in range(1500):
        words = looped(draw, draw.randrange(1, 90), draw.choice([1, 2, 4, 30]))
        least, times = draw.choice([(2, 2), (8, 2), (10, 3), (24, 3)])
        expected = plain_runs(words, least, times)
        assert [tuple(x) for x in find_runs(np.array(words), least, times).tolist()] == expected
        keys = np.array(words, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        parts = repetitive_parts(keys, np.zeros(len(words), np.int64), least, times)
        assert all(any(a <= start and start + length <= b for a, b in parts) for start, length, _ in expected)


def test_collapsed_texts(spark):
    draw = random.Random(2)
    texts = [" ".join(f"w{x}é" if x % 2 else f"{x}" for x in looped(draw, draw.randrange(1, 400), draw.choice([2, 50]))) for _ in range(60)]
    texts += [None, "", " \n\t ", "one", " a\n" * 50, "b c " * 7 + "b", "b c " * 12, "  x" * 30, ("long text of many words that loops " * 30_000), "copy " * 40, "copy " * 40]
    docs = spark.createDataFrame([(i // 2 if i > 5 else i, x, [1]) for i, x in enumerate(texts)], "doc_id int, text string, runs array<int>").coalesce(2)
    found = collapse_runs(docs.withColumnRenamed("text", "body"), text="body").withColumn("sha", F.sha1("text")).collect()
    assert len(found) == len(texts)
    expected = []
    for i, text in enumerate(texts):
        words = [x for x in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if x]
        runs = plain_runs(words, 24, 3) if len(words) < 1000 else [(0, len(words), 7)]
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        expected.append((i // 2 if i > 5 else i, len(words), runs, " ".join(x for at, x in enumerate(words) if at not in dropped)))
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in found) == sorted(expected)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
