"""Text statistics against plain Python, and rules on texts they were not learned from."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from grantscape.llm.decision_list import Rule, fit_rules, learn_rules, text_statistics, verdict


def plain_counts(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered.update((i, i + 1, i + 2))
    lines = [x for x in text.split("\n") if x.encode().split()]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_counts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t ", "a", "a b", "a a a a", "x y z x y z", "é# b\x0bc", "one\n two\none\n\n\nONE", "😀 |<> 😀"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "dd*", "\t"]) for _ in range(rng.randrange(80))) for _ in range(60)]
    found = text_statistics(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, words int"))
    assert {r[0]: tuple(r[1:6]) for r in found.collect()} == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_rules_hold_on_other_texts():
    rng = np.random.default_rng(3)
    columns = {"symbols": rng.random(3000), "capitals": rng.random(3000)}
    poor = (columns["symbols"] > 0.8) & (columns["capitals"] > 0.5) | (columns["capitals"] <= 0.1)
    rules = learn_rules({k: v[:2000] for k, v in columns.items()}, poor[:2000])
    found = np.zeros(1000, bool)
    for rule in rules:
        found |= rule.covers({k: v[2000:] for k, v in columns.items()})
    assert (found == poor[2000:]).mean() > 0.97
    assert learn_rules({"symbols": rng.random(500)}, rng.random(500) < 0.3) == []


def test_as_many_rules_as_the_texts_need():
    rng = np.random.default_rng(4)
    values = rng.random(20_000)
    poor = (values * 30).astype(int) % 2 == 1  # fifteen separate ranges
    rules = learn_rules({"symbols": values[:15_000]}, poor[:15_000])
    found = np.any([rule.covers({"symbols": values[15_000:]}) for rule in rules], axis=0)
    assert len(rules) > 12 and (found == poor[15_000:]).mean() > 0.95


def test_verdict_takes_the_first_rule_that_holds(spark):
    rows = spark.createDataFrame([(1, 0.9, 0.1), (2, 0.1, 0.9), (3, 0.1, 0.1)], "doc_id long, symbols double, capitals double")
    rules = [Rule([("symbols", True, 0.5)]), Rule([("capitals", True, 0.5), ("symbols", False, 0.2)])]
    assert {r.doc_id: r.kept for r in rows.withColumn("kept", verdict(rules)).collect()} == {1: False, 2: False, 3: True}
    assert rows.select(verdict([]).alias("kept")).where("kept").count() == 3


def test_learned_from_labels(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit("word "), 60), F.when(F.col("id") % 4 == 0, F.repeat(F.lit("$$$ "), 40)).otherwise("")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality")).union(spark.createDataFrame([(None, 0), (3, None)], "doc_id long, quality int"))
    statistics = text_statistics(docs)
    kept = statistics.select("doc_id", verdict(fit_rules(statistics, labels)).alias("kept")).collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in kept)
    assert fit_rules(statistics, labels.limit(0)) == [] and fit_rules(statistics.limit(0), labels) == []
