"""Benchmark passages against a search that compares every window of words."""

import random
import re

import numpy as np
import pytest

from grantscape.llm import contamination
from grantscape.llm.contamination import FMIndex, find_passages, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for at in range(max(len(w) - size, 0) + 1 if w and item is not None else 0):
            windows.setdefault(tuple(w[at:at + size]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for at in range(len(w)):
            for length in {len(x) for x in windows}:
                if (x := tuple(w[at:at + length])) in windows and len(x) == length:
                    hit.update(range(at, at + length))
                    found |= windows[x]
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def rows(frame):
    return sorted(((r.doc_id, r.n_words, sum(p.n_words for p in r.passages), list(r.items)) for r in frame.collect()), key=str)


def sample():
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["the", "of", "É", "a1", "to", "x-y", "and,", "Zo"]) for _ in range(n))
    items = [(1, text(25)), (2, text(14)), (3, "the OF to"), (4, None), (5, " .. "), (6, text(10)), (7, None), (1, text(12)), (None, text(12))]
    items.append((8, items[0][1]))
    docs = [(i, text(rng.randrange(60))) for i in range(60)]
    docs += [(100, "New. " + items[0][1].upper() + "! " + items[1][1]), (101, None), (102, ""), (103, items[0][1]), (103, items[0][1]),
             (104, "é" * 5000 + " " + items[5][1] + " end"), (None, items[1][1]), (105, (items[1][1] + "\n") * 40)]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_equals_comparison_of_all_windows(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    docs, items = sample()
    found = find_passages(spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, found int"),
                          spark.createDataFrame(items, "item_id long, text string"))
    assert rows(found) == brute_force(docs, items)


def test_passages_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Début é. {item}. Fin"), (2, "one two three"), (3, None), (4, item)]
    left = remove_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([("a", item)], "item_id string, text string"))
    assert dict(left.collect()) == {1: "Début é. . Fin", 2: "one two three", 3: None, 4: ""}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, items).collect() == []
    assert rows(find_passages(spark.createDataFrame([(1, "a b")], docs.schema), items)) == [(1, 2, 0, [])]


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 3, 500)
    phrases = np.array([[1, 2, 0], [2, 2, 1], [0, 1, 0]])
    phrase, at = FMIndex(text, 3).search(phrases, np.array([3, 3, 2]))
    expected = {(p, i) for p, (x, n) in enumerate(zip(phrases, (3, 3, 2))) for i in range(501 - n) if (text[i:i + n] == x[:n]).all()}
    assert set(zip(phrase.tolist(), at.tolist())) == expected and len(at) == len(expected)
