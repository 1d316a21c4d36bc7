"""Near duplicates against fingerprints compared pair by pair."""

import random

import numpy as np
import pytest
import xxhash

from grantscape.llm import simhash
from grantscape.llm.simhash import fingerprint, keep_one_per_group, near_duplicates, near_links

from grantscape.operators.graphs import components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits, most=3):
    """Least position reachable over pairs at most ``most`` bits apart."""
    group = list(range(len(bits)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(bits):
            for j, b in enumerate(bits):
                if (a ^ b).bit_count() <= most and group[j] > group[i]:
                    group[j], changed = group[i], True
    return group


def test_fingerprints():
    for text in ("", "one", "One  two", "a b c", "a b c a b c a b c", "É é\tx y\nz ß " * 50):
        assert fingerprint(text.encode().lower()) == plain_fingerprint(text)


@pytest.mark.parametrize("block, most", [(4096, 3), (5, 3), (4096, 1)])
def test_links_join_what_all_pairs_join(spark, monkeypatch, block, most):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(most)
    bits = {0, (1 << 64) - 1}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(12):
            bits.add(x)
            for _ in range(rng.randrange(1, 6)):
                x ^= 1 << rng.choice([rng.randrange(64), rng.randrange(8)])
    bits = sorted(bits)
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    roots = dict(components(near_links(spark.createDataFrame([(x,) for x in signed], "bits long"), most)).collect())
    found = [roots.get(x, x) for x in signed]
    expected = plain_groups(bits, most)
    assert len(set(zip(found, expected))) == len(set(found)) == len(set(expected))


def documents():
    rng = random.Random(2)
    text = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    long = text(3000)
    rows = [(i, text(40)) for i in range(20)] + [(30, long), (31, long + " end"), (32, "start " + long), (12, long.upper()), (40, None), (41, ""), (42, " \n"),
                                                (50, "a b"), (50, "a b"), (None, text(30)), (None, "A  b")]
    return rows


def test_groups_of_documents(spark):
    rows = documents()
    found = near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, bits string"))
    bits = [plain_fingerprint(t) for _, t in rows]
    group = plain_groups(bits)
    least = {}
    for (doc, _), g in zip(rows, group):
        least[g] = min((x for x in (doc, least.get(g)) if x is not None), default=None)
    expected = [(doc, np.array([b], np.uint64).view(np.int64)[0], least[g]) for (doc, _), b, g in zip(rows, bits, group)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([*{x for x in least.values() if x is not None}, None, None], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == [] == keep_one_per_group(docs).collect()


def test_texts_stay_where_they_are(spark):
    """A short list of ids reaches the texts, also where Spark would not broadcast by itself."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = keep_one_per_group(spark.createDataFrame([(1, "a b"), (2, "a b"), (3, "c d e f")], "doc_id long, text string"))
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
