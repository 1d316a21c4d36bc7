"""Field changes, phrases by an outside model and entities in context, against plain-Python versions."""

import collections
import json
import os
import re

import numpy as np
import pytest
from grantscape.operators import entity_context
from grantscape.operators.tokens import tokenize
from grantscape.plans import annotate, collect
from tests.conftest import data_root

KEYS = {"projects": "project", "outcomes/publications": "publication", "organisations": "organisation", "funds": "fund"}


def rows(spark, base, table):
    return spark.read.parquet(f"{base}/{table}.parquet").collect()


def current(spark, base):
    latest = {}
    for r in rows(spark, base, "project_records"):
        if r.id not in latest or (r.run_id, r.page, r.pos) > (latest[r.id].run_id, latest[r.id].page, latest[r.id].pos):
            latest[r.id] = r
    return latest


def paths(value, path=""):
    found = {(path, {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array"}.get(type(value)))}
    inner = value.items() if isinstance(value, dict) else ((None, x) for x in value) if isinstance(value, list) else ()
    for key, x in inner:
        found |= paths(x, f"{path}[]" if key is None else f"{path}.{key}".lstrip("."))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_changes(spark, scale):
    base = os.path.join(data_root(), scale)
    latest = {}
    for r in rows(spark, base, "api_pages"):
        try:
            records = json.loads(r.body or "")[KEYS[r.endpoint]]
        except (ValueError, KeyError, TypeError):
            continue
        key = (r.endpoint, r.run_id, r.page)
        if isinstance(records, list) and (key not in latest or r.fetched_at > latest[key][0]):
            latest[key] = (r.fetched_at, records)
    runs = collections.defaultdict(lambda: collections.defaultdict(lambda: [0, set()]))
    for (endpoint, run, _), (_, records) in latest.items():
        for record in (x for x in records if isinstance(x, dict)):
            found = paths(record)
            for path in {p for p, _ in found if p}:
                runs[endpoint, run][path][0] += 1
                runs[endpoint, run][path][1] |= {t for p, t in found if p == path and t}
    expected = {}
    for endpoint, run in runs:
        before = max((r for e, r in runs if e == endpoint and r < run), default=None)
        own, old = runs[endpoint, run], runs[endpoint, before] if before else {}
        for path in {*own, *old}:
            n, types = own[path] if path in own else (0, set())
            if before is None:
                change = "first"
            elif path not in old or path not in own:
                change = "missing" if path in old else "new"
            else:
                change = "retyped" if types and old[path][1] and types != old[path][1] else "same"
            expected[endpoint, run, path] = (n, sorted(types), change)
    found = {(r.endpoint, r.run_id, r.path): (r.n_records, r.types, r.change) for r in collect.field_changes(spark, base).collect()}
    assert found == {k: v for k, v in expected.items()} and len(found) > 50


def test_a_name_means_different_things_in_different_texts(spark):
    # Made up for the test: "mercury" is a planet among planets, and a metal among metals.
    aliases = spark.createDataFrame([("mercury", "planet", 5, 900), ("mercury", "metal", 5, 900), ("mercury", "rare", 9, 3), ("venus", "Venus", 4, 900), ("lead ore", "Lead", 4, 900), ("lead", "Lead", 4, 900)],
                                    "surface string, uri string, pair_count long, support long")
    vectors = spark.createDataFrame([("planet", [1.0, 0.1]), ("Venus", [1.0, 0.0]), ("metal", [0.1, 1.0]), ("Lead", [0.0, 1.0])], "uri string, vector array<double>")
    docs = spark.createDataFrame([("a", "Mercury and Venus."), ("b", "Mercury, lead ore"), ("c", "Mercury"), ("d", "nothing")], "id string, text string")
    found = entity_context.link_in_context(tokenize(docs), entity_context.candidates(aliases), vectors)
    assert {(r.id, r.surface, r.uri) for r in found.collect()} == {("a", "mercury", "planet"), ("a", "venus", "Venus"), ("b", "mercury", "metal"), ("b", "lead ore", "Lead"), ("c", "mercury", "metal")}


def test_entities_in_context_equal_an_iterated_walk(spark):
    base = os.path.join(data_root(), "sf0.01")
    terms = {r.term: np.array(r.vector, float) for r in rows(spark, base, "term_vectors")}
    pairs, totals = collections.defaultdict(lambda: [0, 0]), collections.Counter()
    for r in rows(spark, base, "entity_aliases"):
        pair = pairs[r.surface, r.uri]
        pair[:] = pair[0] + r.pair_count, max(pair[1], r.support)
        totals[r.surface] += r.pair_count
    meanings = collections.defaultdict(dict)
    for (surface, uri), (n, support) in pairs.items():
        if support >= 200:
            meanings[surface][uri] = n / totals[surface]
    unit = lambda v: v / np.linalg.norm(v) if v.any() else v
    vector = lambda uri: unit(sum((terms.get(w, 0) for w in re.findall(r"\w+", uri.removeprefix("http://kb.example.org/resource/").replace("_", " ").lower())), np.zeros(64)))
    expected = {}
    for i, r in current(spark, base).items():
        words = [] if r.title is None or r.abstractText is None else re.findall(r"\w+", f"{r.title} {r.abstractText}".lower())
        spans = [(a, a + n, s) for n in (1, 2, 3) for a in range(len(words) - n + 1) if (s := " ".join(words[a:a + n])) in meanings]
        names = {s for a, b, s in spans if not any(c <= a and b <= d and (c, d) != (a, b) for c, d, _ in spans)}
        nodes = sorted((s, u, p) for s in names for u, p in meanings[s].items())
        if not nodes:
            continue
        prior = np.array([p for *_, p in nodes]) / sum(p for *_, p in nodes)
        own = np.stack([vector(u) for _, u, _ in nodes])
        ties = np.array([[max(own[x] @ own[y], 0) if nodes[x][0] != nodes[y][0] else 0 for y in range(len(nodes))] for x in range(len(nodes))])
        share = ties / np.where(ties.sum(axis=0) > 0, ties.sum(axis=0), 1)
        strength = prior
        for _ in range(300):
            strength = 0.15 * prior + 0.85 * share @ strength
        for name in names:
            total = sum(x for x, n in zip(strength, nodes) if n[0] == name)
            best = min((-round(x / total, 9), n[1]) for x, n in zip(strength, nodes) if n[0] == name)
            if -best[0] >= 0.5:
                expected[i, name] = (best[1], pytest.approx(-best[0], abs=1e-6))
    found = {(r.project_id, r.surface): (r.uri, r.confidence) for r in annotate.link_entities_in_context(spark, base).collect()}
    assert found == expected and len(found) > 100
