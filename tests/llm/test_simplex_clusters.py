"""Clusters of vectors made up for the tests, against a plain version."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantscape.llm.simplex_clusters import Simplex, cluster_vectors, nearest


def plain(rows, k, rounds, size):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(str(r[0]).encode()).hexdigest(), r[1]))[:k]]
    best = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(best(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i, best(v)[1], best(v)[0]) for i, v in kept), centroids


@pytest.mark.parametrize("n, k, size, seed", [(400, 7, 8, 1), (300, 16, 3, 2), (5, 16, 4, 3), (60, 1, 4, 4)])
def test_equals_plain_version(spark, n, k, size, seed):
    draw = random.Random(seed)
    rows = [(i, [draw.gauss(i % 4, 0.5) for _ in range(size)]) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(5)]  # repeated vectors
    rows += [(1000, None), (1001, [1.0]), (1002, [None] * size), (1003, [math.nan] * size), (1004, [math.inf] * size), (1005, [])]
    found = cluster_vectors(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(3), k, 3, size=size)
    members, centroids = plain(rows, k, 3, size)
    assert found.centroids == centroids
    assert sorted(tuple(r) for r in found.members.collect()) == members


def test_bounds_lose_no_nearest_centroid_and_skip_many():
    draw = np.random.default_rng(5)
    centres = draw.integers(-2000, 2000, (16, 64))
    vectors = centres[draw.integers(0, 16, 2000)] + draw.integers(-60, 60, (2000, 64))
    moved = centres + draw.integers(-20, 20, (16, 64))
    simplex = Simplex(centres, 16)
    cluster, distance = nearest(vectors, simplex.apexes(vectors), moved, simplex)
    exact = ((vectors[:, None] - moved) ** 2).sum(axis=2)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    apexes, tops = simplex.apexes(vectors), simplex.apexes(moved)
    lower = ((apexes[:, None] - tops) ** 2).sum(axis=2)
    upper = lower + 4 * apexes[:, None, -1] * tops[:, -1]
    assert (lower <= exact * (1 + 1e-9) + 1).all() and (upper >= exact * (1 - 1e-9) - 1).all()
    assert (lower > upper.min(axis=1)[:, None]).mean() > 0.9


def test_odd_tables(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert cluster_vectors(table([]), size=2).members.count() == 0
    same = cluster_vectors(table([(1, [0.5, 0.5])] * 4 + [(None, [0.5, 0.5])]), k=3, size=2)
    assert same.members.select("cluster", "distance").distinct().collect() == [(0, 0)] and same.members.count() == 5
    with pytest.raises(Exception, match="smaller scale"):
        cluster_vectors(table([(1, [1e30, 0.0])]), size=2).members.collect()
