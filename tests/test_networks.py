"""Catalogue topics, organisation networks, concepts and evidence, worked out again in plain Python."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest

from grantscape.operators.graphs import weighted_pagerank
from grantscape.plans import analytics, inputs, networks
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)


def rows(spark, base, table):
    return spark.read.parquet(f"{base}/{table}.parquet").collect()


def test_organisation_groups(spark, base):
    orgs = inputs.latest_records(spark, base, "organisation_records", ["name", "website"]).collect()
    group = {r.id: r.id for r in orgs}
    forms = defaultdict(set)
    for r in orgs:
        name = re.sub(r"[\W_]+", " ", (r.name or "").lower()).strip()
        site = re.sub("^https?://", "", (r.website or "").strip(" ").lower()).rstrip("/")
        for form in (("name", name), ("site", site)):
            if form[1]:
                forms[form].add(r.id)
    changed = True
    while changed:
        changed = False
        for members in forms.values():
            least = min(group[m] for m in members)
            for m in members:
                if group[m] != least:
                    group[m], changed = least, True
    sizes = defaultdict(int)
    for g in group.values():
        sizes[g] += 1
    assert {r.org_id: (r.group_id, r.n_members) for r in networks.organisation_groups(spark, base).collect()} == {i: (g, sizes[g]) for i, g in group.items()}


def test_organisation_influence(spark, base):
    pairs = analytics.collaboration_pairs(spark, base).collect()
    names = sorted({x for r in pairs for x in (r.org_a, r.org_b)})
    at, n = {x: i for i, x in enumerate(names)}, len(names)
    weights = np.zeros((n, n))
    for r in pairs:
        weights[at[r.org_a], at[r.org_b]] = weights[at[r.org_b], at[r.org_a]] = r.n_projects
    exact = np.linalg.solve(np.eye(n) - 0.85 * (weights / weights.sum(0)), np.full(n, 0.15 / n))
    got = {r.org_id: r for r in networks.organisation_influence(spark, base).collect()}
    assert sorted(got) == names
    assert all(got[x].influence == pytest.approx(exact[i], rel=1e-4) and got[x].n_partners == np.count_nonzero(weights[i]) for x, i in at.items())


def test_rank_of_no_links(spark):
    assert weighted_pagerank(spark.createDataFrame([], "a string, b string, weight bigint")).collect() == []
