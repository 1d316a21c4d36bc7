"""Learned labels and approximate profiles against exact computations."""

import os
import re

import pytest

from grantscape.plans import analytics, keywords, quality
from tests.compare import duckdb_over
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def test_approx_distinct_keywords_within_five_percent(spark, base):
    from pyspark.sql import functions as F

    from grantscape.plans import inputs

    projects = inputs.projects(spark, base)
    exact = keywords._distinct_rake(spark, base, projects).join(
        projects.select("project_id", "lead_funder"), "project_id").groupBy("lead_funder").agg(
        F.count_distinct("keyword").alias("n")).collect()
    exact = {r.lead_funder: r.n for r in exact}
    for r in keywords.approx_distinct_keywords(spark, base).collect():
        assert abs(r.approx_keywords - exact.get(r.lead_funder, 0)) <= 0.05 * max(exact.get(r.lead_funder, 0), 1)


def test_abstract_length_quantiles_within_one_percent_of_rank(spark, base):
    con = duckdb_over(base)
    rows = con.execute("""
        WITH cur AS (SELECT * FROM project_records
                     QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, page DESC, pos DESC) = 1)
        SELECT leadFunder, length(abstractText) FROM cur WHERE abstractText IS NOT NULL""").fetchall()
    by = {}
    for f, n in rows:
        by.setdefault(f, []).append(n)
    for r in quality.approx_abstract_length_quantiles(spark, base).collect():
        lengths = sorted(by[r.lead_funder])
        n = len(lengths)
        assert r.n_abstracts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_top_journals_bounds(spark, base):
    con = duckdb_over(base)
    rows = con.execute("SELECT trim(journalTitle) AS j, count(*) FROM publication_records "
                       "WHERE journalTitle IS NOT NULL GROUP BY 1").fetchall()
    true = dict(rows)
    n = sum(true.values())
    got = {r.journal: r.approx_count for r in quality.approx_top_journals(spark, base).collect()}
    assert all(j in got for j, c in true.items() if c > 0.01 * n)
    assert all(true[j] >= 0.005 * n and true[j] <= c <= true[j] + 0.001 * n for j, c in got.items())


def test_funding_median_is_the_lower_middle(spark, base):
    con = duckdb_over(base)
    rows = con.execute("""
        WITH cf AS (SELECT * FROM fund_records
                    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, page DESC, pos DESC) = 1),
        co AS (SELECT * FROM organisation_records
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, page DESC, pos DESC) = 1),
        f AS (SELECT co.name AS funder,
                     CASE WHEN "start" IS NULL THEN NULL
                          ELSE year(DATE '1970-01-01' + CAST(floor("start" / 86400000) AS INTEGER)) END AS year,
                     cf.valuePounds.amount AS amount
              FROM cf LEFT JOIN co ON co.id = regexp_extract(
                  list_filter(cf.links.link, lambda x: x.rel = 'FUNDER')[1].href, '[^/]*$')
              WHERE cf.valuePounds.currencyCode = 'GBP')
        SELECT funder, year, count(*), sum(amount), quantile_disc(amount, 0.5) FROM f GROUP BY ALL""").fetchall()
    want = {(f, y): (n, int(s), int(m) if m is not None else None) for f, y, n, s, m in rows}
    got = {(r.funder, r.year): (r.n_funds, r.total_pounds, r.median_pounds)
           for r in analytics.funding_by_funder_year(spark, base).collect()}
    assert got == want


def test_labels_are_scored_without_a_row_per_pair(spark):
    from grantscape.operators import naive_bayes as nb

    own = {0: ("wind", "farm"), 1: ("wind", "sea"), 2: ("gene", "cell"), 3: ("gene", "farm"), 4: ("sea",), 5: ("cell", "gene")}
    labels = {0: "energy", 1: "energy", 2: "biology", 3: "biology", 4: "ocean", 5: "biology"}
    terms = spark.createDataFrame([(d, t) for d, words in own.items() for t in words], "doc long, term string")
    names = spark.createDataFrame([("energy", "Wind energy"), ("biology", "Gene biology"), ("ocean", "The sea")], "label string, name string")
    model = nb.train(terms, spark.createDataFrame([(d, x, 1.0) for d, x in labels.items()], "doc long, label string, weight double"), names)
    expected = {}
    for doc, words in own.items():
        scores = {}
        for label in set(labels.values()):
            said = [r for r in model.weights.collect() if r.label == label and r.term in words]
            if said:
                scores[label] = sum(r.w for r in said if r.kind == "name") + model.learned_weight * max((r.w for r in said if r.kind == "learned"), default=0.0)
        expected |= {(doc, x): pytest.approx(s) for x, s in scores.items() if s > 0 and s >= model.ratio * max(scores.values())}
    found = nb.predict(model, terms)
    assert {(r.doc, r.label): r.score for r in found.collect()} == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(doc#\d+L?, label#", plan)  # only chosen labels are rows
