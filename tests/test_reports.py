"""Keyword, journal and history reports against plain-Python versions."""

import collections
import json
import os
from datetime import datetime, timezone

import pytest

from grantscape.operators.schemas import PROJECT_COLUMNS
from grantscape.plans import analytics, annotate, collect, history, inputs, keywords
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)


def latest(spark, base, table):
    found = {}
    for r in spark.read.parquet(f"{base}/{table}.parquet").collect():
        if r.id not in found or (r.run_id, r.page, r.pos) > (found[r.id].run_id, found[r.id].page, found[r.id].pos):
            found[r.id] = r
    return found


def target(record, rel):
    links = (record.links.link if record.links else None) or []
    return next((x.href.rsplit("/", 1)[-1] for x in links if x.rel == rel), None)


def year(ms):
    return None if ms is None else datetime.fromtimestamp(ms / 1000, timezone.utc).year


def top(counts, k):
    """Rank and item of each group's ``k`` greatest, ties in binary order."""
    groups = collections.defaultdict(list)
    for (group, item), n in counts.items():
        groups[group].append((-n, item.encode()))
    return {(g, rank, item.decode(), -n) for g, found in groups.items() for rank, (n, item) in enumerate(sorted(found)[:k], 1)}


@pytest.fixture(scope="module")
def phrases(spark, base):
    return {r.project_id: r.rake_keywords for r in annotate.annotate_rake(spark, base).collect()}


def test_keyword_trends(spark, base, phrases):
    starts = collections.defaultdict(list)
    for r in latest(spark, base, "fund_records").values():
        if r.start is not None:
            starts[target(r, "PROJECT")].append(r.start)
    counts = collections.Counter((year(min(starts[p])), x) for p, found in phrases.items() if p in starts for x in set(found))
    assert {tuple(r) for r in keywords.keyword_trends(spark, base).select("year", "rank", "keyword", "n_projects").collect()} == top(counts, 20)


def test_topic_keyword_profile(spark, base, phrases):
    weights = collections.Counter()
    for i, r in latest(spark, base, "project_records").items():
        for t in (r.researchTopics.researchTopic if r.researchTopics else None) or []:
            if t and t.percentage is not None:
                weights.update({(t.id, x): t.percentage / 100 for x in set(phrases[i])})
    found = keywords.topic_keyword_profile(spark, base).collect()
    assert len({(r.topic_id, r.rank) for r in found}) == len(found) == len(top(weights, 10))
    by_topic = collections.defaultdict(list)
    for r in found:
        assert r.weight == pytest.approx(weights[r.topic_id, r.keyword])
        by_topic[r.topic_id].append((r.rank, r.weight))
    for t, ranked in by_topic.items():  # no phrase left out weighs more than one listed
        listed = sorted(ranked)
        best = sorted((w for (topic, _), w in weights.items() if topic == t), reverse=True)[:10]
        assert [w for _, w in listed] == pytest.approx(best)


def test_agreement_and_consensus_of_extractors(spark, base, phrases):
    own = {p: [{x.lower() for x in found}] for p, found in phrases.items()}
    for job, column in ((annotate.annotate_vector_keyphrases, "keybert_keywords"), (annotate.annotate_entities, "dbp_keywords")):
        for r in job(spark, base).collect():
            own[r.project_id].append({x.lower() for x in r[column]})
    share = lambda a, b: len(a & b) / len(a | b) if a | b else None
    found = {r.project_id: (r.jaccard_rake_vector, r.jaccard_rake_dbp, r.n_shared) for r in keywords.extractor_agreement(spark, base).collect()}
    assert found == {p: (share(a, b), share(a, c), len(a & b & c)) for p, (a, b, c) in own.items()}
    votes = {(p, x): sum(x in s for s in sets) for p, sets in own.items() for x in set.union(*sets)}
    assert {(r.project_id, r.keyword): r.votes for r in keywords.consensus_keywords(spark, base).collect()} == {k: n for k, n in votes.items() if n > 1}


def test_top_journals_per_funder(spark, base):
    projects, counts = latest(spark, base, "project_records"), collections.Counter()
    for r in latest(spark, base, "publication_records").values():
        project = projects.get(target(r, "PROJECT"))
        if project and r.journalTitle is not None:
            counts[project.leadFunder, r.journalTitle.strip(" ")] += 1
    found = analytics.top_journals_per_funder(spark, base).select("lead_funder", "rank", "journal", "n_publications").collect()
    assert {tuple(r) for r in found} == top(counts, 10)


def test_collected_projects_are_annotated(spark, base):
    if base.endswith("odd"):
        pytest.skip("one table is enough for the slowest job")
    found = {r.project_id: r for r in annotate.collect_and_annotate(spark, base).collect()}
    collected = collect.collect_projects(spark, base)
    texts = annotate.text_inputs(spark, base, collected)
    assert {i: r.rake_keywords for i, r in found.items()} == {r.project_id: r.rake_keywords for r in annotate.rake_table(texts).collect()}
    assert {i: r.dbp_keywords for i, r in found.items()} == {r.project_id: r.dbp_keywords for r in annotate.entity_table(texts).collect()}
    assert set(found) == {r.project_id for r in collected.collect()} and all(len(r.keybert_keywords) <= 5 and len(r.yake_keywords) <= 20 for r in found.values())


def test_timeline_restores_the_table_of_any_moment(spark, base, tmp_path):
    plain = lambda r: json.dumps({x: r[x] for x in PROJECT_COLUMNS}, default=lambda x: x.asDict(recursive=True), sort_keys=True)
    periods = history.project_timeline(spark, base).collect()
    assert len({(r.project_id, r.valid_from) for r in periods}) == len(periods)
    records = spark.read.parquet(f"{base}/project_records.parquet")
    moments = sorted({r.fetched_at for r in records.select("fetched_at").distinct().collect()})
    for number, moment in enumerate(moments[::max(1, len(moments) // 4)] + moments[-1:]):
        known = str(tmp_path / str(number))
        records.where(records.fetched_at <= moment).write.parquet(f"{known}/project_records.parquet")
        valid = [plain(r) for r in periods if r.valid_from <= moment and (r.valid_to is None or r.valid_to > moment)]
        assert sorted(valid) == sorted(plain(r) for r in inputs.projects(spark, known).collect())
    by_project = collections.defaultdict(list)
    for r in sorted(periods, key=lambda r: r.valid_from):
        if by_project[r.project_id]:
            last = by_project[r.project_id][-1]
            assert last.valid_to == r.valid_from and plain(last) != plain(r)
        by_project[r.project_id].append(r)
    assert all(found[-1].valid_to is None for found in by_project.values())
