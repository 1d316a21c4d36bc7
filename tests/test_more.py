"""More jobs against plain-Python versions and exact round trips over the sf0.01 tables."""

import json
import os
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from grantscape.plans import annotate, analytics, collect, keywords
from tests.conftest import data_root

KEYS = {"projects": "project", "outcomes/publications": "publication", "organisations": "organisation",
        "funds": "fund"}


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def _q(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("api_pages", "project_records", "entity_aliases", "lexicon", "term_vectors", "taxonomy_nodes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _python_candidates(base, endpoint, fixed_bound=None):
    rows = _q(base, f"SELECT run_id, page, fetched_at, body FROM api_pages WHERE endpoint = '{endpoint}'")
    key = KEYS[endpoint]
    usable = {}
    for run, page, at, body in rows:
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get(key), list):
            if (run, page) not in usable or at > usable[(run, page)][0]:
                usable[(run, page)] = (at, doc)
    out = []
    for run in {r for r, _ in usable}:
        first = usable.get((run, 1))
        bound = fixed_bound or (first[1].get("totalPages") if first else None) or 1
        empties = [p for (r, p), (_, d) in usable.items() if r == run and not d[key]]
        stop = min(empties) if empties else None
        for (r, p), (_, d) in usable.items():
            if r == run and p <= bound and (stop is None or p < stop):
                out += [((run, p, pos), rec) for pos, rec in enumerate(d[key])]
    return out


def _latest(cands, keyf):
    best = {}
    for order, rec in cands:
        k = keyf(rec)
        if k not in best or order > best[k][0]:
            best[k] = (order, rec)
    return best


def _first_link(rec, rel):
    links = ((rec.get("links") or {}).get("link")) or []
    for x in links:
        if x.get("rel") == rel:
            return x.get("href", "").rsplit("/", 1)[-1]
    return None


def test_collect_publications_organisations_funds(spark, base):
    pubs = _latest(_python_candidates(base, "outcomes/publications"),
                   lambda r: (_first_link(r, "PROJECT"), r["id"]))
    got = {(r.project_id, r.outcome_id): r.title for r in collect.collect_publications(spark, base).collect()}
    assert got == {k: v[1].get("title") for k, v in pubs.items()}
    orgs = _latest(_python_candidates(base, "organisations"), lambda r: r["id"])
    got = {r.id: (r.name, r.page_fetched_from) for r in collect.collect_organisations(spark, base).collect()}
    assert got == {k: (v[1].get("name"), v[0][1]) for k, v in orgs.items()}
    funds = _latest(_python_candidates(base, "funds"), lambda r: r["id"])
    got = {r.id: r.value for r in collect.collect_funds(spark, base).collect()}
    assert got == {k: (v[1].get("valuePounds") or {}).get("amount") for k, v in funds.items()}


def test_collect_test_mode_reads_two_pages(spark, base):
    want = _latest(_python_candidates(base, "projects", fixed_bound=2), lambda r: r["id"])
    got = {r.project_id for r in collect.collect_projects_test_mode(spark, base).collect()}
    assert got == set(want)


def test_corpus_columns_equal_single_extractors(spark, base):
    corpus = {r.project_id: r for r in annotate.annotate_corpus(spark, base).collect()}
    rake = {r.project_id: r.rake_keywords for r in annotate.annotate_rake(spark, base).collect()}
    ents = {r.project_id: r.dbp_keywords for r in annotate.annotate_entities(spark, base).collect()}
    vec = {r.project_id: r.keybert_keywords for r in annotate.annotate_vector_keyphrases(spark, base).collect()}
    assert set(corpus) == set(rake)
    for pid, row in corpus.items():
        assert row.rake_keywords == rake[pid] and row.dbp_keywords == ents[pid]
        assert row.keybert_keywords == vec[pid] and len(row.yake_keywords) <= 20


def test_refresh_ends_equal_to_full_annotation(spark, base):
    rake = {r.project_id: r.rake_keywords for r in annotate.annotate_rake(spark, base).collect()}
    refreshed = {r.project_id: r.rake_keywords for r in keywords.refresh_annotations(spark, base).collect()}
    assert refreshed == rake


def _texts(base):
    rows = _q(base, """SELECT id, title, abstractText FROM project_records
                      QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, page DESC, pos DESC) = 1""")
    return {i: (t + " " + a if t is not None and a is not None else None) for i, t, a in rows}


def test_entity_linking_matches_python(spark, base):
    aliases = _q(base, "SELECT surface, uri, pair_count, support FROM entity_aliases")
    per = defaultdict(list)
    for s, u, c, sup in aliases:
        per[s].append((u, c, sup))
    kept = {}
    for s, items in per.items():
        total = sum(c for _, c, _ in items)
        u, c, sup = sorted(items, key=lambda x: (-x[1], x[0]))[0]
        if c / total >= 0.5 and sup >= 200:
            kept[s] = u
    want = {}
    for pid, text in _texts(base).items():
        if text is None:
            want[pid] = []
            continue
        toks = [t.lower() for t in re.findall(r"[^\W]+", text)]
        spans = [(i, i + n - 1, kept[" ".join(toks[i:i + n])]) for n in (1, 2, 3) for i in range(len(toks) - n + 1)
                 if " ".join(toks[i:i + n]) in kept]
        keep = [s for s in spans if not any(o != s and o[0] <= s[0] and o[1] >= s[1] and o[1] - o[0] > s[1] - s[0]
                                            for o in spans)]
        labels = {u.replace("http://kb.example.org/resource/", "", 1).replace("_", " ") if
                  u.startswith("http://kb.example.org/resource/") else u.replace("_", " ") for _, _, u in keep}
        want[pid] = sorted(labels)
    got = {r.project_id: r.dbp_keywords for r in annotate.annotate_entities(spark, base).collect()}
    assert got == want


def _kept_tokens(text, stops):
    return [t for t in (x.lower() for x in re.findall(r"[^\W]+", text)) if len(t) >= 2 and t not in stops]


def test_embeddings_and_vector_keyphrases_match_numpy(spark, base):
    stops = {r[0] for r in _q(base, "SELECT term FROM lexicon WHERE is_stop")}
    vecs = {t: np.array(v, dtype=np.float64) for t, v in _q(base, "SELECT term, vector FROM term_vectors")}
    zero = np.zeros(64)
    emb = {r.project_id: r for r in annotate.embed_text(spark, base).collect()}
    kp = {r.project_id: r.keybert_keywords for r in annotate.annotate_vector_keyphrases(spark, base).collect()}
    for pid, text in _texts(base).items():
        toks = _kept_tokens(text, stops) if text else []
        doc = sum((vecs.get(t, zero) for t in toks), zero)
        row = emb[pid]
        assert row.n_tokens == len(toks) and row.n_known == sum(t in vecs for t in toks)
        assert np.allclose(row.vector, doc, atol=1e-6)
        cands = {}
        for n in (1, 2, 3):
            for i in range(len(toks) - n + 1):
                c = sum((vecs.get(t, zero) for t in toks[i:i + n]), zero)
                nc, nd = np.linalg.norm(c), np.linalg.norm(doc)
                cands[" ".join(toks[i:i + n])] = 0.0 if nc == 0 or nd == 0 else float(c @ doc / (nc * nd))
        ranked = sorted(cands.items(), key=lambda x: (-x[1], x[0]))
        top = [p for p, _ in ranked[:5]]
        if top != kp[pid]:
            # Only near-equal scores may order differently between float paths.
            got_scores = [cands[p] for p in kp[pid]]
            assert got_scores == pytest.approx([s for _, s in ranked[:5]], abs=1e-9), pid


def test_keyword_document_frequency_counts(spark, base):
    from tests.test_text import _python_rake

    stops = {r[0] for r in _q(base, "SELECT term FROM lexicon WHERE is_stop")}
    funders = dict(_q(base, """SELECT id, leadFunder FROM project_records
                              QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, page DESC, pos DESC) = 1"""))
    counts = Counter()
    for pid, text in _texts(base).items():
        for k in set(_python_rake(text, stops) if text else []):
            counts[(funders[pid], k)] += 1
    by_funder = defaultdict(list)
    for (f, k), n in counts.items():
        by_funder[f].append((-n, k))
    want = {(f, i + 1): (k, -n) for f, items in by_funder.items() for i, (n, k) in enumerate(sorted(items)[:50])}
    got = {(r.lead_funder, r.rank): (r.keyword, r.n_projects)
           for r in keywords.keyword_document_frequency(spark, base).collect()}
    assert got == want


def test_record_history_matches_python(spark, base):
    rows = _q(base, "SELECT DISTINCT ON (id, run_id, page, pos) id, run_id, page, pos, title, abstractText, status, "
                    "fetched_at FROM project_records")
    first_at = defaultdict(lambda: None)
    for _, run, _, _, _, _, _, at in rows:
        if first_at[run] is None or at < first_at[run]:
            first_at[run] = at
    versions = defaultdict(list)
    for r in rows:
        versions[r[0]].append(r)
    want = {}
    for pid, vs in versions.items():
        vs.sort(key=lambda r: (r[1], r[2], r[3]))
        ch = [sum(vs[i][c] != vs[i - 1][c] for i in range(1, len(vs))) for c in (4, 5, 6)]
        late = sum(any(at is not None and r[7] > at for run, at in first_at.items() if run > r[1]) for r in vs)
        want[pid] = (len(vs), vs[0][1], vs[-1][1], *ch, late)
    got = {r.project_id: (r.n_versions, r.first_run, r.last_run, r.n_title_changes, r.n_abstract_changes,
                          r.n_status_changes, r.late_rows) for r in analytics.record_history(spark, base).collect()}
    assert got == want


def test_keyed_store_round_trip_equals_current_projects(spark, base):
    from grantscape.plans import building_blocks, current

    def canon(df):
        return sorted(json.dumps(r.asDict(recursive=True), sort_keys=True, default=str) for r in df.collect())

    assert canon(building_blocks.keyed_store_roundtrip(spark, base)) == canon(current.current_projects(spark, base))
