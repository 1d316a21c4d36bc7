"""DuckDB statements of what several jobs return, over the landed tables as views.

They restate each job's result independently of the Spark code (flat SQL,
window functions instead of partial aggregates) and serve as its test.
"""

# Current rows of each landed record table: the greatest (run_id, page, pos) per id.
_CURRENT = """
cur_proj AS (SELECT * FROM project_records
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, page DESC, pos DESC) = 1),
cur_pub AS (SELECT *, nullif(regexp_extract(list_filter(links.link, lambda x: x.rel = 'PROJECT')[1].href, '[^/]*$'), '')
                   AS proj
            FROM publication_records
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, page DESC, pos DESC) = 1),
cur_fund AS (SELECT * FROM fund_records
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, page DESC, pos DESC) = 1),
cur_org AS (SELECT *, list_filter(addresses.address, lambda x: x.type = 'MAIN_ADDRESS')[1] AS main
            FROM organisation_records
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, page DESC, pos DESC) = 1)
"""


def _with(body: str) -> str:
    return "WITH " + _CURRENT.strip() + ",\n" + body.strip()


CURRENT_FUNDS_SQL = _with("""
x AS (SELECT 1)
SELECT id, category, "start", "end", page AS page_fetched_from, valuePounds.amount AS value FROM cur_fund
""")

CURRENT_ORGANISATIONS_SQL = _with("""
x AS (SELECT 1)
SELECT id, name, website, page AS page_fetched_from, main.id AS address_id, main.postCode AS address_postCode,
       main.region AS address_region, main.type AS address_type
FROM cur_org
""")

CURRENT_PUBLICATIONS_SQL = """
WITH keyed AS (
  SELECT *, regexp_extract(list_filter(links.link, lambda x: x.rel = 'PROJECT')[1].href, '[^/]*$') AS proj
  FROM publication_records),
cur AS (SELECT * FROM keyed
        QUALIFY row_number() OVER (PARTITION BY proj, id ORDER BY run_id DESC, page DESC, pos DESC) = 1)
SELECT proj AS project_id, id AS outcome_id, pubMedId, isbn, issn, doi, title, chapterTitle, type,
       CASE WHEN datePublished IS NULL THEN NULL
            ELSE CAST(DATE '1970-01-01' + CAST(floor(datePublished / 86400000) AS INTEGER) AS VARCHAR) END
         AS publication_date,
       journalTitle AS journal_title, publicationUrl AS publication_url, author
FROM cur
"""

PUBLICATIONS_PER_PROJECT_SQL = _with("""
per AS (SELECT proj, count(*) AS n, min(CASE WHEN datePublished >= 0 THEN datePublished END) AS f,
               max(CASE WHEN datePublished >= 0 THEN datePublished END) AS l
        FROM cur_pub WHERE proj IS NOT NULL GROUP BY proj)
SELECT p.id AS project_id, coalesce(per.n, 0) AS n_publications,
       CAST(DATE '1970-01-01' + CAST(floor(per.f / 86400000) AS INTEGER) AS VARCHAR) AS first_date,
       CAST(DATE '1970-01-01' + CAST(floor(per.l / 86400000) AS INTEGER) AS VARCHAR) AS last_date
FROM cur_proj p LEFT JOIN per ON per.proj = p.id
""")

ORPHAN_PUBLICATIONS_SQL = _with("""
x AS (SELECT 1)
SELECT id AS outcome_id, proj AS project_id FROM cur_pub
WHERE proj IS NOT NULL AND proj NOT IN (SELECT id FROM project_records)
""")

PROJECT_PUBLICATION_LINKS_SQL = _with("""
a AS (SELECT DISTINCT id AS project_id, regexp_extract(l.href, '[^/]*$') AS outcome_id
      FROM (SELECT id, unnest(list_filter(links.link, lambda x: x.rel = 'PUBLICATION')) AS l FROM cur_proj)),
b AS (SELECT DISTINCT proj AS project_id, id AS outcome_id FROM cur_pub WHERE proj IS NOT NULL)
SELECT coalesce(a.project_id, b.project_id) AS project_id, coalesce(a.outcome_id, b.outcome_id) AS outcome_id,
       a.project_id IS NOT NULL AS from_project, b.project_id IS NOT NULL AS from_publication
FROM a FULL OUTER JOIN b ON a.project_id = b.project_id AND a.outcome_id = b.outcome_id
""")

PROJECT_FUNDING_TOTALS_SQL = _with("""
f AS (SELECT regexp_extract(list_filter(links.link, lambda x: x.rel = 'PROJECT')[1].href, '[^/]*$') AS proj,
             valuePounds.amount AS amount
      FROM cur_fund WHERE valuePounds.currencyCode = 'GBP'),
per AS (SELECT proj, count(*) AS n, sum(amount) AS s FROM f GROUP BY proj)
SELECT p.id AS project_id, coalesce(per.n, 0) AS n_funds, CAST(coalesce(per.s, 0) AS BIGINT) AS total_pounds
FROM cur_proj p LEFT JOIN per ON per.proj = p.id
""")

FUNDING_BY_REGION_SQL = _with("""
f AS (SELECT regexp_extract(list_filter(links.link, lambda x: x.rel = 'FUNDED')[1].href, '[^/]*$') AS org,
             valuePounds.amount AS amount
      FROM cur_fund WHERE valuePounds.currencyCode = 'GBP')
SELECT o.main.region AS region, count(*) AS n_funds, CAST(sum(f.amount) AS BIGINT) AS total_pounds
FROM f LEFT JOIN cur_org o ON o.id = f.org GROUP BY ALL
""")

LEAD_ORG_PROJECTS_SQL = _with("""
p AS (SELECT regexp_extract(list_filter(links.link, lambda x: x.rel = 'LEAD_ORG')[1].href, '[^/]*$') AS org,
             lower(regexp_replace(status, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) = 'active' AS active
      FROM cur_proj),
per AS (SELECT org, count(*) AS n_projects, count(*) FILTER (WHERE active) AS n_active
        FROM p WHERE org IS NOT NULL GROUP BY org)
SELECT per.org AS org_id, o.name, o.main.region AS region, n_projects, n_active
FROM per LEFT JOIN cur_org o ON o.id = per.org
""")

COLLABORATION_PAIRS_SQL = _with("""
o AS (SELECT DISTINCT id, regexp_extract(l.href, '[^/]*$') AS org
      FROM (SELECT id, unnest(list_filter(links.link, lambda x: x.rel IN ('LEAD_ORG', 'PARTICIPANT_ORG'))) AS l
            FROM cur_proj))
SELECT a.org AS org_a, b.org AS org_b, count(*) AS n_projects
FROM o a JOIN o b ON a.id = b.id AND a.org < b.org GROUP BY ALL
""")

TOPIC_WEIGHTED_COUNTS_SQL = _with("""
t AS (SELECT id AS project_id, unnest(researchTopics.researchTopic) AS t FROM cur_proj)
SELECT t.id AS topic_id, min(t.text) AS topic_text, count(DISTINCT project_id) AS n_projects,
       sum(coalesce(t.percentage, 0) / 100.0) AS weight
FROM t GROUP BY t.id
""")

PUBLICATIONS_BY_YEAR_TYPE_SQL = _with("""
x AS (SELECT 1)
SELECT CASE WHEN datePublished >= 0 THEN year(DATE '1970-01-01' + CAST(floor(datePublished / 86400000) AS INTEGER))
       END AS year,
       type, count(*) AS n_publications, count(doi) AS n_with_doi
FROM cur_pub GROUP BY ALL
""")

DOI_DUPLICATES_SQL = _with("""
d AS (SELECT DISTINCT regexp_replace(lower(regexp_replace(doi, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')),
                                     '^https?://[^/]*/', '') AS doi, id
      FROM cur_pub WHERE doi IS NOT NULL)
SELECT doi, count(*) AS n_ids, list_sort(list(id)) AS ids FROM d GROUP BY doi HAVING count(*) >= 2
""")

SUBJECT_SHARE_BY_FUNDER_SQL = _with("""
s AS (SELECT DISTINCT leadFunder AS lead_funder, id, unnest(researchSubjects.researchSubject).id AS subject_id
      FROM cur_proj),
tot AS (SELECT leadFunder AS lead_funder, count(*) AS n FROM cur_proj GROUP BY ALL)
SELECT s.lead_funder, subject_id, count(*) AS n_projects, count(*) / any_value(tot.n) AS share
FROM s JOIN tot ON s.lead_funder IS NOT DISTINCT FROM tot.lead_funder
WHERE subject_id IS NOT NULL GROUP BY s.lead_funder, subject_id
""")

ENTITY_LABELS_SQL = """
WITH latest AS (SELECT * FROM entity_responses
                QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY requested_at DESC) = 1),
parsed AS (SELECT project_id, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Resources[*].@URI')
                                   END AS uris FROM latest),
labels AS (SELECT project_id, list_sort(list_distinct(list_transform(
                    list_filter(coalesce(uris, []), lambda u: u IS NOT NULL),
                    lambda u: replace(CASE WHEN starts_with(u, 'http://kb.example.org/resource/')
                                           THEN substr(u, 32) ELSE u END, '_', ' ')))) AS dbp_keywords
           FROM parsed)
SELECT project_id, dbp_keywords FROM labels
"""

EXPORT_BATCHES_SQL = _with("""
x AS (SELECT 1)
SELECT id AS project_id, 's' || CAST((row_number() OVER (ORDER BY id) - 1) // 100 AS VARCHAR) AS batch
FROM cur_proj
""")

PAGE_REJECTS_SQL = """
WITH f AS (
  SELECT *, CASE endpoint WHEN 'projects' THEN 'project' WHEN 'outcomes/publications' THEN 'publication'
                          WHEN 'organisations' THEN 'organisation' ELSE 'fund' END AS k
  FROM api_pages),
c AS (
  SELECT *, CASE WHEN body IS NULL THEN 'no_body'
                 WHEN NOT json_valid(body) THEN 'bad_json'
                 WHEN json_type(body, '$.' || k) IS DISTINCT FROM 'ARRAY' THEN 'missing_key' END AS reason
  FROM f)
SELECT a.endpoint, a.run_id, a.page, a.fetched_at, a.status, a.reason,
       EXISTS (SELECT 1 FROM c b WHERE b.reason IS NULL AND b.endpoint = a.endpoint AND b.run_id = a.run_id
               AND b.page = a.page AND b.fetched_at > a.fetched_at) AS refetched
FROM c a WHERE a.reason IS NOT NULL
"""

TEXT_COMPLETENESS_SQL = _with("""
p AS (SELECT leadFunder AS lead_funder,
             lower(regexp_replace(status, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS status,
             title IS NULL OR regexp_matches(title, '^[\\s\\pZ]*$') AS mt,
             abstractText IS NULL OR regexp_matches(abstractText, '^[\\s\\pZ]*$') AS ma,
             techAbstractText IS NULL OR regexp_matches(techAbstractText, '^[\\s\\pZ]*$') AS mta,
             potentialImpact IS NULL OR regexp_matches(potentialImpact, '^[\\s\\pZ]*$') AS mi,
             length(abstractText) AS n
      FROM cur_proj)
SELECT lead_funder, status, count(*) AS n_projects, count(*) FILTER (WHERE mt) AS missing_title,
       count(*) FILTER (WHERE ma) AS missing_abstract, count(*) FILTER (WHERE mta) AS missing_tech_abstract,
       count(*) FILTER (WHERE mi) AS missing_impact, avg(n) FILTER (WHERE NOT ma) AS mean_abstract_chars
FROM p GROUP BY ALL
""")

TOPIC_COOCCURRENCE_SQL = _with("""
t AS (SELECT DISTINCT id, unnest(researchTopics.researchTopic).id AS topic FROM cur_proj),
t2 AS (SELECT * FROM t WHERE topic IS NOT NULL),
n_all AS (SELECT count(DISTINCT id) AS n FROM t2),
per AS (SELECT topic, count(*) AS n FROM t2 GROUP BY topic),
pairs AS (SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n_projects
          FROM t2 a JOIN t2 b ON a.id = b.id AND a.topic < b.topic GROUP BY ALL)
SELECT topic_a, topic_b, n_projects, n_projects * (SELECT n FROM n_all) / (pa.n * pb.n) AS lift
FROM pairs JOIN per pa ON pa.topic = topic_a JOIN per pb ON pb.topic = topic_b
""")

VALIDATE_PUBLICATIONS_SQL = """
WITH keyed AS (
  SELECT *, regexp_extract(list_filter(links.link, lambda x: x.rel = 'PROJECT')[1].href, '[^/]*$') AS proj,
         len(list_filter(coalesce(links.link, []), lambda x: x.rel = 'PROJECT')) AS n_links
  FROM publication_records),
cur AS (SELECT * FROM keyed
        QUALIFY row_number() OVER (PARTITION BY proj, id ORDER BY run_id DESC, page DESC, pos DESC) = 1),
r AS (
  SELECT id, proj, 'no_project' AS rule FROM cur WHERE n_links = 0
  UNION ALL SELECT id, proj, 'empty_project' FROM cur WHERE proj = ''
  UNION ALL SELECT id, proj, 'bad_date' FROM cur WHERE datePublished IS NULL OR datePublished < 0
  UNION ALL SELECT id, proj, 'doi_form' FROM cur
            WHERE doi IS NOT NULL
              AND NOT starts_with(lower(regexp_replace(doi, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')), '10.')
  UNION ALL SELECT id, proj, 'many_projects' FROM cur WHERE n_links > 1)
SELECT id AS outcome_id, proj AS project_id, rule FROM r
"""

VALIDATE_PROJECTS_SQL = _with("""
p AS (SELECT id, title, abstractText, researchTopics.researchTopic AS t, researchSubjects.researchSubject AS s,
             lower(regexp_replace(status, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS st FROM cur_proj),
r AS (
  SELECT id, 'missing_title' AS rule FROM p WHERE title IS NULL OR regexp_matches(title, '^[\\s\\pZ]*$')
  UNION ALL SELECT id, 'missing_abstract' FROM p
            WHERE abstractText IS NULL OR regexp_matches(abstractText, '^[\\s\\pZ]*$')
  UNION ALL SELECT id, 'topic_sum' FROM p
            WHERE len(t) >= 1 AND abs(list_sum(list_transform(t, lambda x: coalesce(x.percentage, 0.0))) - 100) > 0.01
  UNION ALL SELECT id, 'null_percentage' FROM p
            WHERE len(list_filter(coalesce(t, []), lambda x: x.percentage IS NULL)) > 0
               OR len(list_filter(coalesce(s, []), lambda x: x.percentage IS NULL)) > 0
  UNION ALL SELECT id, 'unknown_status' FROM p WHERE st IS NULL OR st NOT IN ('active', 'closed'))
SELECT id AS project_id, rule FROM r
""")

PAGE_COVERAGE_SQL = """
WITH f AS (
  SELECT *, CASE endpoint WHEN 'projects' THEN 'project' WHEN 'outcomes/publications' THEN 'publication'
                          WHEN 'organisations' THEN 'organisation' ELSE 'fund' END AS k
  FROM api_pages),
u AS (SELECT endpoint, run_id, page, fetched_at, TRY_CAST(json_extract(body, '$.totalPages') AS INTEGER) AS tp,
             json_array_length(json_extract(body, '$.' || k)) AS n
      FROM f WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.' || k) = 'ARRAY'),
l AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY endpoint, run_id, page ORDER BY fetched_at DESC) = 1),
runs AS (SELECT endpoint, run_id, max(tp) FILTER (WHERE page = 1) AS total_pages,
                min(page) FILTER (WHERE n = 0) AS stop_page FROM l GROUP BY ALL),
k AS (SELECT l.*, r.total_pages, r.stop_page, coalesce(r.total_pages, 1) AS bound FROM l JOIN runs r USING (endpoint, run_id))
SELECT endpoint, run_id, any_value(total_pages) AS total_pages, any_value(stop_page) AS stop_page,
       count(page) FILTER (WHERE page <= bound AND (stop_page IS NULL OR page < stop_page)) AS n_kept,
       CAST(coalesce(sum(n) FILTER (WHERE page <= bound AND (stop_page IS NULL OR page < stop_page)), 0) AS BIGINT)
         AS n_records,
       greatest(least(any_value(bound), coalesce(any_value(stop_page) - 1, any_value(bound))), 0)
         - count(page) FILTER (WHERE page <= bound AND (stop_page IS NULL OR page < stop_page)) AS n_missing
FROM (SELECT endpoint, run_id, page, n, total_pages, stop_page, coalesce(bound, 1) AS bound
      FROM (SELECT DISTINCT endpoint, run_id FROM api_pages) LEFT JOIN k USING (endpoint, run_id))
GROUP BY endpoint, run_id
"""

TAXONOMY_ANCESTORS_SQL = """
WITH RECURSIVE edges AS (
  SELECT n.topic_id, n.parent_id FROM taxonomy_nodes n
  WHERE n.parent_id IS NOT NULL AND n.parent_id IN (SELECT topic_id FROM taxonomy_nodes)),
walk(topic_id, ancestor_id, depth, seen) AS (
  SELECT topic_id, parent_id, 1, [topic_id, parent_id] FROM edges WHERE parent_id <> topic_id
  UNION ALL
  SELECT w.topic_id, e.parent_id, w.depth + 1, list_append(w.seen, e.parent_id)
  FROM walk w JOIN edges e ON e.topic_id = w.ancestor_id
  WHERE NOT list_contains(w.seen, e.parent_id))
SELECT topic_id, ancestor_id, CAST(depth AS INTEGER) AS depth FROM walk
"""

ENTITY_LABEL_VOCABULARY_SQL = """
WITH latest AS (SELECT * FROM entity_responses
                QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY requested_at DESC) = 1),
res AS (SELECT project_id, unnest(from_json(json_extract(body, '$.Resources'),
                                             '[{"@URI": "VARCHAR", "@support": "VARCHAR"}]')) AS r
        FROM latest WHERE json_valid(body) AND json_type(body, '$.Resources') = 'ARRAY'),
lab AS (SELECT project_id,
               replace(CASE WHEN starts_with(r."@URI", 'http://kb.example.org/resource/') THEN substr(r."@URI", 32)
                            ELSE r."@URI" END, '_', ' ') AS label,
               TRY_CAST(r."@support" AS DOUBLE) AS support
        FROM res WHERE r."@URI" IS NOT NULL)
SELECT label, count(DISTINCT project_id) AS n_projects, avg(support) AS mean_support FROM lab GROUP BY label
"""

RULE_BASED_TOPICS_SQL = _with("""
w AS (SELECT DISTINCT id, unnest(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(abstractText, '')),
                                                    '[\\pL\\pN_]+')) AS word FROM cur_proj),
t AS (SELECT DISTINCT topic_id, lower(unnest(keywords)) AS word FROM taxonomy_nodes WHERE level = 'topic')
SELECT w.id AS project_id, t.topic_id, count(*) AS n_hits FROM w JOIN t USING (word) GROUP BY ALL HAVING count(*) >= 2
""")

CURRENT_PROJECTS_SQL = _with("""
x AS (SELECT 1)
SELECT id AS project_id,
       list_transform(identifiers.identifier, lambda i: {'value': i.value, 'type': i.type}) AS identifiers,
       title, abstractText AS abstract_text, techAbstractText AS tech_abstract_text,
       potentialImpact AS potential_impact, status, grantCategory AS grant_category, leadFunder AS lead_funder,
       leadOrganisationDepartment AS lead_org_department,
       list_transform(researchTopics.researchTopic,
                      lambda t: {'id': t.id, 'text': t.text, 'percentage': t.percentage}) AS research_topics,
       list_transform(researchSubjects.researchSubject,
                      lambda t: {'id': t.id, 'text': t.text, 'percentage': t.percentage}) AS research_subjects,
       coalesce(list_transform(list_filter(links.link, lambda l: l.rel = 'PUBLICATION'),
                               lambda l: CASE WHEN starts_with(l.href,
                                                  'http://grants.example.net/api/outcomes/publications/')
                                              THEN substr(l.href, 53) ELSE l.href END), []) AS publications
FROM cur_proj
""")

DUPLICATE_ABSTRACTS_SQL = _with("""
f AS (SELECT id, trim(regexp_replace(lower(nfc_normalize(abstractText)), '[\\s\\pZ]+', ' ', 'g')) AS form
      FROM cur_proj WHERE abstractText IS NOT NULL),
g AS (SELECT form, min(id) AS group_id, count(*) AS group_size FROM f WHERE form <> '' GROUP BY form
      HAVING count(*) > 1)
SELECT f.id AS project_id, g.group_id, g.group_size FROM f JOIN g USING (form)
""")

FUNDER_PORTFOLIO_SQL = _with("""
f AS (SELECT regexp_extract(list_filter(links.link, lambda x: x.rel = 'PROJECT')[1].href, '[^/]*$') AS proj,
             valuePounds.amount AS amount FROM cur_fund WHERE valuePounds.currencyCode = 'GBP'),
fp AS (SELECT proj, sum(amount) AS s FROM f GROUP BY proj),
pp AS (SELECT proj, count(*) AS n FROM cur_pub WHERE proj IS NOT NULL GROUP BY proj)
SELECT p.leadFunder AS lead_funder, count(*) AS n_projects,
       count(*) FILTER (WHERE lower(regexp_replace(p.status, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) = 'active')
         AS n_active,
       CAST(coalesce(sum(fp.s), 0) AS BIGINT) AS total_pounds, CAST(coalesce(sum(pp.n), 0) AS BIGINT) AS n_publications,
       coalesce(sum(pp.n), 0) / count(*) AS mean_publications
FROM cur_proj p LEFT JOIN fp ON fp.proj = p.id LEFT JOIN pp ON pp.proj = p.id GROUP BY p.leadFunder
""")

CONTENT_WORDS_SQL = _with("""
d AS (SELECT id, regexp_extract_all(lower(title || ' ' || abstractText), '[\\pL\\pN_]+') AS toks FROM cur_proj),
t AS (SELECT id, unnest(toks) AS tok, unnest(range(len(toks))) AS i FROM d),
j AS (SELECT t.id, t.i, coalesce(l.lemma, t.tok) AS lemma,
             CASE WHEN l.term IS NOT NULL THEN l.pos_tag WHEN regexp_matches(t.tok, '^\\pL+$') THEN 'NOUN' END AS tag,
             coalesce(l.is_stop, false) AS stop
      FROM t LEFT JOIN lexicon l ON l.term = t.tok),
c AS (SELECT id, string_agg(lemma, ' ' ORDER BY i) AS content FROM j
      WHERE NOT stop AND tag IN ('NOUN', 'PROPN', 'ADJ') GROUP BY id)
SELECT p.id AS project_id, coalesce(c.content, '') AS content FROM cur_proj p LEFT JOIN c ON c.id = p.id
""")

PRUNE_ENTITIES_SQL = _with("""
d AS (SELECT id, regexp_extract_all(lower(title || ' ' || abstractText), '[\\pL\\pN_]+') AS toks FROM cur_proj),
t AS (SELECT id, unnest(toks) AS tok, unnest(range(len(toks))) AS i FROM d),
j AS (SELECT t.id, t.i, coalesce(l.lemma, t.tok) AS lemma,
             CASE WHEN l.term IS NOT NULL THEN l.pos_tag WHEN regexp_matches(t.tok, '^\\pL+$') THEN 'NOUN' END AS tag,
             coalesce(l.is_stop, false) AS stop
      FROM t LEFT JOIN lexicon l ON l.term = t.tok),
e AS (SELECT DISTINCT project_id, unnest(string_split(lower(entity), ' ')) AS word FROM doc_entities
      WHERE entity_type IN ('GPE', 'LOC', 'PERSON')),
c AS (SELECT id, string_agg(lemma, ' ' ORDER BY i) AS content FROM j
      WHERE NOT stop AND tag IN ('NOUN', 'PROPN', 'ADJ')
        AND NOT EXISTS (SELECT 1 FROM e WHERE e.project_id = j.id AND e.word = j.lemma) GROUP BY id)
SELECT p.id AS project_id, coalesce(c.content, '') AS content FROM cur_proj p LEFT JOIN c ON c.id = p.id
""")

# RAKE phrases of every current project: the shared part of the two RAKE statements.
_RAKE_PHRASES = _with("""
d AS (SELECT id, regexp_extract_all(title || ' ' || abstractText, '[\\pL\\pN_]+|[^\\pL\\pN_\\s\\pZ\\x{85}]+') AS toks
      FROM cur_proj WHERE title IS NOT NULL AND abstractText IS NOT NULL),
t AS (SELECT id, lower(unnest(toks)) AS tok, unnest(range(len(toks))) AS i FROM d),
f AS (SELECT t.*, regexp_matches(tok, '^[\\pL\\pN_]') AS is_word,
             tok IN (SELECT term FROM lexicon WHERE is_stop) AS stop FROM t),
g AS (SELECT *, stop OR (NOT is_word AND length(tok) = 1) AS brk,
             NOT is_word AND regexp_matches(tok, '[.!?]') AS ender FROM f),
h AS (SELECT *, CASE WHEN NOT brk AND (lag(brk) OVER w IS NULL OR lag(brk) OVER w OR lag(ender) OVER w)
                     THEN 1 ELSE 0 END AS start
      FROM g WINDOW w AS (PARTITION BY id ORDER BY i)),
k AS (SELECT *, sum(start) OVER (PARTITION BY id ORDER BY i) AS phrase_no FROM h),
words AS (SELECT *, count(*) OVER (PARTITION BY id, phrase_no) AS plen FROM k WHERE NOT brk),
ws AS (SELECT *, sum(plen) OVER (PARTITION BY id, tok) / count(*) OVER (PARTITION BY id, tok) AS ws FROM words),
phrases AS (SELECT id, phrase_no, string_agg(tok, ' ' ORDER BY i) AS phrase,
                   list_reduce(list(ws ORDER BY i), lambda a, b: a + b) AS score
            FROM ws GROUP BY id, phrase_no)
""")

ANNOTATE_RAKE_SQL = _RAKE_PHRASES + """
SELECT p.id AS project_id,
       coalesce((SELECT list(phrase ORDER BY score DESC, phrase DESC) FROM phrases q WHERE q.id = p.id), [])
         AS rake_keywords
FROM cur_proj p
"""

RAKE_TOP5_SQL = _RAKE_PHRASES + """
SELECT id AS project_id, CAST(rank AS INTEGER) AS rank, keyword, score FROM (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY score DESC, phrase DESC) AS rank, phrase AS keyword, score
  FROM phrases) WHERE rank <= 5
"""

ORGANISATION_PARTNER_COUNTS_SQL = _with("""
o AS (SELECT DISTINCT id, regexp_extract(l.href, '[^/]*$') AS org
      FROM (SELECT id, unnest(list_filter(links.link, lambda x: x.rel IN ('LEAD_ORG', 'PARTICIPANT_ORG'))) AS l
            FROM cur_proj)),
per AS (SELECT org, count(*) AS n_projects FROM o GROUP BY org),
pa AS (SELECT DISTINCT a.org AS org, b.org AS partner FROM o a JOIN o b ON a.id = b.id AND a.org <> b.org),
np AS (SELECT org, count(*) AS n_partners FROM pa GROUP BY org)
SELECT per.org AS org_id, c.name, c.main.region AS region, per.n_projects, coalesce(np.n_partners, 0) AS n_partners
FROM per LEFT JOIN np USING (org) LEFT JOIN cur_org c ON c.id = per.org
""")

PUBLICATION_LAG_SQL = _with("""
s AS (SELECT regexp_extract(list_filter(links.link, lambda x: x.rel = 'PROJECT')[1].href, '[^/]*$') AS proj,
             min("start") AS st FROM cur_fund GROUP BY 1 HAVING min("start") IS NOT NULL),
fp AS (SELECT proj, min(datePublished) AS fp FROM cur_pub WHERE proj IS NOT NULL AND datePublished >= 0 GROUP BY proj),
l AS (SELECT p.leadFunder AS lead_funder, CAST(floor((fp.fp - s.st) / 86400000) AS BIGINT) AS lag
      FROM cur_proj p JOIN s ON s.proj = p.id JOIN fp ON fp.proj = p.id)
SELECT lead_funder, count(*) AS n_projects, avg(lag) AS mean_lag_days, quantile_disc(lag, 0.5) AS median_lag_days
FROM l GROUP BY lead_funder
""")

FUND_LINK_ISSUES_SQL = _with("""
f AS (SELECT id,
             regexp_extract(list_filter(links.link, lambda x: x.rel = 'PROJECT')[1].href, '[^/]*$') AS project_id,
             regexp_extract(list_filter(links.link, lambda x: x.rel = 'FUNDED')[1].href, '[^/]*$') AS org_id
      FROM cur_fund),
r AS (SELECT id, project_id, org_id, 'no_project' AS issue FROM f WHERE project_id IS NULL
      UNION ALL SELECT id, project_id, org_id, 'unknown_project' FROM f
                WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM project_records)
      UNION ALL SELECT id, project_id, org_id, 'unknown_funded_org' FROM f
                WHERE org_id IS NOT NULL AND org_id NOT IN (SELECT id FROM organisation_records))
SELECT id AS fund_id, project_id, org_id, issue FROM r
""")
