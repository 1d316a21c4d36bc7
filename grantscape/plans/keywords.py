"""Reports built on the extracted keyphrases: frequency, trends, agreement.

Each job extracts what it needs from one token table, so the text is
tokenised once per job, and phrases are reduced to distinct
``(project, phrase)`` rows before any counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantscape import datasets, storage
from grantscape.functions.dates import epoch_year
from grantscape.functions.links import link_target
from grantscape.plans import inputs
from grantscape.plans.annotate import entity_table, rake_table, text_inputs, vector_keyphrase_table
from grantscape.operators import rake
from grantscape.operators.latest import latest_by_key
from grantscape.operators.normalize import normalize_projects
from grantscape.sources.tables import read_table


def _projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current projects' text, lead funder and topics, and nothing else read."""
    cur = inputs.project_texts(spark, base_dir, ("leadFunder", "researchTopics"))
    return cur.select("project_id", "title", "abstract_text", F.col("leadFunder").alias("lead_funder"),
                      F.col("researchTopics").getField("researchTopic").alias("research_topics"))


def _distinct_rake(spark: SparkSession, base_dir: str, projects: DataFrame | None = None) -> DataFrame:
    """Distinct ``(project_id, keyword)`` of every current project's RAKE phrases."""
    ti = text_inputs(spark, base_dir, projects)
    phrases = rake.rake_phrases(ti.tokens, ti.stops)
    return phrases.select(F.col("id").alias("project_id"), F.col("phrase").alias("keyword")).distinct()


def _top(df: DataFrame, part: list[str], order: list, k: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def keyword_document_frequency(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Per lead funder, the 50 keyphrases found in the most current projects."""
    projects = _projects(spark, base_dir)
    kw = _distinct_rake(spark, base_dir, projects)
    j = kw.join(projects.select("project_id", "lead_funder"), "project_id")
    counts = j.groupBy("lead_funder", "keyword").agg(F.count(F.lit(1)).alias("n_projects"))
    return _top(counts, ["lead_funder"], [F.col("n_projects").desc(), F.col("keyword")], k).select(
        "lead_funder", "keyword", "n_projects", "rank")


def approx_distinct_keywords(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per lead funder: exact project count and a HyperLogLog++ estimate of distinct keyphrases."""
    projects = _projects(spark, base_dir)
    kw = _distinct_rake(spark, base_dir, projects)
    per = kw.join(projects.select("project_id", "lead_funder"), "project_id").groupBy("lead_funder").agg(
        F.approx_count_distinct("keyword", rsd).alias("approx_keywords"))
    n = projects.groupBy("lead_funder").agg(F.count(F.lit(1)).alias("n_projects"))
    from grantscape.operators.quantiles import null_safe_join

    out = null_safe_join(n, per, ["lead_funder"], "left")
    return out.select("lead_funder", "n_projects",
                      F.coalesce("approx_keywords", F.lit(0)).cast("bigint").alias("approx_keywords"))


def keyword_trends(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Per funding start year, the 20 keyphrases found in the most projects of that year."""
    funds = inputs.latest_records(spark, base_dir, "fund_records", ["links", "start"])
    first_start = funds.groupBy(link_target(F.col("links"), "PROJECT").alias("project_id")).agg(
        F.min("start").alias("start")).filter(F.col("start").isNotNull())
    years = first_start.select("project_id", epoch_year(F.col("start")).cast("int").alias("year"))
    projects = _projects(spark, base_dir)
    kw = _distinct_rake(spark, base_dir, projects)
    j = kw.join(years, "project_id")
    counts = j.groupBy("year", "keyword").agg(F.count(F.lit(1)).alias("n_projects"))
    return _top(counts, ["year"], [F.col("n_projects").desc(), F.col("keyword")], k).select(
        "year", "rank", "keyword", "n_projects")


def topic_keyword_profile(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per research topic, the ten keyphrases weighted highest by topic percentage."""
    projects = _projects(spark, base_dir)
    kw = _distinct_rake(spark, base_dir, projects)
    topics = projects.select("project_id", F.explode("research_topics").alias("t")).filter(
        F.col("t.percentage").isNotNull()).select("project_id", F.col("t.id").alias("topic_id"),
                                                  (F.col("t.percentage") / 100.0).alias("w"))
    per_topic_project = topics.groupBy("project_id", "topic_id").agg(F.sum("w").alias("w"))
    j = per_topic_project.join(kw, "project_id")
    weights = j.groupBy("topic_id", "keyword").agg(F.sum("w").alias("weight"))
    return _top(weights, ["topic_id"], [F.col("weight").desc(), F.col("keyword")], k).select(
        "topic_id", "rank", "keyword", "weight")


def _three_extractors(spark: SparkSession, base_dir: str) -> DataFrame:
    ti = text_inputs(spark, base_dir, persist_tokens=True)
    r = rake_table(ti)
    v = vector_keyphrase_table(ti)
    d = entity_table(ti)

    def lowered(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.select("project_id", F.array_distinct(F.transform(col, F.lower)).alias(name))

    return (lowered(r, "rake_keywords", "r").join(lowered(v, "keybert_keywords", "v"), "project_id")
            .join(lowered(d, "dbp_keywords", "d"), "project_id"))


def extractor_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per project: Jaccard overlap of RAKE with vector and entity keywords, and phrases all three share."""
    s = _three_extractors(spark, base_dir)

    def jaccard(a: str, b: str):
        union = F.size(F.array_union(a, b))
        return F.when(union > 0, F.size(F.array_intersect(a, b)) / union)

    return s.select("project_id", jaccard("r", "v").alias("jaccard_rake_vector"),
                    jaccard("r", "d").alias("jaccard_rake_dbp"),
                    F.size(F.array_intersect(F.array_intersect("r", "v"), "d")).cast("bigint").alias("n_shared"))


def consensus_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per project, keywords that at least two of the three extractors agree on, with vote counts."""
    s = _three_extractors(spark, base_dir)
    votes = s.select("project_id", F.explode(F.concat("r", "v", "d")).alias("keyword"))
    return votes.groupBy("project_id", "keyword").agg(F.count(F.lit(1)).cast("int").alias("votes")).filter(
        F.col("votes") >= 2)


def refresh_annotations(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Re-extract RAKE phrases only for projects that are new or edited since the stored annotations.

    ``store`` is the folder of the datasets that earlier calls have filled; without it, new
    annotations are made from all runs but the latest.  Refreshed projects are added to the
    dataset ``rake_annotations``, and each project's latest row counts.
    """
    rec = read_table(spark, base_dir, "project_records")
    if store is None:
        store = storage.new_run_dir(spark, "refresh_annotations")
        last_run = rec.agg(F.max("run_id")).first()[0]
        _refresh(spark, base_dir, store, rec.filter(F.col("run_id") < last_run))
    return _refresh(spark, base_dir, store, rec)


_ANNOTATIONS = T.StructType().add("project_id", "string").add("rake_keywords", T.ArrayType(T.StringType())).add("text_hash", "string")


def _refresh(spark: SparkSession, base_dir: str, store: str, records: DataFrame) -> DataFrame:
    known = datasets.load_latest(spark, "rake_annotations", "project_id", _ANNOTATIONS, store).select("project_id", F.col("text_hash").alias("known"))
    projects = normalize_projects(latest_by_key(records, ["id"])).select("project_id", "title", "abstract_text")
    text_hash = F.sha2(F.to_json(F.struct("title", "abstract_text")), 256)
    flags = projects.withColumn("text_hash", text_hash).join(known, "project_id", "left")
    flags = storage.checkpointed(flags.withColumn("refreshed", ~F.col("text_hash").eqNullSafe(F.col("known"))))
    new = rake_table(text_inputs(spark, base_dir, flags.filter("refreshed").select("project_id", "title", "abstract_text")))
    datasets.add(new.join(flags.select("project_id", "text_hash"), "project_id").select(*_ANNOTATIONS.names), "rake_annotations", store)
    current = datasets.load_latest(spark, "rake_annotations", "project_id", _ANNOTATIONS, store)
    return flags.select("project_id", "refreshed").join(current, "project_id", "left").select(
        "project_id", F.coalesce("rake_keywords", F.array().cast("array<string>")).alias("rake_keywords"), "refreshed")
