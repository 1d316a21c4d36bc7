"""Data-quality jobs: rule checks with quarantine, and approximate profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscape import storage
from grantscape.functions.links import link_target
from grantscape.functions.text import BLANK, trimmed_lower
from grantscape.plans import inputs
from grantscape.sources.tables import read_if_there, read_table


def _blank(c: str) -> Column:
    return F.col(c).isNull() | F.col(c).rlike(BLANK)


def broken_project_rules() -> Column:
    """Names of the rules that a raw current project record breaks."""
    topics = F.col("researchTopics").getField("researchTopic")
    subjects = F.col("researchSubjects").getField("researchSubject")
    pct_sum = F.aggregate(topics, F.lit(0.0).cast("double"),
                          lambda acc, x: acc + F.coalesce(x["percentage"], F.lit(0.0)))
    has_null_pct = F.exists(F.coalesce(topics, F.array()), lambda x: x["percentage"].isNull()) | F.exists(
        F.coalesce(subjects, F.array()), lambda x: x["percentage"].isNull())
    status = trimmed_lower(F.col("status"))
    rules = [
        ("missing_title", _blank("title")),
        ("missing_abstract", _blank("abstractText")),
        ("topic_sum", (F.size(topics) >= 1) & (F.abs(pct_sum - 100.0) > 0.01)),
        ("null_percentage", has_null_pct),
        ("unknown_status", status.isNull() | ~status.isin("active", "closed")),
    ]
    return _names(rules)


def _names(rules: list[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


def _quarantine(records: DataFrame, broken: Column, path: str) -> DataFrame:
    """Write all records once, parted into clean and quarantined ones, and return the latter with their ``broken_rules``."""
    checked = records.withColumn("broken_rules", broken).withColumn("quarantined", F.size("broken_rules") > 0)
    checked.write.partitionBy("quarantined").parquet(path)
    return read_if_there(records.sparkSession, path, checked.schema).filter("quarantined")


def validate_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule violations of current projects; violators are quarantined, the rest written as clean."""
    cur = inputs.latest_records(spark, base_dir, "project_records")
    bad = _quarantine(cur, broken_project_rules(), storage.new_run_dir(spark, "validate_projects") + "/projects")
    return bad.select(F.col("id").alias("project_id"), F.explode("broken_rules").alias("rule"))


def broken_publication_rules() -> Column:
    """Names of the rules that a current publication (keyed by project link and id) breaks."""
    project_links = F.filter(F.col("links").getField("link"), lambda x: x["rel"] == F.lit("PROJECT"))
    doi = trimmed_lower(F.col("doi"))
    rules = [
        ("no_project", F.coalesce(F.size(project_links), F.lit(0)) <= 0),
        ("empty_project", F.col("project_id") == F.lit("")),
        ("bad_date", F.col("datePublished").isNull() | (F.col("datePublished") < 0)),
        ("doi_form", F.col("doi").isNotNull() & ~doi.startswith("10.")),
        ("many_projects", F.coalesce(F.size(project_links), F.lit(0)) > 1),
    ]
    return _names(rules)


def validate_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule violations of current publications; violators are quarantined, the rest written as clean."""
    from grantscape.operators.latest import latest_by_key

    rec = read_table(spark, base_dir, "publication_records")
    keyed = rec.withColumn("project_id", link_target(F.col("links"), "PROJECT"))
    cur = latest_by_key(keyed, ["project_id", "id"])
    bad = _quarantine(cur, broken_publication_rules(), storage.new_run_dir(spark, "validate_publications") + "/publications")
    return bad.select(F.col("id").alias("outcome_id"), "project_id", F.explode("broken_rules").alias("rule"))


def approx_abstract_length_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per lead funder: exact abstract count and sketch-based 50th, 90th and 99th percentile lengths."""
    cur = inputs.latest_records(spark, base_dir, "project_records", ["leadFunder", "abstractText"])
    a = cur.filter(F.col("abstractText").isNotNull()).select(
        F.col("leadFunder").alias("lead_funder"), F.length("abstractText").alias("n"))
    g = a.groupBy("lead_funder").agg(F.count(F.lit(1)).alias("n_abstracts"),
                                     F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("lead_funder", "n_abstracts", *[F.col("q")[i].cast("bigint").alias(n)
                                                     for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_journals(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Journals holding more than ``share`` of all landed publication rows, with their counts.

    Counting per journal is a partially aggregated ``groupBy`` whose shuffle
    carries one row per journal and task, so the counts here are exact, which
    satisfies any heavy-hitter error bound at no extra cost.
    """
    rec = read_table(spark, base_dir, "publication_records")
    j = rec.select(F.trim(F.col("journalTitle")).alias("journal")).filter(F.col("journal").isNotNull())
    counts = j.groupBy("journal").agg(F.count(F.lit(1)).alias("approx_count"))
    counts = storage.checkpointed(counts)
    total = counts.agg(F.sum("approx_count")).first()[0] or 0
    return counts.filter(F.col("approx_count") > F.lit(share * total))
