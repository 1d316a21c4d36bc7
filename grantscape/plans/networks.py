"""Organisations as a network: which records mean the same one, and who is well connected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscape import storage
from grantscape.functions.text import title_form
from grantscape.operators.graphs import components, weighted_pagerank
from grantscape.plans import inputs
from grantscape.plans.analytics import collaboration_pairs


def organisation_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current organisations with the group that equal names or websites join them to, and its size."""
    site = F.regexp_replace(F.regexp_replace(F.lower(F.trim("website")), "^https?://", ""), "/+$", "")
    orgs = inputs.latest_records(spark, base_dir, "organisation_records", ["name", "website"]).select("id", title_form(F.col("name")).alias("name"), site.alias("site"))
    orgs = storage.checkpointed(orgs)
    forms = orgs.select("id", F.struct(F.lit("name").alias("kind"), F.col("name").alias("form")).alias("f")).union(
        orgs.select("id", F.struct(F.lit("site"), F.col("site")))).filter("f.form != ''")
    # Everyone with a form is linked to the first who has it, so a common form makes no pairs.
    first = storage.checkpointed(forms.groupBy("f").agg(F.min("id").alias("b")))
    roots = components(forms.join(first, "f").select(F.col("id").alias("a"), "b").filter("a != b").distinct())
    grouped = storage.checkpointed(orgs.join(roots, orgs["id"] == roots["node"], "left").select(F.col("id").alias("org_id"), F.coalesce("root", "id").alias("group_id")))
    return grouped.join(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_members")), "group_id").select("org_id", "group_id", "n_members")


def organisation_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of organisations in the network of joint current projects."""
    edges = collaboration_pairs(spark, base_dir).select(F.col("org_a").alias("a"), F.col("org_b").alias("b"), F.col("n_projects").alias("weight"))
    return weighted_pagerank(storage.checkpointed(edges)).select(F.col("node").alias("org_id"), "n_partners", F.col("rank").alias("influence"))
