"""Single operators applied to the landed tables, one job each.

These jobs expose the building blocks that the end-to-end jobs compose --
page scanning and bounds, nested-record expressions, keys, unions and the
keyed store -- so each can be run, inspected and tested on its own data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscape import storage
from grantscape.functions.dates import epoch_date
from grantscape.functions.links import link_target, link_targets_without_prefix
from grantscape.functions.nested import first_match, flatten_struct, unwrap_prune
from grantscape.functions.text import input_text, record_key
from grantscape.operators.latest import latest_by_key, union_parts
from grantscape.operators.normalize import TOPIC_FIELDS
from grantscape.operators.schemas import PROJECT_TABLE
from grantscape.plans import inputs
from grantscape.sources.pages import chosen_records, fetch_facts, page_choice
from grantscape.sources.record_store import load_keyed, save_keyed
from grantscape.sources.tables import read_table

LANDING = ["run_id", "page", "pos"]


def page_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every usable project page fetch, with its run, page and place (no bounds applied)."""
    pages = read_table(spark, base_dir, "api_pages").filter(F.col("endpoint") == "projects")
    facts = fetch_facts(pages, ("projects",)).filter(F.col("reason").isNull())
    recs = chosen_records(pages, facts.select("run_id", "page", "fetched_at"), "projects")
    return recs.select("id", "run_id", F.col("page").alias("page_fetched_from"), "pos", "fetched_at")


def page_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint, run and page: the fetch that counts, the run's bound and stop page, and whether it is kept."""
    return page_choice(fetch_facts(read_table(spark, base_dir, "api_pages")))


def first_main_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first MAIN_ADDRESS of every landed organisation row (nulls when there is none)."""
    orgs = read_table(spark, base_dir, "organisation_records")
    addr = first_match(F.col("addresses").getField("address"), "type", "MAIN_ADDRESS")
    return orgs.select("id", *LANDING, addr["id"].alias("address_id"), addr["region"].alias("address_region"),
                       addr["postCode"].alias("address_postCode"))


def flattened_fund_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed fund row with its money struct lifted into prefixed columns."""
    funds = read_table(spark, base_dir, "fund_records")
    return funds.select("id", *LANDING, *flatten_struct(funds, "valuePounds", "valuePounds_"))


def publication_project_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed publication row with the project id of its first PROJECT link."""
    pubs = read_table(spark, base_dir, "publication_records")
    return pubs.select("id", *LANDING, link_target(F.col("links"), "PROJECT").alias("project_id"))


def project_publication_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed project row with the publication ids of its PUBLICATION links, in order."""
    projects = read_table(spark, base_dir, "project_records")
    return projects.select("id", *LANDING, link_targets_without_prefix(F.col("links"), "PUBLICATION")
                           .alias("publications"))


def pruned_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed project row with its topics unwrapped and pruned to id, text and percentage."""
    projects = read_table(spark, base_dir, "project_records")
    return projects.select("id", *LANDING, unwrap_prune(F.col("researchTopics"), "researchTopic", TOPIC_FIELDS)
                           .alias("research_topics"))


def publication_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed publication row with its epoch-millisecond date as yyyy-MM-dd (UTC)."""
    pubs = read_table(spark, base_dir, "publication_records")
    return pubs.select("id", *LANDING, "datePublished", epoch_date(F.col("datePublished")).alias("publication_date"))


def publication_record_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current publications with their record-store key (project and outcome ids joined by /)."""
    pubs = inputs.publications(spark, base_dir)
    return pubs.select("project_id", "outcome_id", record_key(["project_id", "outcome_id"]).alias("record_key"))


def project_input_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current projects' annotation input: title, one space, abstract (null if either is null)."""
    p = inputs.project_texts(spark, base_dir)
    return p.select("project_id", input_text(F.col("title"), F.col("abstract_text")).alias("text"))


def latest_project_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing place of the latest version of every project id."""
    rec = read_table(spark, base_dir, "project_records").select("id", *LANDING, "fetched_at")
    return latest_by_key(rec, ["id"])


def landed_record_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four record tables stacked by column name, with the columns one table lacks null-filled."""
    parts = [
        read_table(spark, base_dir, "project_records").select("id", *LANDING, "fetched_at", "leadFunder")
        .withColumn("kind", F.lit("project")),
        read_table(spark, base_dir, "publication_records").select("id", *LANDING, "fetched_at", "journalTitle")
        .withColumn("kind", F.lit("publication")),
        read_table(spark, base_dir, "organisation_records").select("id", *LANDING, "fetched_at", "name")
        .withColumn("kind", F.lit("organisation")),
        read_table(spark, base_dir, "fund_records").select("id", *LANDING, "fetched_at", "category")
        .withColumn("kind", F.lit("fund")),
    ]
    return union_parts(parts)


def keyed_store_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current projects saved to a keyed JSON store by run, then read back keeping the latest save per key."""
    from grantscape.operators.normalize import normalize_projects

    path = storage.new_run_dir(spark, "keyed_store_roundtrip") + "/records"
    records = normalize_projects(read_table(spark, base_dir, "project_records"), keep=tuple(LANDING))
    save_keyed(records, path, ["project_id"])
    return load_keyed(spark, path, PROJECT_TABLE, ["project_id"]).select(*PROJECT_TABLE.fieldNames())
