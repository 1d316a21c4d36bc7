"""Collection jobs: raw result pages to current, normalised tables.

Per endpoint: quarantine unusable fetches, keep the latest usable fetch of
every page within the crawl's bounds, explode records with their place in the
crawl, normalise, save them to the keyed record store, then consolidate the
latest version of every key into a Parquet table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantscape import datasets, storage
from grantscape.functions.links import PUBLICATION_PREFIX
from grantscape.operators.normalize import (
    normalize_funds,
    normalize_organisations,
    normalize_projects,
    normalize_publications,
)
from grantscape.operators.schemas import PROJECT_TABLE
from grantscape.operators.tokens import project_documents
from grantscape.sources.fields import changed_fields, field_summary
from grantscape.sources.pages import fetch_facts, page_candidates, page_coverage, page_rejects
from grantscape.sources.record_store import load_keyed, save_keyed
from grantscape.sources.tables import read_table

LANDING = ("run_id", "page", "pos")

S, L, I = T.StringType(), T.LongType(), T.IntegerType()

PUBLICATION_TABLE = T.StructType([T.StructField(n, S) for n in (
    "project_id", "outcome_id", "pubMedId", "isbn", "issn", "doi", "title", "chapterTitle", "type",
    "publication_date", "journal_title", "publication_url", "author")])
ORGANISATION_TABLE = T.StructType(
    [T.StructField(n, S) for n in ("id", "name", "website")]
    + [T.StructField("page_fetched_from", I)]
    + [T.StructField(n, S) for n in ("address_id", "address_postCode", "address_region", "address_type")])
FUND_TABLE = T.StructType([
    T.StructField("id", S), T.StructField("category", S), T.StructField("start", L), T.StructField("end", L),
    T.StructField("page_fetched_from", I), T.StructField("value", L)])

# endpoint path -> (normaliser, key columns, output schema)
ENDPOINTS = {
    "projects": (lambda c, tz, prefix: normalize_projects(c, prefix, keep=LANDING), ("project_id",), PROJECT_TABLE),
    "outcomes/publications": (lambda c, tz, prefix: normalize_publications(c, tz, keep=LANDING),
                              ("project_id", "outcome_id"), PUBLICATION_TABLE),
    "organisations": (lambda c, tz, prefix: normalize_organisations(c, keep=LANDING), ("id",), ORGANISATION_TABLE),
    "funds": (lambda c, tz, prefix: normalize_funds(c, keep=LANDING), ("id",), FUND_TABLE),
}


def collected_records(pages: DataFrame, endpoint: str, out_dir: str, fixed_bound: int | None = None, tz: str = "UTC",
                      publication_prefix: str = PUBLICATION_PREFIX) -> tuple[DataFrame, DataFrame]:
    """The consolidated table of one endpoint and its rejected fetches.

    Writes the ``rejects`` (Parquet) and ``records`` (keyed JSON store, by run) that they are
    read from to ``out_dir``.  ``publication_prefix`` is cut off a project's publication links.
    """
    spark = pages.sparkSession
    normalize, keys, schema = ENDPOINTS[endpoint]
    # One small row per fetch, shared by the quarantine and the page choice.
    facts = storage.checkpointed(fetch_facts(pages, (endpoint,)))
    rejects = page_rejects(pages, (endpoint,), facts)
    if fixed_bound is not None:
        rejects = rejects.filter(F.col("page") <= fixed_bound)
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects")

    candidates = page_candidates(pages, endpoint, fixed_bound, facts=facts)
    save_keyed(normalize(candidates, tz, publication_prefix), f"{out_dir}/records", keys)
    table = load_keyed(spark, f"{out_dir}/records", schema, keys).select(*schema.fieldNames())
    return table, spark.read.parquet(f"{out_dir}/rejects")


def collect_endpoint(pages: DataFrame, endpoint: str, out_dir: str, fixed_bound: int | None = None, tz: str = "UTC",
                     publication_prefix: str = PUBLICATION_PREFIX) -> tuple[DataFrame, DataFrame]:
    """Run the collection of one endpoint into ``out_dir``; returns its ``table`` read back, and the rejected fetches."""
    table, rejects = collected_records(pages, endpoint, out_dir, fixed_bound, tz, publication_prefix)
    return storage.materialize(table, f"{out_dir}/table"), rejects


#: Names under which the collected endpoints are stored.
DATASETS = {"projects": "projects", "outcomes/publications": "publications", "organisations": "organisations", "funds": "funds"}


def collect_all_endpoints(spark: SparkSession, base_dir: str, store: str | None = None,
                          publication_prefix: str = PUBLICATION_PREFIX) -> DataFrame:
    """Collect all endpoints and replace the datasets ``projects``, ``publications``, ``organisations`` and ``funds``.

    ``rejected_fetches`` holds the unusable fetches with their reason, and ``project_texts``
    the stored projects' texts, ready for annotation.  Returns a row per endpoint with its
    numbers of fetches, of those rejected, and of stored rows.  ``store`` is the datasets'
    folder, by default the shared one.
    """
    pages = read_table(spark, base_dir, "api_pages")
    out = storage.new_run_dir(spark, "collect_all_endpoints")
    stored, rejected = [], []
    for endpoint, name in DATASETS.items():
        table, rejects = collected_records(pages, endpoint, f"{out}/{name}", publication_prefix=publication_prefix)
        stored.append((endpoint, datasets.save(table, name, store).count()))
        rejected.append(rejects)
    rejects = datasets.save(reduce(DataFrame.unionByName, rejected).select("endpoint", "run_id", "page", "reason"), "rejected_fetches", store)
    datasets.save(project_documents(datasets.load(spark, "projects", store)), "project_texts", store)
    count = lambda rows, name: rows.groupBy("endpoint").agg(F.count("*").alias(name))
    found = spark.createDataFrame(stored, "endpoint string, n_rows long").join(count(pages, "n_fetches"), "endpoint", "left").join(count(rejects, "n_rejected"), "endpoint", "left")
    return found.fillna(0).select("endpoint", "n_fetches", "n_rejected", "n_rows")


def _collect(spark: SparkSession, base_dir: str, endpoint: str, job: str,
             fixed_bound: int | None = None) -> DataFrame:
    pages = read_table(spark, base_dir, "api_pages")
    table, _ = collect_endpoint(pages, endpoint, storage.new_run_dir(spark, job), fixed_bound)
    return table


def collect_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects endpoint from raw pages to one normalised row per project."""
    return _collect(spark, base_dir, "projects", "collect_projects")


def collect_projects_test_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoke run of the project collection: only pages 1 and 2 of every run count."""
    return _collect(spark, base_dir, "projects", "collect_projects_test_mode", fixed_bound=2)


def collect_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publications endpoint to one row per (project, outcome)."""
    return _collect(spark, base_dir, "outcomes/publications", "collect_publications")


def collect_organisations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organisations endpoint to one row per organisation with its main address."""
    return _collect(spark, base_dir, "organisations", "collect_organisations")


def collect_funds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funds endpoint to one row per fund with its value in pounds."""
    return _collect(spark, base_dir, "funds", "collect_funds")


def page_rejects_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unusable page fetch of every endpoint, with the reason."""
    return page_rejects(read_table(spark, base_dir, "api_pages"))


def field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record fields that appear, vanish or change type between the crawl runs of each endpoint."""
    return changed_fields(storage.checkpointed(field_summary(read_table(spark, base_dir, "api_pages"))))


def page_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint and run: page bound, empty-page stop, kept and missing pages."""
    return page_coverage(read_table(spark, base_dir, "api_pages"))
