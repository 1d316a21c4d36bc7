"""Current (de-duplicated, normalised) tables built from the landed record tables.

These are the inputs most jobs start from; they are plain DataFrames, so each
job's plan is optimised end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscape.functions.links import link_target
from grantscape.operators.latest import latest_by_key
from grantscape.operators.normalize import (
    current_fund_table,
    current_organisation_table,
    current_project_table,
    current_publication_table,
)
from grantscape.sources.tables import read_table


def projects(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_project_table(read_table(spark, base_dir, "project_records"))


def publications(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_publication_table(read_table(spark, base_dir, "publication_records"))


def organisations(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_organisation_table(read_table(spark, base_dir, "organisation_records"))


def funds(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_fund_table(read_table(spark, base_dir, "fund_records"))


LANDING = ["run_id", "page", "pos"]


def latest_records(spark: SparkSession, base_dir: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """Raw records of ``table``, latest version per ``id`` (nested fields kept).

    Pass the ``columns`` a job needs: the latest version is picked by an
    aggregate that carries whole rows, so only the named columns are read
    from the scan and moved through the shuffle.
    """
    raw = read_table(spark, base_dir, table)
    if columns is not None:
        keep = ["id"] + [c for c in columns if c != "id"] + [c for c in LANDING if c not in columns]
        raw = raw.select(*keep)
    return latest_by_key(raw, ["id"])


def project_texts(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current projects with only ``project_id``, ``title``, ``abstract_text`` (and ``extra`` raw columns)."""
    cur = latest_records(spark, base_dir, "project_records", ["title", "abstractText", *extra])
    return cur.select(F.col("id").alias("project_id"), "title", F.col("abstractText").alias("abstract_text"),
                      *extra)


def publication_projects(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current publications (latest per id) with the project of their first PROJECT link.

    ``project_id`` is null when the link is absent or ends in ``/``.
    """
    pubs = latest_records(spark, base_dir, "publication_records",
                          None if columns is None else ["links", *columns])
    target = link_target(F.col("links"), "PROJECT")
    return pubs.withColumn("project_id", F.when(target != F.lit(""), target))


def gbp_funds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current funds valued in pounds: id, links, start and amount."""
    cur = latest_records(spark, base_dir, "fund_records", ["valuePounds", "links", "start"])
    return cur.filter(F.col("valuePounds")["currencyCode"] == F.lit("GBP")).select(
        "id", "links", "start", F.col("valuePounds")["amount"].alias("amount")
    )
