"""Current tables: one row per record key, latest crawl version, normalised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscape import storage
from grantscape.plans import inputs


def current_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every project, normalised, written as Parquet."""
    path = storage.new_run_dir(spark, "current_projects") + "/projects"
    return storage.materialize(inputs.projects(spark, base_dir), path)


def current_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version per (project link, publication id), normalised."""
    return inputs.publications(spark, base_dir)


def current_organisations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version per organisation with its first main address."""
    return inputs.organisations(spark, base_dir)


def current_funds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version per fund with its value in pounds."""
    return inputs.funds(spark, base_dir)
