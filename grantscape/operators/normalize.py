"""Normalisers: raw API records to analysis-ready tables.

Each is one ``select`` (no shuffle), so it can run before or after
de-duplication and composes with any source of raw records: landed tables,
parsed result pages or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscape.functions.dates import epoch_date
from grantscape.functions.links import PUBLICATION_PREFIX, link_target, link_targets_without_prefix
from grantscape.functions.nested import first_match, unwrap_prune
from grantscape.operators.latest import latest_by_key

TOPIC_FIELDS = ("id", "text", "percentage")


def project_columns(publication_prefix: str = PUBLICATION_PREFIX) -> list:
    """The 13 normalised project columns as expressions over a raw project record."""
    return [
        F.col("id").alias("project_id"),
        unwrap_prune(F.col("identifiers"), "identifier", ("value", "type")).alias("identifiers"),
        F.col("title"),
        F.col("abstractText").alias("abstract_text"),
        F.col("techAbstractText").alias("tech_abstract_text"),
        F.col("potentialImpact").alias("potential_impact"),
        F.col("status"),
        F.col("grantCategory").alias("grant_category"),
        F.col("leadFunder").alias("lead_funder"),
        F.col("leadOrganisationDepartment").alias("lead_org_department"),
        unwrap_prune(F.col("researchTopics"), "researchTopic", TOPIC_FIELDS).alias("research_topics"),
        unwrap_prune(F.col("researchSubjects"), "researchSubject", TOPIC_FIELDS).alias("research_subjects"),
        link_targets_without_prefix(F.col("links"), "PUBLICATION", publication_prefix).alias("publications"),
    ]


def normalize_projects(records: DataFrame, publication_prefix: str = PUBLICATION_PREFIX,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw project records to the 13-column project table (plus any ``keep`` columns)."""
    return records.select(*project_columns(publication_prefix), *[F.col(c) for c in keep])


def normalize_publications(records: DataFrame, tz: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw publication records to the publication table keyed by (project_id, outcome_id)."""
    return records.select(
        link_target(F.col("links"), "PROJECT").alias("project_id"),
        F.col("id").alias("outcome_id"),
        "pubMedId", "isbn", "issn", "doi", "title", "chapterTitle", "type",
        epoch_date(F.col("datePublished"), tz).alias("publication_date"),
        F.col("journalTitle").alias("journal_title"),
        F.col("publicationUrl").alias("publication_url"),
        "author",
        *[F.col(c) for c in keep],
    )


def normalize_organisations(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw organisation records with their first main address as ``address_*`` columns."""
    addr = first_match(F.col("addresses").getField("address"), "type", "MAIN_ADDRESS")
    return records.select(
        "id", "name", "website",
        F.col("page").alias("page_fetched_from"),
        addr["id"].alias("address_id"),
        addr["postCode"].alias("address_postCode"),
        addr["region"].alias("address_region"),
        addr["type"].alias("address_type"),
        *[F.col(c) for c in keep],
    )


def normalize_funds(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw fund records with ``value`` taken from ``valuePounds.amount`` whatever the currency."""
    return records.select(
        "id", "category", "start", "end",
        F.col("page").alias("page_fetched_from"),
        F.col("valuePounds")["amount"].alias("value"),
        *[F.col(c) for c in keep],
    )


def current_project_table(records: DataFrame, publication_prefix: str = PUBLICATION_PREFIX) -> DataFrame:
    """Latest version per project id, normalised."""
    return normalize_projects(latest_by_key(records, ["id"]), publication_prefix)


def current_publication_table(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Latest version per (project link, publication id), normalised.

    The key is computed before de-duplication, so a publication re-linked to
    another project keeps one row per project link, as the record store did.
    """
    keyed = records.withColumn("_project", link_target(F.col("links"), "PROJECT"))
    latest = latest_by_key(keyed, ["_project", "id"])
    return normalize_publications(latest, tz)


def current_organisation_table(records: DataFrame) -> DataFrame:
    return normalize_organisations(latest_by_key(records, ["id"]))


def current_fund_table(records: DataFrame) -> DataFrame:
    return normalize_funds(latest_by_key(records, ["id"]))
