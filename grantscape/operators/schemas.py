"""Declared schemas of raw API records and of the normalised tables.

Declaring the schema (instead of inferring it per page) keeps every page's
columns identical, lets the JSON reader skip unknown fields, and makes a null
wrapper or a missing field a null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _wrapped(inner: str, item: T.DataType) -> T.StructType:
    return _struct((inner, T.ArrayType(item, True)))


LINK = _struct(("rel", S), ("href", S))
LINKS = _wrapped("link", LINK)
TOPIC = _struct(("id", S), ("text", S), ("percentage", D))

PROJECT_RECORD = _struct(
    ("id", S), ("title", S), ("abstractText", S), ("techAbstractText", S), ("potentialImpact", S),
    ("status", S), ("grantCategory", S), ("leadFunder", S), ("leadOrganisationDepartment", S),
    ("identifiers", _wrapped("identifier", _struct(("value", S), ("type", S), ("description", S)))),
    ("researchTopics", _wrapped("researchTopic", TOPIC)),
    ("researchSubjects", _wrapped("researchSubject", TOPIC)),
    ("links", LINKS),
)

PUBLICATION_RECORD = _struct(
    ("id", S), ("pubMedId", S), ("isbn", S), ("issn", S), ("doi", S), ("title", S), ("chapterTitle", S),
    ("type", S), ("datePublished", L), ("journalTitle", S), ("publicationUrl", S), ("author", S),
    ("links", LINKS),
)

ORGANISATION_RECORD = _struct(
    ("id", S), ("name", S), ("website", S),
    ("addresses", _wrapped("address", _struct(("id", S), ("created", S), ("postCode", S), ("region", S), ("type", S)))),
    ("links", LINKS),
)

FUND_RECORD = _struct(
    ("id", S), ("category", S), ("valuePounds", _struct(("currencyCode", S), ("amount", L))),
    ("start", L), ("end", L), ("links", LINKS),
)

# Record schema per endpoint, keyed by the endpoint path.
RECORD_SCHEMAS = {
    "projects": PROJECT_RECORD,
    "outcomes/publications": PUBLICATION_RECORD,
    "organisations": ORGANISATION_RECORD,
    "funds": FUND_RECORD,
}

PROJECT_TABLE = _struct(
    ("project_id", S),
    ("identifiers", T.ArrayType(_struct(("value", S), ("type", S)))),
    ("title", S), ("abstract_text", S), ("tech_abstract_text", S), ("potential_impact", S),
    ("status", S), ("grant_category", S), ("lead_funder", S), ("lead_org_department", S),
    ("research_topics", T.ArrayType(TOPIC)),
    ("research_subjects", T.ArrayType(TOPIC)),
    ("publications", T.ArrayType(S)),
)

PROJECT_COLUMNS = PROJECT_TABLE.fieldNames()


def record_key_name(endpoint: str) -> str:
    """Name of the record array in a page: the endpoint's last path segment minus trailing ``s``."""
    return endpoint.rstrip("/").split("/")[-1].rstrip("s")
