"""Raw result pages: classify fetches, bound the crawl, and explode records.

A landed page is one API response: ``(endpoint, run_id, page, fetched_at,
status, body)``, where ``body`` holds the record array under the endpoint's
singular name plus ``totalPages``.  A crawl can fetch one page several times
(errors, retries, a resumed run), so the jobs here decide, per run and page,
which fetch counts, where the crawl ends, and which fetches are unusable.

Only page-level facts (one small row per fetch) drive those decisions; the
record bodies are parsed into rows once, after the choice is made, and joined
to the chosen fetches by ``(run_id, page, fetched_at)``.  Adaptive execution
broadcasts that choice when it is small and shuffles it when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantscape.functions.text import is_json
from grantscape.operators.schemas import RECORD_SCHEMAS, record_key_name

ALL_ENDPOINTS = ("projects", "outcomes/publications", "organisations", "funds")


def unusable_reason(body: Column, records: Column) -> Column:
    """Why a fetch is unusable, or null when it is usable; checked in this order."""
    return (
        F.when(body.isNull(), F.lit("no_body"))
        .when(~is_json(body), F.lit("bad_json"))
        .when(records.isNull(), F.lit("missing_key"))
    )


def parse_pages(pages: DataFrame, endpoint: str, record_schema: T.StructType | None = None) -> DataFrame:
    """Fetches of one endpoint with ``reason``, ``total_pages`` and the typed ``records`` array."""
    key = record_key_name(endpoint)
    schema = record_schema or RECORD_SCHEMAS[endpoint]
    body_schema = T.StructType([
        T.StructField(key, T.ArrayType(schema, True), True),
        T.StructField("totalPages", T.LongType(), True),
    ])
    parsed = F.from_json(F.col("body"), body_schema)
    return pages.filter(F.col("endpoint") == F.lit(endpoint)).select(
        "endpoint", "run_id", "page", "fetched_at", "status",
        unusable_reason(F.col("body"), parsed[key]).alias("reason"),
        parsed["totalPages"].cast("int").alias("total_pages"),
        parsed[key].alias("records"),
    )


def fetch_facts(pages: DataFrame, endpoints: tuple[str, ...] = ALL_ENDPOINTS) -> DataFrame:
    """One small row per fetch of any endpoint: reason, total_pages and n_records.

    Record elements are read as empty structs: the reader skips their fields,
    so only the array lengths are materialised.
    """
    keys = {e: record_key_name(e) for e in endpoints}
    body_schema = T.StructType(
        [T.StructField(k, T.ArrayType(T.StructType([]), True), True) for k in sorted(set(keys.values()))]
        + [T.StructField("totalPages", T.LongType(), True)]
    )
    parsed = F.from_json(F.col("body"), body_schema)
    records = F.lit(None).cast("array<struct<>>")
    for e, k in keys.items():
        records = F.when(F.col("endpoint") == F.lit(e), parsed[k]).otherwise(records)
    return pages.filter(F.col("endpoint").isin(list(endpoints))).select(
        "endpoint", "run_id", "page", "fetched_at", "status",
        unusable_reason(F.col("body"), records).alias("reason"),
        parsed["totalPages"].cast("int").alias("total_pages"),
        F.size(records).alias("n_records"),
    )


def page_choice(facts: DataFrame, fixed_bound: int | None = None) -> DataFrame:
    """Per (endpoint, run_id, page): the latest usable fetch and whether the page counts.

    The bound of a run is ``totalPages`` of page 1's latest usable fetch (1 if
    absent), or ``fixed_bound`` in test mode; the crawl stops before the first
    page whose latest usable record array is empty.  Columns: endpoint, run_id,
    page, fetched_at, n_records, total_pages, bound, stop_page, kept.
    """
    usable = facts.filter(F.col("reason").isNull())
    latest = usable.groupBy("endpoint", "run_id", "page").agg(
        F.max_by(F.struct("fetched_at", "total_pages", "n_records"), F.col("fetched_at")).alias("f")
    ).select("endpoint", "run_id", "page", "f.fetched_at", "f.total_pages", "f.n_records")
    runs = latest.groupBy("endpoint", "run_id").agg(
        F.max(F.when(F.col("page") == 1, F.col("total_pages"))).alias("run_total_pages"),
        F.min(F.when(F.col("n_records") == 0, F.col("page"))).alias("stop_page"),
    )
    bound = F.lit(fixed_bound) if fixed_bound is not None else F.coalesce(F.col("run_total_pages"), F.lit(1))
    runs = runs.withColumn("bound", bound)
    out = latest.join(runs, ["endpoint", "run_id"])
    kept = (F.col("page") <= F.col("bound")) & (F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page")))
    return out.withColumn("kept", kept)


def page_candidates(pages: DataFrame, endpoint: str, fixed_bound: int | None = None,
                    record_schema: T.StructType | None = None, facts: DataFrame | None = None) -> DataFrame:
    """Candidate records of one endpoint: the record fields plus ``run_id``, ``page``, ``pos``.

    ``pos`` is the 0-based index in the page's array.  Only the latest usable
    fetch of each kept page contributes.  ``facts`` (from :func:`fetch_facts`)
    can be passed when already computed, so bodies are not parsed for them again.
    """
    scoped = pages.filter(F.col("endpoint") == F.lit(endpoint))
    facts = facts if facts is not None else fetch_facts(scoped, (endpoint,))
    usable = facts.filter((F.col("endpoint") == F.lit(endpoint)) & F.col("reason").isNull()).select(
        "run_id", "page", "fetched_at")
    kept = page_choice(facts.filter(F.col("endpoint") == F.lit(endpoint)), fixed_bound).filter("kept").select(
        "run_id", "page", "fetched_at")
    # Usable fetches that do not count (superseded, beyond the bound, after the
    # stop page) are few; removing them by anti-join lets adaptive execution
    # broadcast that short list instead of shuffling the page bodies.
    dropped = usable.join(kept, ["run_id", "page", "fetched_at"], "left_anti")
    parsed = parse_pages(scoped, endpoint, record_schema).filter(F.col("reason").isNull())
    joined = parsed.join(dropped, ["run_id", "page", "fetched_at"], "left_anti")
    exploded = joined.select("run_id", "page", "fetched_at", F.posexplode("records").alias("pos", "record"))
    return exploded.select("record.*", "run_id", "page", "pos", "fetched_at")


def chosen_records(pages: DataFrame, chosen: DataFrame, endpoint: str,
                   record_schema: T.StructType | None = None) -> DataFrame:
    """Records of the fetches listed in ``chosen`` ``(run_id, page, fetched_at)``, one row each.

    Adds ``run_id``, ``page``, ``pos`` (0-based place in the array) and ``fetched_at``.
    """
    parsed = parse_pages(pages, endpoint, record_schema).filter(F.col("reason").isNull())
    joined = parsed.join(chosen.select("run_id", "page", "fetched_at"), ["run_id", "page", "fetched_at"], "left_semi")
    exploded = joined.select("run_id", "page", "fetched_at", F.posexplode("records").alias("pos", "record"))
    return exploded.select("record.*", "run_id", "page", "pos", "fetched_at")


def page_rejects(pages: DataFrame, endpoints: tuple[str, ...] = ALL_ENDPOINTS,
                 facts: DataFrame | None = None) -> DataFrame:
    """Every unusable fetch with its reason and whether a later usable fetch replaced it."""
    facts = facts if facts is not None else fetch_facts(pages, endpoints)
    last_usable = (
        facts.filter(F.col("reason").isNull())
        .groupBy("endpoint", "run_id", "page")
        .agg(F.max("fetched_at").alias("last_usable_at"))
    )
    bad = facts.filter(F.col("reason").isNotNull())
    return bad.join(last_usable, ["endpoint", "run_id", "page"], "left").select(
        "endpoint", "run_id", "page", "fetched_at", "status", "reason",
        F.coalesce(F.col("last_usable_at") > F.col("fetched_at"), F.lit(False)).alias("refetched"),
    )


def page_coverage(pages: DataFrame, endpoints: tuple[str, ...] = ALL_ENDPOINTS) -> DataFrame:
    """Per (endpoint, run_id): page bound, empty-page stop, kept and missing pages, records.

    A run without any usable fetch has its row too: nothing kept, and page 1 missing.
    """
    facts = fetch_facts(pages, endpoints)
    choice = page_choice(facts)
    per_run = choice.groupBy("endpoint", "run_id").agg(
        F.max("run_total_pages").alias("total_pages"),
        F.max("stop_page").alias("stop_page"),
        F.max("bound").alias("bound"),
        F.count_if(F.col("kept")).alias("n_kept"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("n_records"))), F.lit(0)).cast("bigint").alias("n_records"),
    )
    per_run = facts.select("endpoint", "run_id").distinct().join(per_run, ["endpoint", "run_id"], "left").fillna(1, ["bound"]).fillna(0, ["n_kept", "n_records"])
    last = F.least(F.col("bound"), F.coalesce(F.col("stop_page") - 1, F.col("bound")))
    return per_run.select(
        "endpoint", "run_id", F.col("total_pages").cast("int").alias("total_pages"),
        F.col("stop_page").cast("int").alias("stop_page"), "n_kept", "n_records",
        (F.greatest(last, F.lit(0)) - F.col("n_kept")).cast("bigint").alias("n_missing"),
    )
