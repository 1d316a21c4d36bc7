"""Relational reports over the current tables: links, funding, topics, quality.

Aggregations pre-aggregate before any join (so a project holding a tenth of
all publications is one partial row per task, not a skewed join key), and
joins to dimension-sized results happen after the big side is reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscape import storage
from grantscape.functions.dates import epoch_date, epoch_year
from grantscape.functions.links import link_target, link_targets
from grantscape.functions.nested import first_match
from grantscape.functions.text import BLANK, doi_form, trimmed_lower
from grantscape.functions.unicode import nfc
from grantscape.operators.quantiles import null_safe_join, lower_median
from grantscape.plans import inputs
from grantscape.sources.tables import read_table


def _ranked(df: DataFrame, part: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per ``part`` by ``order``, numbered 1..k (a per-group top-k)."""
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)


def _status(col: str = "status") -> Column:
    return trimmed_lower(F.col(col))


def _project_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "project_records").select(F.col("id").alias("project_id")).distinct()


# --- publications -------------------------------------------------------------


def publications_per_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of current publications per current project, with first and last publication date."""
    pubs = inputs.publication_projects(spark, base_dir, ["datePublished"]).filter(F.col("project_id").isNotNull())
    ms = F.when(F.col("datePublished") >= 0, F.col("datePublished"))
    per = pubs.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n_publications"), F.min(ms).alias("_first"), F.max(ms).alias("_last"))
    projects = inputs.latest_records(spark, base_dir, "project_records", []).select(F.col("id").alias("project_id"))
    out = projects.join(per, "project_id", "left")
    return out.select("project_id", F.coalesce("n_publications", F.lit(0)).cast("bigint").alias("n_publications"),
                      epoch_date(F.col("_first")).alias("first_date"), epoch_date(F.col("_last")).alias("last_date"))


def orphan_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current publications whose project link points to no landed project."""
    pubs = inputs.publication_projects(spark, base_dir, []).filter(F.col("project_id").isNotNull())
    orphans = pubs.join(_project_ids(spark, base_dir), "project_id", "left_anti")
    return orphans.select(F.col("id").alias("outcome_id"), "project_id")


def project_publication_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project-publication pairs from either side, with which side holds each."""
    projects = inputs.latest_records(spark, base_dir, "project_records", ["links"])
    from_projects = projects.select(F.col("id").alias("project_id"),
                                    F.explode(link_targets(F.col("links"), "PUBLICATION")).alias("outcome_id")
                                    ).distinct().withColumn("from_project", F.lit(True))
    pubs = inputs.publication_projects(spark, base_dir, []).filter(F.col("project_id").isNotNull())
    from_pubs = pubs.select("project_id", F.col("id").alias("outcome_id")).distinct().withColumn(
        "from_publication", F.lit(True))
    j = from_projects.join(from_pubs, ["project_id", "outcome_id"], "full_outer")
    return j.select("project_id", "outcome_id",
                    F.coalesce("from_project", F.lit(False)).alias("from_project"),
                    F.coalesce("from_publication", F.lit(False)).alias("from_publication"))


def doi_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """DOIs (case- and resolver-insensitive) carried by two or more current publications."""
    pubs = inputs.latest_records(spark, base_dir, "publication_records", ["doi"])
    form = doi_form(F.col("doi"))
    keyed = pubs.select(form.alias("doi"), "id").filter(F.col("doi").isNotNull()).distinct()
    g = keyed.groupBy("doi").agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
    return g.filter(F.col("n_ids") >= 2)


def publications_by_year_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current publications counted by publication year and type."""
    pubs = inputs.latest_records(spark, base_dir, "publication_records", ["datePublished", "type", "doi"])
    year = F.when(F.col("datePublished") >= 0, epoch_year(F.col("datePublished")))
    return pubs.groupBy(year.alias("year"), "type").agg(
        F.count(F.lit(1)).alias("n_publications"), F.count("doi").alias("n_with_doi")).select(
        F.col("year").cast("int"), "type", "n_publications", "n_with_doi")


def top_journals_per_funder(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten journals most used by each lead funder's publications."""
    pubs = inputs.publication_projects(spark, base_dir, ["journalTitle"]).filter(
        F.col("project_id").isNotNull() & F.col("journalTitle").isNotNull())
    per = pubs.groupBy("project_id", F.trim(F.col("journalTitle")).alias("journal")).agg(
        F.count(F.lit(1)).alias("n"))
    projects = inputs.latest_records(spark, base_dir, "project_records", ["leadFunder"]).select(
        F.col("id").alias("project_id"), F.col("leadFunder").alias("lead_funder"))
    j = per.join(projects, "project_id")
    counts = j.groupBy("lead_funder", "journal").agg(F.sum("n").alias("n_publications"))
    top = _ranked(counts, ["lead_funder"], [F.col("n_publications").desc(), F.col("journal")], k)
    return top.select("lead_funder", "rank", "journal", F.col("n_publications").cast("bigint"))


# --- funding -----------------------------------------------------------------


def project_funding_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and pound total of each current project's current GBP funds."""
    funds = inputs.gbp_funds(spark, base_dir)
    return funding_totals(funds, inputs.latest_records(spark, base_dir, "project_records", []))


def funding_totals(gbp: DataFrame, projects: DataFrame) -> DataFrame:
    """``(project_id, n_funds, total_pounds)`` from GBP funds ``(links, amount)`` and projects ``(id)``."""
    per = gbp.groupBy(link_target(F.col("links"), "PROJECT").alias("project_id")).agg(
        F.count(F.lit(1)).alias("n_funds"), F.sum("amount").alias("total_pounds"))
    out = projects.select(F.col("id").alias("project_id")).join(per, "project_id", "left")
    return out.select("project_id", F.coalesce("n_funds", F.lit(0)).cast("bigint").alias("n_funds"),
                      F.coalesce("total_pounds", F.lit(0)).cast("bigint").alias("total_pounds"))


def _org_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    orgs = inputs.latest_records(spark, base_dir, "organisation_records", ["name", "addresses"])
    addr = first_match(F.col("addresses").getField("address"), "type", "MAIN_ADDRESS")
    return orgs.select(F.col("id").alias("org_id"), "name", addr["region"].alias("region"))


def funding_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current GBP fund totals by the region of the funded organisation's main address."""
    funds = inputs.gbp_funds(spark, base_dir)
    per = funds.groupBy(link_target(F.col("links"), "FUNDED").alias("org_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    j = per.join(_org_dim(spark, base_dir), "org_id", "left")
    return j.groupBy("region").agg(F.sum("n").cast("bigint").alias("n_funds"),
                                   F.sum("s").cast("bigint").alias("total_pounds"))


def funding_by_funder_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current GBP funds by funding council and start year: count, total and exact lower median."""
    funds = inputs.gbp_funds(spark, base_dir)
    orgs = _org_dim(spark, base_dir).select("org_id", F.col("name").alias("funder"))
    f = funds.select(link_target(F.col("links"), "FUNDER").alias("org_id"),
                     epoch_year(F.col("start")).alias("year"), "amount")
    f = storage.checkpointed(f.join(orgs, "org_id", "left").select("funder", F.col("year").cast("int"), "amount"))
    totals = f.groupBy("funder", "year").agg(F.count(F.lit(1)).alias("n_funds"),
                                             F.sum("amount").cast("bigint").alias("total_pounds"))
    med = lower_median(f, ["funder", "year"], "amount").select("funder", "year", "median")
    out = null_safe_join(totals, med, ["funder", "year"], "left")
    return out.select("funder", "year", "n_funds", "total_pounds", F.col("median").cast("bigint").alias("median_pounds"))


def funder_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead funder: projects, active projects, GBP funding and publications."""
    projects = inputs.latest_records(spark, base_dir, "project_records", ["leadFunder", "status"])
    totals = funding_totals(inputs.gbp_funds(spark, base_dir), projects)
    pubs = publications_per_project(spark, base_dir).select("project_id", "n_publications")
    p = projects.select(F.col("id").alias("project_id"), F.col("leadFunder").alias("lead_funder"),
                        (_status() == "active").alias("active"))
    j = p.join(totals, "project_id", "left").join(pubs, "project_id", "left")
    g = j.groupBy("lead_funder").agg(
        F.count(F.lit(1)).alias("n_projects"), F.count_if("active").alias("n_active"),
        F.coalesce(F.sum("total_pounds"), F.lit(0)).cast("bigint").alias("total_pounds"),
        F.coalesce(F.sum("n_publications"), F.lit(0)).cast("bigint").alias("n_publications"))
    return g.withColumn("mean_publications", F.col("n_publications") / F.col("n_projects"))


# --- organisations -----------------------------------------------------------


def lead_org_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current projects per lead organisation, with the organisation's name and region."""
    projects = inputs.latest_records(spark, base_dir, "project_records", ["links", "status"])
    per = projects.groupBy(link_target(F.col("links"), "LEAD_ORG").alias("org_id")).agg(
        F.count(F.lit(1)).alias("n_projects"), F.count_if(_status() == "active").alias("n_active"))
    per = per.filter(F.col("org_id").isNotNull())
    j = per.join(_org_dim(spark, base_dir), "org_id", "left")
    return j.select("org_id", "name", "region", "n_projects", "n_active")


def _pairs(rows: DataFrame, items: str) -> DataFrame:
    """``(a, b)``, ``a < b``, for every two entries of each row's sorted array of distinct ``items``.

    A row is made per first entry before the second is paired with it, so no row holds all pairs.
    """
    first = rows.select(F.posexplode(items).alias("i", "a"), F.col(items).alias("items"))
    return first.select("a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("b"))


def collaboration_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of organisations taking part in the same current project, with project counts.

    Pairs are formed inside each project's own (small) organisation list, so
    the work is proportional to the output; no table is joined to itself.
    """
    projects = inputs.latest_records(spark, base_dir, "project_records", ["links"])
    orgs = F.array_sort(F.array_distinct(F.concat(
        F.coalesce(link_targets(F.col("links"), "LEAD_ORG"), F.array().cast("array<string>")),
        F.coalesce(link_targets(F.col("links"), "PARTICIPANT_ORG"), F.array().cast("array<string>")))))
    pairs = _pairs(projects.select(orgs.alias("orgs")), "orgs")
    return pairs.groupBy(F.col("a").alias("org_a"), F.col("b").alias("org_b")).agg(
        F.count(F.lit(1)).alias("n_projects"))


# --- topics and subjects -------------------------------------------------------


def topic_weighted_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per research topic: smallest text, projects listing it, and summed percentage / 100."""
    projects = inputs.latest_records(spark, base_dir, "project_records", ["researchTopics"])
    t = projects.select(F.col("id").alias("project_id"),
                        F.explode(F.col("researchTopics").getField("researchTopic")).alias("t"))
    return t.groupBy(F.col("t.id").alias("topic_id")).agg(
        F.min("t.text").alias("topic_text"), F.count_distinct("project_id").alias("n_projects"),
        F.sum(F.coalesce(F.col("t.percentage"), F.lit(0.0)) / 100.0).alias("weight"))


def topic_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of research topics on the same current projects, with count and lift."""
    projects = inputs.latest_records(spark, base_dir, "project_records", ["researchTopics"])
    topics = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.col("researchTopics").getField("researchTopic"), lambda x: x["id"]), lambda x: x.isNotNull())))
    p = projects.select(F.col("id").alias("project_id"), topics.alias("topics")).filter(F.size("topics") >= 1)
    n_all = p.agg(F.count(F.lit(1))).first()[0]
    per_topic = p.select(F.explode("topics").alias("topic")).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    pairs = _pairs(p, "topics").groupBy(
        F.col("a").alias("topic_a"), F.col("b").alias("topic_b")).agg(F.count(F.lit(1)).alias("n_projects"))
    a = per_topic.select(F.col("topic").alias("topic_a"), F.col("n").alias("n_a"))
    b = per_topic.select(F.col("topic").alias("topic_b"), F.col("n").alias("n_b"))
    j = pairs.join(a, "topic_a").join(b, "topic_b")
    lift = F.col("n_projects") * F.lit(n_all) / (F.col("n_a") * F.col("n_b"))
    return j.select("topic_a", "topic_b", "n_projects", lift.cast("double").alias("lift"))


def subject_share_by_funder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each lead funder's current projects that carry each research subject."""
    projects = inputs.latest_records(spark, base_dir, "project_records", ["leadFunder", "researchSubjects"])
    p = projects.select(F.col("id").alias("project_id"), F.col("leadFunder").alias("lead_funder"),
                        F.col("researchSubjects").getField("researchSubject").alias("s"))
    totals = p.groupBy("lead_funder").agg(F.count(F.lit(1)).alias("n_all"))
    s = p.select("lead_funder", "project_id", F.explode("s.id").alias("subject_id")).filter(
        F.col("subject_id").isNotNull())
    per = s.groupBy("lead_funder", "subject_id").agg(F.count_distinct("project_id").alias("n_projects"))
    j = null_safe_join(per, totals, ["lead_funder"])
    return j.select("lead_funder", "subject_id", "n_projects",
                    (F.col("n_projects") / F.col("n_all")).alias("share"))


# --- text quality -------------------------------------------------------------


def text_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per funder and normalised status: projects lacking each kind of text."""
    projects = inputs.latest_records(spark, base_dir, "project_records", [
        "leadFunder", "status", "title", "abstractText", "techAbstractText", "potentialImpact"])

    def missing(c: str) -> Column:
        return F.count_if(F.col(c).isNull() | F.col(c).rlike(BLANK))

    present = F.when(F.col("abstractText").isNotNull() & ~F.col("abstractText").rlike(BLANK),
                     F.length("abstractText"))
    return projects.groupBy(F.col("leadFunder").alias("lead_funder"), _status().alias("status")).agg(
        F.count(F.lit(1)).alias("n_projects"), missing("title").alias("missing_title"),
        missing("abstractText").alias("missing_abstract"), missing("techAbstractText").alias("missing_tech_abstract"),
        missing("potentialImpact").alias("missing_impact"), F.avg(present).alias("mean_abstract_chars"))


def duplicate_abstracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current projects sharing an abstract after Unicode, case and white-space normalisation."""
    projects = inputs.latest_records(spark, base_dir, "project_records", ["abstractText"])
    form = F.regexp_replace(F.lower(nfc(F.col("abstractText"))), r"(?U)\s+", " ")
    form = F.regexp_replace(form, r"^ | $", "")
    p = projects.select(F.col("id").alias("project_id"), form.alias("form")).filter(
        F.col("form").isNotNull() & (F.col("form") != ""))
    p = p.withColumn("form_key", F.sha2(F.col("form"), 256)).drop("form")
    groups = p.groupBy("form_key").agg(F.min("project_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.filter(F.col("group_size") > 1)
    return p.join(groups, "form_key").select("project_id", "group_id", "group_size")


def record_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per project: versions across crawl runs, changes between consecutive versions, late rows."""
    rec = read_table(spark, base_dir, "project_records")
    versions = rec.groupBy("id", "run_id", "page", "pos").agg(
        F.first("title").alias("title"), F.first("abstractText").alias("abstract"),
        F.first("status").alias("status"), F.min("fetched_at").alias("fetched_at"))
    later_runs = rec.groupBy("run_id").agg(F.min("fetched_at").alias("first_at"))
    w_runs = Window.orderBy(F.col("run_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = later_runs.select("run_id", F.min("first_at").over(w_runs).alias("later_min"))
    versions = versions.join(F.broadcast(later), "run_id", "left")
    w = Window.partitionBy("id").orderBy("run_id", "page", "pos")

    def changed(c: str) -> Column:
        prev = F.lag(c).over(w)
        return F.when(F.lag("run_id").over(w).isNotNull() & ~prev.eqNullSafe(F.col(c)), 1).otherwise(0)

    v = versions.select("id", "run_id", changed("title").alias("ct"), changed("abstract").alias("ca"),
                        changed("status").alias("cs"),
                        (F.col("fetched_at") > F.col("later_min")).alias("late"))
    return v.groupBy(F.col("id").alias("project_id")).agg(
        F.count(F.lit(1)).alias("n_versions"), F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"),
        F.sum("ct").cast("bigint").alias("n_title_changes"), F.sum("ca").cast("bigint").alias("n_abstract_changes"),
        F.sum("cs").cast("bigint").alias("n_status_changes"),
        F.count_if(F.coalesce(F.col("late"), F.lit(False))).alias("late_rows"))


# --- further reports --------------------------------------------------------------


def organisation_partner_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per organisation taking part in current projects: distinct partner organisations and projects.

    Partners are the other lead or participant organisations of the same
    projects; pairs come from each project's own organisation list, and each
    pair is counted from both ends.
    """
    projects = inputs.latest_records(spark, base_dir, "project_records", ["links"])
    orgs = F.array_sort(F.array_distinct(F.concat(
        F.coalesce(link_targets(F.col("links"), "LEAD_ORG"), F.array().cast("array<string>")),
        F.coalesce(link_targets(F.col("links"), "PARTICIPANT_ORG"), F.array().cast("array<string>")))))
    p = projects.select(F.col("id").alias("project_id"), orgs.alias("orgs"))
    per_org = p.select(F.explode("orgs").alias("org_id")).groupBy("org_id").agg(
        F.count(F.lit(1)).alias("n_projects"))
    pairs = _pairs(p, "orgs").distinct()
    ends = pairs.select(F.col("a").alias("org_id")).unionAll(pairs.select(F.col("b").alias("org_id")))
    partners = ends.groupBy("org_id").agg(F.count(F.lit(1)).alias("n_partners"))
    dim = _org_dim(spark, base_dir)
    out = per_org.join(partners, "org_id", "left").join(dim, "org_id", "left")
    return out.select("org_id", "name", "region", "n_projects",
                      F.coalesce("n_partners", F.lit(0)).cast("bigint").alias("n_partners"))


def publication_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead funder: days from a project's earliest fund start to its first publication.

    Projects need both a current fund (linked by its first PROJECT link) with a
    start and a current publication with a non-negative date.  Reports the
    number of such projects, the mean lag and the exact lower-median lag.
    """
    funds = inputs.latest_records(spark, base_dir, "fund_records", ["links", "start"])
    start = funds.groupBy(link_target(F.col("links"), "PROJECT").alias("project_id")).agg(
        F.min("start").alias("start")).filter(F.col("start").isNotNull())
    pubs = inputs.publication_projects(spark, base_dir, ["datePublished"]).filter(
        F.col("project_id").isNotNull() & (F.col("datePublished") >= 0))
    first_pub = pubs.groupBy("project_id").agg(F.min("datePublished").alias("first_pub"))
    projects = inputs.latest_records(spark, base_dir, "project_records", ["leadFunder"]).select(
        F.col("id").alias("project_id"), F.col("leadFunder").alias("lead_funder"))
    lag = projects.join(start, "project_id").join(first_pub, "project_id").select(
        "lead_funder", F.floor((F.col("first_pub") - F.col("start")) / 86400000).cast("bigint").alias("lag_days"))
    lag = storage.checkpointed(lag)
    stats = lag.groupBy("lead_funder").agg(F.count(F.lit(1)).alias("n_projects"),
                                           F.avg("lag_days").alias("mean_lag_days"))
    med = lower_median(lag, ["lead_funder"], "lag_days").select("lead_funder", F.col("median").alias("median_lag_days"))
    return null_safe_join(stats, med, ["lead_funder"], "left")


def fund_link_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current funds whose links cannot be followed: no project link, an unknown project or organisation.

    One row per (fund, issue): ``no_project`` (no PROJECT link), ``unknown_project``
    (its first PROJECT link targets no landed project), ``unknown_funded_org`` (its
    first FUNDED link targets no landed organisation).
    """
    funds = inputs.latest_records(spark, base_dir, "fund_records", ["links"])
    f = funds.select("id", link_target(F.col("links"), "PROJECT").alias("project_id"),
                     link_target(F.col("links"), "FUNDED").alias("org_id"))
    projects = read_table(spark, base_dir, "project_records").select(F.col("id").alias("project_id")).distinct()
    orgs = read_table(spark, base_dir, "organisation_records").select(F.col("id").alias("org_id")).distinct()
    f = f.join(projects.withColumn("_p", F.lit(True)), "project_id", "left").join(
        orgs.withColumn("_o", F.lit(True)), "org_id", "left")
    issues = F.filter(F.array(
        F.when(F.col("project_id").isNull(), F.lit("no_project")),
        F.when(F.col("project_id").isNotNull() & F.col("_p").isNull(), F.lit("unknown_project")),
        F.when(F.col("org_id").isNotNull() & F.col("_o").isNull(), F.lit("unknown_funded_org")),
    ), lambda x: x.isNotNull())
    return f.select(F.col("id").alias("fund_id"), "project_id", "org_id", F.explode(issues).alias("issue"))
