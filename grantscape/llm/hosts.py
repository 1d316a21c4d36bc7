"""Verdicts on urls: by rules, else by what links to their hosts, in Spark SQL functions alone.

A rule names a host with its subdomains and a path, and the longest that fits decides.
For other urls trust and distrust spread over links between hosts: trust starts at hosts
whose pages rules mostly allow and follows links forwards; distrust starts at hosts whose
pages they mostly block and follows links backwards, to those that point at them.  Both
are personalised PageRanks.  A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from grantscape.storage import materialize, new_run_dir

FOLLOW = 0.85
#: Rounds stop once no host's rank moves by more than this share of itself.
SETTLED = 1e-3

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (a host and a path, like ``net/``) that fits, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def host_ranks(edges: DataFrame, seeds: DataFrame, follow: float = FOLLOW) -> DataFrame:
    """PageRank of ``host`` by ``kind``, from ``seeds`` (kind, host, weight) over ``edges`` (kind, a, b).

    A host reached for the first time moves by its whole rank, so links are followed to
    their end, whatever else is in the table.  What moves shrinks by ``follow`` a round, so
    the rounds end.
    """
    spark = edges.sparkSession
    degree = edges.groupBy("kind", "a").agg(F.count("*").alias("degree"))
    steps = materialize(edges.join(degree, ["kind", "a"]).select("kind", "a", "b", (F.lit(follow) / F.col("degree")).alias("share")), new_run_dir(spark, "hosts"))
    ranks = moving = materialize(seeds.select("kind", "host", F.col("weight").alias("rank")), new_run_dir(spark, "hosts"))
    unsettled = not steps.isEmpty()
    while unsettled:
        at = moving.select(F.col("kind").alias("k"), "host", "rank")
        moved = steps.join(at, (F.col("kind") == F.col("k")) & (F.col("a") == F.col("host"))).groupBy("kind", F.col("b").alias("host")).agg(F.sum(F.col("rank") * F.col("share")).alias("rank"))
        moving = materialize(moved, new_run_dir(spark, "hosts"))
        both = ranks.select("kind", "host", "rank", F.lit(0.0).alias("moved")).union(moving.select("kind", "host", "rank", "rank"))
        ranks = materialize(both.groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("moved").alias("moved")), new_run_dir(spark, "hosts"))
        unsettled = not ranks.where(F.col("moved") > SETTLED * F.col("rank")).isEmpty()
    return ranks.select("kind", "host", "rank")


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    Links are absolute ones in the pages' html, each pair of hosts once; a host and the
    domain above it also link to each other where both have pages.  Null urls and urls
    without ``://`` have an empty host and path; hosts that no trust or distrust reaches are allowed.
    """
    spark = pages.sparkSession
    read = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"), F.col(html).alias("html"))
    judged = read.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    judged = judged.withColumn("by_rule", F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow"))

    share = lambda verdict: F.avg((F.coalesce("by_rule", F.lit("")) == verdict).cast("double"))
    hosts = materialize(judged.where("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")), new_run_dir(spark, "hosts"))
    seeds = hosts.where("allowed > 0.5").select(F.lit("trust").alias("kind"), "host", F.lit(1.0).alias("weight")).union(
        hosts.where("blocked > 0.5").select(F.lit("distrust"), "host", F.lit(1.0)))
    links = judged.select(F.col("host").alias("a"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("b"))
    links = links.select("a", F.translate("b", _CAPITALS, _SMALL).alias("b")).where("a != '' and a != b")
    above = hosts.select(F.col("host").alias("a"), F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("b")).join(hosts.select(F.col("host").alias("b")), "b", "left_semi").select("a", "b")
    links = links.union(above).union(above.select("b", "a")).distinct()
    edges = links.select(F.lit("trust").alias("kind"), "a", "b").union(links.select(F.lit("distrust"), "b", "a"))

    ranks = host_ranks(edges, seeds)
    balance = F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(-F.col("rank")))
    bad = materialize(ranks.groupBy("host").agg(balance.alias("distrust")).where("distrust > 0").select(F.col("host").alias("bad")), new_run_dir(spark, "hosts"))
    found = judged.drop("html").join(bad, F.col("host") == F.col("bad"), "left")
    return found.select("page_id", "host", "path", "rule", F.coalesce("by_rule", F.when(F.col("bad").isNotNull(), "block").otherwise("allow")).alias("verdict"))
