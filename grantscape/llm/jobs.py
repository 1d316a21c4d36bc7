"""The text operators applied to landed tables, one function per job.

Each job takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet`` whole and
returns one row per input row unless it says otherwise.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from grantscape.llm import (contamination, context_tree, decision_list, hosts, licences, mixing, periodic_runs, simhash, simplex_clusters, style_tree,
                            token_files, toxicity, warc, word_frequency)
from grantscape.storage import materialize, new_run_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE definition in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = contamination.find_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["n_words"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to seekable files and read back where each one stands."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, base_dir, "documents"), path, default_tokenizer())
    return token_files.token_index(spark, path)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity grade of every document's toxic language, learned from the labels."""
    docs = _table(spark, base_dir, "documents")
    return toxicity.score_severity(docs, toxicity.fit_severity_from_flags(docs, _table(spark, base_dir, "labels"), "toxic"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every use of a document in the mixed training order: its source, epoch, block and place in the block."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "source", mixing.text_tokens().alias("tokens"))
    return mixing.mix(docs, tokens=F.col("tokens")).select("document.*", "epoch", "block", "place")


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log probability by a context tree, and by word frequencies; a seventh of the ids is held out of both."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    docs = _table(spark, base_dir, "documents").select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    scored = word_frequency.score_by_words(context_tree.score_texts(docs))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document's text and whether it is kept: by fixed limits, then by rules learned from the labels."""
    statistics = materialize(decision_list.text_statistics(_table(spark, base_dir, "documents")), new_run_dir(spark, "text_statistics"))
    rules = decision_list.fit_rules(statistics, _table(spark, base_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.select("doc_id", *decision_list.COUNTS, failed.alias("base_failed"), (~failed & decision_list.verdict(rules)).alias("kept"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.find_licences(_table(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's url may be used, by the crawl's rules and the links between hosts."""
    return hosts.judge_urls(_table(spark, base_dir, "pages"), allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"])


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return style_tree.main_text(_table(spark, base_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """How many stretches of every document repeat themselves, the one with the most repeats, and digests of all and of the text without them."""
    found = periodic_runs.collapse_runs(docs)
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    found = found.withColumn("best", F.aggregate("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best)))
    line = lambda run: F.concat_ws(",", *(run[x].cast("string") for x in ("start", "length", "period")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
                        F.sha2("text", 256).alias("collapsed_sha256"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell how each one is kept."""
    path = new_run_dir(spark, "page_archives")
    warc.write_warc(_table(spark, base_dir, "pages"), path)
    records = warc.scan_archives(spark, path, payloads=False).where("problem is null")
    page = lambda name: F.regexp_extract(name, "^urn:page:(.*)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every vector, its squared distance to the centroid, and the sums of these per cluster and over all."""
    first = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found = simplex_clusters.cluster_vectors(_table(spark, base_dir, "embeddings"), k=16, rounds=3, order=first)
    members = materialize(found.members, new_run_dir(spark, "vector_clusters"))
    totals = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # a row per centroid
    digests = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in found.centroids]
    clusters = spark.createDataFrame([(r.cluster, r.cluster_inertia, sum(x.cluster_inertia for x in totals), digests[r.cluster]) for r in totals],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
