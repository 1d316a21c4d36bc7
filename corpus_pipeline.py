"""Prepares a training corpus from landed documents, stage by stage.

Every stage takes ``(spark, docs, base_dir)`` and returns what the next one works on; all
but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from grantscape.llm import contamination, jobs, mixing, simhash, token_files, toxicity
from grantscape.storage import materialize, new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language is more likely toxic than not go."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_severity_from_flags(docs, labels, "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.keep_one_per_group(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Benchmark passages are cut out of the texts."""
    return contamination.remove_passages(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in training order, those of small sources up to twice."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids in seekable files, in the order of the mix; returns where each document stands in them.

    ``docs`` is a table read from Parquet: its order is that of its files and their rows.
    """
    path = new_run_dir(spark, "corpus_tokens")
    file = F.col("_metadata.file_name")
    order = [F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("long"), file, F.col("_metadata.row_index")]
    token_files.write_token_files(docs, path, jobs.default_tokenizer(), order=order)
    return token_files.token_index(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmarks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written before the next begins."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), new_run_dir(spark, f"corpus_{name}"))
    return docs
