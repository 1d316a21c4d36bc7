"""Annotation jobs: keyphrases and entities for every current project.

All extractors read one token table built from the current projects' title
and abstract.  Results are keyed by project id (never by row position), and a
project without text, or without any phrase, gets an empty list.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscape import datasets, storage
from grantscape.functions.text import word_tokens
from grantscape.operators import entities, entity_context, lexicon as lex, model_phrases, rake, vectors, yake
from grantscape.operators.batches import assign_batches, write_batches
from grantscape.operators.tokens import empty_for_missing, project_documents, split_texts, stop_terms, token_rows
from grantscape.plans import inputs
from grantscape.sources.tables import broadcast_if_small, read_table

# Dictionary tables are broadcast only below these row counts.
MAX_BROADCAST_TERMS = 2_000_000
MAX_BROADCAST_VECTORS = 500_000
#: About as many tokens go into one partition; each takes some 150 bytes in a sort.
MAX_TOKENS = 200_000


@dataclass
class TextInputs:
    """Everything the extractors share for one corpus."""

    ids: DataFrame        # (id) of every document, with or without text
    tokens: DataFrame     # shared token table
    base_dir: str
    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def stops(self) -> DataFrame:
        """The stop list ``(term)``, broadcast when small; only read where an extractor needs it."""
        return broadcast_if_small(stop_terms(self.table("lexicon")), MAX_BROADCAST_TERMS)


def text_inputs(spark: SparkSession, base_dir: str, projects: DataFrame | None = None,
                persist_tokens: bool = True) -> TextInputs:
    """Token table for ``projects`` (default: current projects of ``base_dir``).

    The split texts are checkpointed by default: extractors read it from several
    branches, and Spark would otherwise tokenise the text again for each.
    """
    projects = projects if projects is not None else inputs.project_texts(spark, base_dir)
    # Spread documents over the shuffle partitions by id before splitting them:
    # a text table can be small in bytes yet costly in CPU, and the explicit
    # partition count keeps adaptive execution from packing it into one task.
    docs = project_documents(projects).repartition(storage.shuffle_partitions(spark), "id")
    split = split_texts(docs.filter(F.col("text").isNotNull()))
    if persist_tokens:
        split = storage.checkpointed(split)
        # The extractors sort tokens several times, always within documents.  More partitions
        # for more text let every sort fit into memory, and all of them reuse this partitioning.
        split = split.repartition(storage.partitions_for(split, F.size("tokens"), MAX_TOKENS), "id")
    return TextInputs(docs.select("id"), token_rows(split), base_dir, spark)


def _vectors(ti: TextInputs) -> DataFrame:
    return broadcast_if_small(ti.table("term_vectors"), MAX_BROADCAST_VECTORS)


def rake_table(ti: TextInputs) -> DataFrame:
    kw = rake.rake_keywords(ti.tokens, ti.stops)
    return empty_for_missing(ti.ids, kw, "rake_keywords").withColumnRenamed("id", "project_id")


def entity_table(ti: TextInputs, confidence: float = 0.5, min_support: int = 200) -> DataFrame:
    dictionary = broadcast_if_small(
        entities.entity_dictionary(ti.table("entity_aliases"), confidence, min_support), MAX_BROADCAST_TERMS)
    kw = entities.entity_keywords(entities.link_entities(ti.tokens, dictionary))
    return empty_for_missing(ti.ids, kw, "dbp_keywords").withColumnRenamed("id", "project_id")


def yake_table(ti: TextInputs) -> DataFrame:
    kw = yake.yake_keywords(ti.tokens, ti.stops)
    return empty_for_missing(ti.ids, kw, "yake_keywords").withColumnRenamed("id", "project_id")


def embedding_table(ti: TextInputs) -> DataFrame:
    terms = vectors.kept_terms(ti.tokens, ti.stops, dealt=True)
    size = vectors.vector_size(ti.table("term_vectors"))
    pooled = vectors.pooled_vectors(terms, _vectors(ti), dim=size)
    out = ti.ids.join(pooled, "id", "left").select(
        F.col("id").alias("project_id"),
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_known", F.lit(0)).cast("bigint").alias("n_known"),
        F.coalesce("vector", vectors.zero_vector(size)).alias("vector"))
    return out


def vector_keyphrase_table(ti: TextInputs, k: int = 5) -> DataFrame:
    terms = vectors.kept_terms(ti.tokens, ti.stops, dealt=True)
    vt = _vectors(ti)
    size = vectors.vector_size(ti.table("term_vectors"))
    pooled = vectors.pooled_vectors(terms, vt, dim=size)
    kw = vectors.vector_keyphrases(terms, vt, pooled, k)
    return empty_for_missing(ti.ids, kw, "keybert_keywords").withColumnRenamed("id", "project_id")


def content_table(ti: TextInputs) -> DataFrame:
    lemmas = lex.content_lemmas(ti.tokens, broadcast_if_small(ti.table("lexicon"), MAX_BROADCAST_TERMS))
    return _content(ti, lemmas)


def _content(ti: TextInputs, lemmas: DataFrame) -> DataFrame:
    joined = lex.join_in_order(lemmas)
    out = ti.ids.join(joined, "id", "left")
    return out.select(F.col("id").alias("project_id"), F.coalesce("content", F.lit("")).alias("content"))


# --- jobs ---------------------------------------------------------------------


def annotate_rake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ranked RAKE keyphrase of each current project, written as Parquet."""
    path = storage.new_run_dir(spark, "annotate_rake") + "/rake_keywords"
    return storage.materialize(rake_table(text_inputs(spark, base_dir)), path)


def annotate_statistical_keyphrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best 20 statistical (YAKE) keyphrases of up to three words per project, written as Parquet."""
    path = storage.new_run_dir(spark, "annotate_statistical_keyphrases") + "/yake_keywords"
    return storage.materialize(yake_table(text_inputs(spark, base_dir)), path)


def rake_top5(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best RAKE keyphrases of each current project with rank and score."""
    ti = text_inputs(spark, base_dir)
    return rake.rake_top(ti.tokens, ti.stops, 5).withColumnRenamed("id", "project_id")


def annotate_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary entities linked in each current project's text, written as Parquet."""
    path = storage.new_run_dir(spark, "annotate_entities") + "/dbp_keywords"
    return storage.materialize(entity_table(text_inputs(spark, base_dir)), path)


def entity_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted entity labels of each project from its latest stored service reply."""
    replies = entities.latest_replies(read_table(spark, base_dir, "entity_responses"))
    return entities.reply_labels(replies)


def entity_label_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entity label in the latest replies, with project count and mean support."""
    replies = entities.latest_replies(read_table(spark, base_dir, "entity_responses"))
    res = entities.reply_resources(replies).withColumn("label", entities.uri_label(F.col("uri")))
    res = res.filter(F.col("label").isNotNull())
    return res.groupBy("label").agg(
        F.count_distinct("project_id").alias("n_projects"),
        F.avg(F.col("support").try_cast("double")).alias("mean_support"),
    )


def embed_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current project's text as the sum of its tokens' term vectors."""
    return embedding_table(text_inputs(spark, base_dir))


def annotate_vector_keyphrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five phrases closest to each project's vector, saved in batches of 100 by project id."""
    table = vector_keyphrase_table(text_inputs(spark, base_dir))
    path = storage.new_run_dir(spark, "annotate_vector_keyphrases") + "/keybert_keywords"
    # Sorting by id reads its rows twice, so they are worked out before it.
    write_batches(assign_batches(storage.checkpointed(table), "project_id"), path)
    return spark.read.parquet(path).select("project_id", "keybert_keywords")


def phrase_candidates(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(id, text)`` of every current project, and the ``(id, phrase)`` that could describe it."""
    ti = text_inputs(spark, base_dir)
    phrases = storage.checkpointed(model_phrases.candidate_phrases(vectors.kept_terms(ti.tokens, ti.stops, dealt=True)))
    return project_documents(inputs.project_texts(spark, base_dir)), phrases


def annotate_model_keyphrases(spark: SparkSession, base_dir: str, encode: Callable[[DataFrame], DataFrame], store: str | None = None) -> DataFrame:
    """Five phrases per project that an outside model finds closest to its text, stored in batches of 100 by project id.

    ``encode`` takes the table of distinct texts, written as the dataset ``texts_to_encode``,
    and returns a table of ``text`` and ``vector``: it may start the model on that table and
    read back what it wrote.  The result is the dataset ``model_keyphrases``.
    """
    docs, phrases = phrase_candidates(spark, base_dir)
    encoded = encode(datasets.save(model_phrases.texts_to_encode(docs, phrases), "texts_to_encode", store))
    found = empty_for_missing(docs.select("id"), model_phrases.closest_phrases(docs, phrases, encoded), "keybert_keywords")
    batches = assign_batches(found.withColumnRenamed("id", "project_id"), "project_id")
    return datasets.save(batches, "model_keyphrases", store, partition_by=("batch",)).select("project_id", "keybert_keywords")


def link_entities_in_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary entities that each project's names mean, given what else its text mentions."""
    known = storage.checkpointed(entity_context.candidates(read_table(spark, base_dir, "entity_aliases")))
    labels = known.select("uri").distinct()
    terms = read_table(spark, base_dir, "term_vectors")
    size = vectors.vector_size(terms)
    words = labels.select("uri", F.explode(word_tokens(entities.uri_label(F.col("uri")))).alias("lower"))
    pooled = vectors.pooled_vectors(words, terms, id_col="uri", dim=size).select("uri", "vector")
    encoded = labels.join(pooled, "uri", "left").select("uri", F.coalesce("vector", vectors.zero_vector(size)).alias("vector"))
    found = entity_context.link_in_context(text_inputs(spark, base_dir).tokens, known, encoded)
    return found.withColumnRenamed("id", "project_id")


def content_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lemmas of each project's nouns, proper nouns and adjectives, in text order."""
    return content_table(text_inputs(spark, base_dir))


def prune_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Content words minus words naming a place or person found in the same project."""
    ti = text_inputs(spark, base_dir)
    lemmas = lex.content_lemmas(ti.tokens, broadcast_if_small(ti.table("lexicon"), MAX_BROADCAST_TERMS))
    words = lex.entity_words(ti.table("doc_entities"))
    return _content(ti, lex.prune_entity_words(lemmas, words))


def export_batches(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Current projects cut into batches of 100 in project id order, one Parquet partition each.

    They replace the dataset ``project_batches`` under ``store`` (by default the shared one)
    whole, so no batch of an earlier, longer export is left in it.
    """
    projects = assign_batches(inputs.projects(spark, base_dir), "project_id")
    return datasets.save(projects, "project_batches", store, partition_by=("batch",)).select("project_id", "batch")


def annotate_all(ti: TextInputs, out_dir: str) -> DataFrame:
    """Run the four extractors over one token table and write four annotation tables.

    Entity, RAKE and statistical keyphrases are written as Parquet; vector
    keyphrases in batches of 100 projects by id.  Returns the four lists side by
    side, one row per project, read back from what was written.
    """
    spark = ti.spark
    entity_table(ti).write.parquet(f"{out_dir}/entity_keywords")
    rake_table(ti).write.parquet(f"{out_dir}/rake_keywords")
    yake_table(ti).write.parquet(f"{out_dir}/statistical_keywords")
    write_batches(assign_batches(vector_keyphrase_table(ti), "project_id"), f"{out_dir}/vector_keywords")
    d = spark.read.parquet(f"{out_dir}/entity_keywords")
    r = spark.read.parquet(f"{out_dir}/rake_keywords")
    y = spark.read.parquet(f"{out_dir}/statistical_keywords")
    v = spark.read.parquet(f"{out_dir}/vector_keywords").select("project_id", "keybert_keywords")
    return d.join(r, "project_id").join(y, "project_id").join(v, "project_id").select(
        "project_id", "dbp_keywords", "rake_keywords", "yake_keywords", "keybert_keywords")


def annotate_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four extractors over the current projects, tokenising each text once."""
    ti = text_inputs(spark, base_dir, persist_tokens=True)
    return annotate_all(ti, storage.new_run_dir(spark, "annotate_corpus"))


def collect_and_annotate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collect the projects endpoint from raw pages, then annotate the collected projects."""
    from grantscape.plans.collect import collect_endpoint

    out = storage.new_run_dir(spark, "collect_and_annotate")
    projects, _ = collect_endpoint(read_table(spark, base_dir, "api_pages"), "projects", f"{out}/collected")
    ti = text_inputs(spark, base_dir, projects, persist_tokens=True)
    return annotate_all(ti, f"{out}/annotations")
