"""The shared token table that every text extractor reads.

A document is ``(id, text)``.  Tokenising it once gives one row per token:
``(id, pos, token, lower, is_word)`` where ``pos`` is the place among all
tokens and ``is_word`` marks runs of letters, digits or underscore (the rest
are runs of punctuation).

The text column is dropped before exploding, so a 100 kB abstract is never
copied onto its tokens.  Rows stay partitioned by ``id``, so the per-document
windows and aggregates of the extractors run without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscape.functions.text import WORD_OR_PUNCT, input_text


def project_documents(projects: DataFrame) -> DataFrame:
    """``(id, text)`` of current projects: title, one space, abstract (null if either is null)."""
    return projects.select(F.col("project_id").alias("id"),
                           input_text(F.col("title"), F.col("abstract_text")).alias("text"))


def split_texts(docs: DataFrame) -> DataFrame:
    """``(id, tokens)``: every document's tokens in text order, a fifth of the size of a row for each."""
    return docs.select("id", F.regexp_extract_all(F.col("text"), F.lit(WORD_OR_PUNCT), 0).alias("tokens"))


def token_rows(split: DataFrame) -> DataFrame:
    """One row per token of ``(id, tokens)``."""
    raw = split.select("id", F.posexplode("tokens").alias("pos", "token"))
    is_word = F.col("token").rlike(r"^[\p{L}\p{N}_]")
    return raw.select("id", "pos", "token", F.lower("token").alias("lower"), is_word.alias("is_word"))


def tokenize(docs: DataFrame) -> DataFrame:
    """One row per token of every document, in text order."""
    return token_rows(split_texts(docs))


def stop_terms(lexicon: DataFrame) -> DataFrame:
    """The stop list ``(term)`` taken from the lexicon's ``is_stop`` flag."""
    return lexicon.filter(F.col("is_stop")).select("term").distinct()


def flag_stop_words(tokens: DataFrame, stops: DataFrame) -> DataFrame:
    """Add ``is_stop`` by a left join on the lower-cased token.

    ``stops`` should come from :func:`grantscape.sources.tables.broadcast_if_small`
    so the token side is not shuffled.
    """
    s = stops.select(F.col("term").alias("_stop"))
    return (tokens.join(s, tokens["lower"] == s["_stop"], "left")
            .withColumn("is_stop", F.col("_stop").isNotNull()).drop("_stop"))


def empty_for_missing(ids: DataFrame, per_doc: DataFrame, col: str, id_col: str = "id") -> DataFrame:
    """Left-join per-document results back to every id, giving ``[]`` where none."""
    joined = ids.join(per_doc, id_col, "left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.array().cast(per_doc.schema[col].dataType)))
