"""Content words through a lexicon, and pruning of named places and people.

The lexicon ``(term, lemma, pos_tag, is_stop)`` stands in for a tagger: each
term has one tag and one lemma.  Unknown terms made only of letters are taken
as nouns that are their own lemma; other unknown terms are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTENT_TAGS = ("NOUN", "PROPN", "ADJ")
PLACE_OR_PERSON = ("GPE", "LOC", "PERSON")


def content_lemmas(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(id, pos, lemma)`` for every content word: nouns, proper nouns and adjectives."""
    lex = lexicon.select(F.col("term").alias("lower"), "lemma", "pos_tag", "is_stop")
    words = tokens.filter(F.col("is_word")).select("id", "pos", "lower")
    j = words.join(lex, "lower", "left")
    tag = F.when(F.col("pos_tag").isNotNull(), F.col("pos_tag")).when(F.col("lower").rlike(r"^\p{L}+$"), "NOUN")
    lemma = F.coalesce(F.col("lemma"), F.col("lower"))
    kept = j.filter(~F.coalesce(F.col("is_stop"), F.lit(False)) & tag.isin(list(CONTENT_TAGS)))
    return kept.select("id", "pos", lemma.alias("lemma"))


def join_in_order(lemmas: DataFrame) -> DataFrame:
    """``(id, content)``: lemmas joined by one space in text order."""
    return lemmas.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pos", "lemma"))).alias("l")).select(
        "id", F.array_join(F.col("l.lemma"), " ").alias("content"))


def entity_words(entities: DataFrame, types: tuple[str, ...] = PLACE_OR_PERSON) -> DataFrame:
    """Distinct ``(id, word)``: lower-cased words of each project's entities of ``types``."""
    e = entities.filter(F.col("entity_type").isin(list(types)))
    return e.select(F.col("project_id").alias("id"),
                    F.explode(F.split(F.lower("entity"), " ")).alias("word")).filter(F.col("word") != "").distinct()


def prune_entity_words(lemmas: DataFrame, words: DataFrame) -> DataFrame:
    """Lemmas minus those equal to a word of a place or person of the same document."""
    return lemmas.join(words, (lemmas["id"] == words["id"]) & (lemmas["lemma"] == words["word"]), "left_anti")
