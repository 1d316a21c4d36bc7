"""Rapid automatic keyword extraction (Rose et al., 2010) as a relational job.

Phrases are maximal runs of tokens inside one sentence that contain no stop
word and no one-character punctuation token (longer punctuation tokens, such
as ``),``, count as words).  A punctuation token holding ``.``, ``!`` or ``?``
ends its sentence.  Within a document, ``freq(w)`` counts a word's occurrences
in phrases and ``deg(w)`` sums the lengths of the phrases at those occurrences;
a phrase scores the sum of ``deg(w) / freq(w)`` over its words.

Everything is windows and aggregates partitioned by document id, so the token
table's partitioning is reused and no further shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscape.operators.tokens import flag_stop_words


def rake_phrases(tokens: DataFrame, stops: DataFrame) -> DataFrame:
    """Every phrase occurrence: ``(id, phrase_no, phrase, score)``."""
    t = flag_stop_words(tokens.select("id", "pos", "lower", "is_word"), stops)
    brk = F.col("is_stop") | (~F.col("is_word") & (F.length("lower") == 1))
    ender = ~F.col("is_word") & F.col("lower").rlike(r"[.!?]")
    w = Window.partitionBy("id").orderBy("pos")
    t = t.select("id", "pos", "lower", brk.alias("brk"), ender.alias("ender"))
    prev_brk = F.lag("brk").over(w)
    prev_end = F.lag("ender").over(w)
    start = ~F.col("brk") & (prev_brk.isNull() | prev_brk | prev_end)
    t = t.withColumn("start", start.cast("int"))
    t = t.withColumn("phrase_no", F.sum("start").over(w)).filter(~F.col("brk"))
    plen = F.count(F.lit(1)).over(Window.partitionBy("id", "phrase_no"))
    t = t.withColumn("plen", plen)
    by_word = Window.partitionBy("id", "lower")
    t = t.withColumn("ws", F.sum("plen").over(by_word) / F.count(F.lit(1)).over(by_word))
    phrases = t.groupBy("id", "phrase_no").agg(
        F.array_sort(F.collect_list(F.struct("pos", "lower", "ws"))).alias("items")
    )
    return phrases.select(
        "id", "phrase_no",
        F.array_join(F.col("items.lower"), " ").alias("phrase"),
        F.aggregate(F.col("items.ws"), F.lit(0.0).cast("double"), lambda acc, x: acc + x).alias("score"),
    )


def rake_ranked(phrases: DataFrame) -> DataFrame:
    """Per document, ``ranked``: array of ``(score, phrase)`` by score then phrase, both descending."""
    return phrases.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("score", "phrase")), asc=False).alias("ranked")
    )


def rake_keywords(tokens: DataFrame, stops: DataFrame) -> DataFrame:
    """``(id, rake_keywords)``: every phrase, repeats kept, best first."""
    return rake_ranked(rake_phrases(tokens, stops)).select("id", F.col("ranked.phrase").alias("rake_keywords"))


def rake_top(tokens: DataFrame, stops: DataFrame, k: int = 5) -> DataFrame:
    """``(id, rank, keyword, score)`` for the ``k`` best phrases of each document."""
    ranked = rake_ranked(rake_phrases(tokens, stops))
    top = ranked.select("id", F.posexplode(F.slice("ranked", 1, k)).alias("i", "p"))
    return top.select("id", (F.col("i") + 1).cast("int").alias("rank"),
                      F.col("p.phrase").alias("keyword"), F.col("p.score").alias("score"))
