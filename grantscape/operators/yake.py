"""Statistical single-document keyphrases (YAKE, Campos et al., 2020) as a relational job.

All statistics are per document and lower scores are better.  A term is a
lower-cased word minus a final ``s`` when longer than three characters; terms
under three characters and stop words are stop terms.  Each term is scored from
its casing, the sentences it occurs in, its frequency, and how varied its
adjacent neighbours are:

    case   = max(tf as acronym, tf capitalised mid-sentence) / (1 + ln tf)
    pos    = ln(ln(3 + median of the distinct sentence numbers it occurs in))
    freq   = tf / (mean + population stddev of tf over non-stop terms)
    rel    = 1 + (DL + DR) * tf / max tf        (DL, DR: distinct / all neighbours)
    spread = sentences containing it / all sentences
    S(t)   = rel * pos / (case + freq / rel + spread / rel)

Candidates are 1 to 3 adjacent words (no punctuation between) holding no
number, that neither start nor end with a stop term.  A candidate scores
``prod(S) / (tf(phrase) * (1 + sum(S)))`` over its non-stop terms, where an
inner stop term ``s`` between ``a`` and ``b`` multiplies the product by
``2 - p`` and takes ``1 - p`` off the sum, ``p`` being the chance of the
bigrams ``a s`` and ``s b``.  Walking candidates from best to worst, one whose
similarity (``1 - levenshtein / longer length``) to a phrase already kept
exceeds 0.9 is skipped; the walk stops at ``top`` phrases.  The casing of a
phrase's first occurrence is returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscape.operators.tokens import flag_stop_words


def _term(lower: Column) -> Column:
    return F.when((F.length(lower) > 3) & lower.endswith("s"), F.expr("substring(lower, 1, length(lower) - 1)")
                  ).otherwise(lower)


def yake_keywords(tokens: DataFrame, stops: DataFrame, top: int = 20, max_len: int = 3,
                  dedup_threshold: float = 0.9) -> DataFrame:
    """``(id, yake_keywords)``: up to ``top`` phrases of 1..``max_len`` words, best first.

    Windows and aggregates by document, or finer, all reuse the token table's partitioning.
    What a term's statistics say returns to its words along with them, as a join on document
    and term would shuffle both sides.
    """
    doc, by_pos = Window.partitionBy("id"), Window.partitionBy("id").orderBy("pos")
    ender = (~F.col("is_word") & F.col("token").rlike(r"[.!?]")).cast("int")
    t = tokens.select("id", "pos", "token", "lower", "is_word",
                      F.coalesce(F.sum(ender).over(by_pos.rowsBetween(Window.unboundedPreceding, -1)),
                                 F.lit(0)).alias("sent"))
    words = t.withColumn("n_sentences", F.max("sent").over(doc) + 1).filter("is_word")
    words = flag_stop_words(words, stops)
    words = words.withColumn("term", _term(F.col("lower")))
    words = words.select("id", "pos", "token", "term", "sent", "n_sentences", (F.col("is_stop") | (F.length("term") < 3)).alias("stop"))
    prev_sent = F.lag("sent").over(by_pos)
    sent_start = prev_sent.isNull() | (prev_sent != F.col("sent"))
    # neighbours: adjacent words with no punctuation token between them
    words = words.select(
        "*", (F.col("token").rlike(r"^\p{Lu}") & ~sent_start).alias("capital"),
        F.when(F.lag("pos").over(by_pos) == F.col("pos") - 1, F.lag("term").over(by_pos)).alias("left"),
        F.when(F.lead("pos").over(by_pos) == F.col("pos") + 1, F.lead("term").over(by_pos)).alias("right"))
    words = words.withColumn("bg", F.count("right").over(Window.partitionBy("id", "term", "right")))

    # term statistics; lists are bounded by one document
    terms = words.groupBy("id", "term").agg(
        F.count(F.lit(1)).alias("tf"), F.count_if(F.col("token").rlike(r"^\p{Lu}{2,}$")).alias("tf_a"), F.count_if("capital").alias("tf_u"),
        F.sort_array(F.collect_set("sent")).alias("sents"), F.max("stop").alias("any_stop"), F.max("n_sentences").alias("n_sentences"),
        F.count("left").alias("nl"), F.size(F.collect_set("left")).alias("dl"),
        F.count("right").alias("nr"), F.size(F.collect_set("right")).alias("dr"),
        F.collect_list(F.struct("pos", "token", "stop", "bg")).alias("places"))
    counted = F.when(~F.col("any_stop"), F.col("tf"))
    terms = terms.select("*", F.size("sents").alias("n_sent"), F.avg(counted).over(doc).alias("mean_tf"),
                         F.stddev_pop(counted).over(doc).alias("std_tf"), F.max(counted).over(doc).alias("max_tf"))
    middle = lambda up: F.col("sents")[F.floor((F.col("n_sent") - 1 + up) / 2).cast("int")]
    case = F.greatest("tf_a", "tf_u") / (1 + F.log("tf"))
    pos = F.log(F.log(3 + (middle(0) + middle(1)) / 2))
    freq = F.col("tf") / F.greatest(F.coalesce(F.col("mean_tf") + F.col("std_tf"), F.lit(1.0)), F.lit(1e-12))
    dl = F.when(F.col("nl") > 0, F.col("dl") / F.col("nl")).otherwise(0.0)
    dr = F.when(F.col("nr") > 0, F.col("dr") / F.col("nr")).otherwise(0.0)
    rel = 1 + (dl + dr) * F.col("tf") / F.coalesce(F.col("max_tf"), F.col("tf"))
    spread = F.col("n_sent") / F.col("n_sentences")
    score = rel * pos / (case + freq / rel + spread / rel)
    words = terms.select("id", "tf", F.when(score > 0, score).otherwise(F.lit(1e-12)).alias("s"), F.inline("places"))

    # candidates
    words = words.withColumn("number", F.col("token").rlike(r"\p{N}"))
    words = words.select("*", *(F.lead(c, k).over(by_pos).alias(f"{c}{k}") for k in range(1, max_len) for c in ("pos", "token", "stop", "number", "s", "tf", "bg")))
    grams = []
    for n in range(1, max_len + 1):
        idx = [""] + [str(k) for k in range(1, n)]
        ok = ~F.col("stop") & ~F.col(f"stop{idx[-1]}") & ~F.col("number")
        for k in range(1, n):
            ok = ok & (F.col(f"pos{k}") == F.col("pos") + k) & ~F.col(f"number{k}")
        s = [F.col(f"s{i}") for i in idx]
        prod, total = s[0], s[0]
        for x in s[1:]:
            prod, total = prod * x, total + x
        if n == 3:
            p = (F.col("bg") / F.col("tf")) * (F.col("bg1") / F.col("tf2"))
            prod = F.when(F.col("stop1"), s[0] * s[2] * (2 - p)).otherwise(prod)
            total = F.when(F.col("stop1"), s[0] + s[2] - (1 - p)).otherwise(total)
        grams.append(F.when(ok, F.struct(
            F.concat_ws(" ", *[F.lower(F.col(f"token{i}")) for i in idx]).alias("key"),
            F.concat_ws(" ", *[F.col(f"token{i}") for i in idx]).alias("surface"),
            prod.alias("prod"), total.alias("total"))))
    cands = words.select("id", "pos", F.explode(F.array(*grams)).alias("g")).filter(F.col("g").isNotNull())
    cands = cands.groupBy("id", F.col("g.key").alias("key")).agg(
        F.count(F.lit(1)).alias("tf_p"), F.min("pos").alias("first"), F.min_by("g", "pos").alias("c"))
    cand_score = F.col("c.prod") / (F.col("tf_p") * (1 + F.col("c.total")))
    scored = cands.select("id", "key", "first", "c.surface", cand_score.alias("score"))
    ranked = scored.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("score", "first", "key", "surface"))).alias("r"))

    empty = F.array().cast("array<struct<key:string,surface:string>>")

    def step(acc: Column, c: Column) -> Column:
        similar = F.exists(acc, lambda k: (1 - F.levenshtein(k["key"], c["key"]) /
                                           F.greatest(F.length(k["key"]), F.length(c["key"]))) > dedup_threshold)
        return F.when((F.size(acc) >= top) | similar, acc).otherwise(
            F.concat(acc, F.array(F.struct(c["key"].alias("key"), c["surface"].alias("surface")))))

    kept = ranked.select("id", F.aggregate("r", empty, step).alias("kept"))
    return kept.select("id", F.col("kept.surface").alias("yake_keywords"))
