"""Pooled term vectors and embedding keyphrases (KeyBERT-style, Grootendorst 2020).

A text's vector is the element-wise sum of the vectors of its kept tokens
(lower-cased word tokens of two or more characters that are not stop words);
terms missing from the vector table add nothing.  The term-vector table is a
fixed dictionary, joined by broadcast after a size check.

Sums are written as one aggregate expression per dimension, so they run in
generated code with map-side partial aggregation; repeated tokens of a
document are counted first so each distinct (document, term) is multiplied once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscape import storage
from grantscape.operators.tokens import flag_stop_words

DIM = 64


def vector_size(vectors: DataFrame, column: str = "vector") -> int:
    """How many values the vectors of a table have; all must have the same number."""
    least, most = vectors.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if least != most:
        raise ValueError(f"vectors have between {least} and {most} values")
    return most if most is not None else DIM


def kept_terms(tokens: DataFrame, stops: DataFrame, dealt: bool = False) -> DataFrame:
    """Tokens a vector is built from: words of 2+ characters that are not stop words.

    All that follows is by document, so they are dealt out by document unless ``tokens`` are ``dealt`` so.
    """
    words = tokens.filter(F.col("is_word") & (F.length("lower") >= 2)).select("id", "pos", "lower")
    kept = flag_stop_words(words, stops).filter(~F.col("is_stop")).drop("is_stop")
    return kept if dealt else kept.repartition(storage.shuffle_partitions(tokens.sparkSession), "id")


def _vec(col: str, i: int) -> Column:
    return F.coalesce(F.col(col)[i].cast("double"), F.lit(0.0))


def pooled_vectors(terms: DataFrame, vectors: DataFrame, id_col: str = "id", dim: int = DIM) -> DataFrame:
    """``(id, n_tokens, n_known, vector)`` from ``(id, lower)`` token rows and ``(term, vector)``."""
    counted = terms.groupBy(id_col, "lower").agg(F.count(F.lit(1)).alias("n"))
    v = vectors.select(F.col("term").alias("lower"), F.col("vector").alias("v"))
    j = counted.join(v, "lower", "left")
    known = F.col("v").isNotNull()
    sums = [F.sum(F.col("n") * _vec("v", i)).alias(f"d{i}") for i in range(dim)]
    agg = j.groupBy(id_col).agg(
        F.sum("n").alias("n_tokens"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("n_known"),
        *sums,
    )
    return agg.select(id_col, F.col("n_tokens").cast("bigint"), F.col("n_known").cast("bigint"),
                      F.array(*[F.coalesce(F.col(f"d{i}"), F.lit(0.0)) for i in range(dim)]).alias("vector"))


def zero_vector(dim: int = DIM) -> Column:
    return F.array(*[F.lit(0.0) for _ in range(dim)])


def dot(a: str, b: str) -> Column:
    """Dot product of two array columns, added up from the first value; a missing value or vector counts as zeros.

    Its code is as long for any number of values. Written out per value, a few dot products in
    one step make a method that the JVM never compiles.
    """
    zero = F.lit(0.0)
    products = F.zip_with(F.col(a).cast("array<double>"), F.col(b).cast("array<double>"),
                          lambda x, y: F.coalesce(x, zero) * F.coalesce(y, zero))
    return F.coalesce(F.aggregate(products, zero, lambda total, x: total + x), zero)


def _dot_of_first(a: str, b: str, dim: int) -> Column:
    """Dot product of the first ``dim`` values, which both arrays must have, written out per value."""
    return sum((_vec(a, i) * _vec(b, i) for i in range(1, dim)), _vec(a, 0) * _vec(b, 0))


def cosine(a: str, b: str, dim: int = DIM) -> Column:
    """Cosine of the first ``dim`` values of two vectors; 0 when either is all zeros."""
    na = F.sqrt(_dot_of_first(a, a, dim))
    nb = F.sqrt(_dot_of_first(b, b, dim))
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(_dot_of_first(a, b, dim) / (na * nb))


def vector_keyphrases(terms: DataFrame, vectors: DataFrame, doc_vectors: DataFrame, k: int = 5,
                      max_len: int = 3, dim: int = DIM) -> DataFrame:
    """``(id, keybert_keywords)``: the ``k`` distinct 1..``max_len``-grams closest to the document vector.

    N-grams run over consecutive kept terms (stop words are removed first) and
    rank by cosine descending, then phrase ascending.  A candidate's vector is
    the sum of its terms' vectors, so its cosine follows from plain numbers: each
    term's dot product with the document vector, its squared norm, and the dot
    products of neighbouring terms.  The first two are computed once per distinct
    document and term.  Only numbers stay in the rows, which keep their partitioning
    by document throughout.  ``dim`` has no effect; it stays for callers that pass it.
    """
    if max_len not in (1, 2, 3):
        raise ValueError("max_len must be 1, 2 or 3")
    v = vectors.select(F.col("term").alias("lower"), F.col("vector").alias("v"))
    dv = doc_vectors.select("id", F.col("vector").alias("dv"), F.sqrt(dot("vector", "vector")).alias("dnorm"))
    w = Window.partitionBy("id").orderBy("pos")
    # Terms meet their document first, as that join sorts them: their vectors would be sorted with them.
    per_term = terms.groupBy("id", "lower").agg(F.collect_list("pos").alias("places")).join(dv, "id").join(v, "lower", "left")
    t = per_term.select("id", "lower", "places", "dnorm", dot("v", "dv").alias("p"), dot("v", "v").alias("q"))
    t = t.select("id", "lower", "dnorm", "p", "q", F.explode("places").alias("pos"))
    t = t.select("*", *(F.lead(c, j).over(w).alias(f"{a}{j}") for j in range(1, max_len) for a, c in (("l", "lower"), ("p", "p"), ("q", "q"))))
    if max_len > 1:
        t = t.join(v, "lower", "left")
        for j in range(1, max_len):
            t = t.join(v.select(F.col("lower").alias(f"l{j}"), F.col("v").alias("nv")), f"l{j}", "left").withColumn(f"r{j}", dot("v", "nv")).drop("nv")
        t = t.drop("v").withColumn("r1n", F.coalesce(F.lead("r1").over(w), F.lit(0.0)))
    grams = [F.struct(F.col("lower").alias("phrase"), F.col("p").alias("dp"), F.col("q").alias("nn"))]
    if max_len >= 2:
        grams.append(F.when(F.col("l1").isNotNull(), F.struct(
            F.concat_ws(" ", "lower", "l1").alias("phrase"), (F.col("p") + F.col("p1")).alias("dp"),
            (F.col("q") + F.col("q1") + 2 * F.col("r1")).alias("nn"))))
    if max_len == 3:
        grams.append(F.when(F.col("l2").isNotNull(), F.struct(
            F.concat_ws(" ", "lower", "l1", "l2").alias("phrase"), (F.col("p") + F.col("p1") + F.col("p2")).alias("dp"),
            (F.col("q") + F.col("q1") + F.col("q2") + 2 * (F.col("r1") + F.col("r1n") + F.col("r2"))).alias("nn"))))
    c = t.select("id", "dnorm", F.explode(F.array(*grams)).alias("g")).filter(F.col("g").isNotNull())
    c = c.select("id", "g.phrase", "dnorm", "g.dp", F.sqrt(F.greatest(F.col("g.nn"), F.lit(0.0))).alias("cnorm"))
    score = F.when((F.col("cnorm") == 0) | (F.col("dnorm") == 0), F.lit(0.0)).otherwise(
        F.col("dp") / (F.col("cnorm") * F.col("dnorm")))
    c = c.select("id", "phrase", score.alias("score")).dropDuplicates(["id", "phrase"])
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("phrase")))
    top = c.select("id", "phrase", "score", rank.alias("rank")).filter(F.col("rank") <= k)
    return top.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "phrase"))).alias("r")).select(
        "id", F.col("r.phrase").alias("keybert_keywords"))
