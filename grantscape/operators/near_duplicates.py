"""Near-duplicate texts by MinHash locality-sensitive hashing (Broder, 1997).

A text's shingles are its distinct runs of ``n`` consecutive word tokens.
Signatures are minima of ``bands * rows`` seeded hashes over the shingles,
computed as one partially aggregated ``groupBy`` (one column per hash, in
generated code).  Texts sharing any band of their signature become candidate
pairs through an equi-join on ``(band, band hash)``; each candidate's Jaccard
similarity is then computed exactly from the shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscape import storage
from grantscape.functions.text import word_tokens


def shingles(docs: DataFrame, n: int = 3) -> DataFrame:
    """``(id, shingles)``: distinct ``n``-token shingles; texts with fewer than ``n`` tokens are dropped."""
    toks = docs.select("id", word_tokens(F.col("text")).alias("t")).filter(F.size("t") >= n)
    # Starts run from 1 to size - n + 1; the guard keeps the sequence ascending
    # even if the expression is evaluated for a short row.
    starts = F.sequence(F.lit(1), F.greatest(F.size("t") - n + 1, F.lit(1)))
    sh = F.transform(starts, lambda i: F.array_join(F.slice(F.col("t"), i, n), " "))
    return toks.select("id", F.array_distinct(sh).alias("shingles"))


def signatures(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(id, band, key)``: one hashed band of the MinHash signature per row."""
    exploded = sets.select("id", F.explode("shingles").alias("s"))
    mins = exploded.groupBy("id").agg(*[F.min(F.xxhash64(F.col("s"), F.lit(i))).alias(f"h{i}")
                                       for i in range(bands * rows)])
    band_keys: list[Column] = [
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("key"))
        for b in range(bands)]
    return mins.select("id", F.explode(F.array(*band_keys)).alias("bk")).select("id", "bk.band", "bk.key")


def near_duplicate_pairs(docs: DataFrame, n: int = 3, bands: int = 20, rows: int = 5,
                         min_similarity: float = 0.5) -> DataFrame:
    """``(id_a, id_b, similarity)``, ``id_a < id_b``, for candidate pairs with exact Jaccard >= ``min_similarity``.

    Texts with equal shingles are searched once, so copies meet only in the result.
    """
    members = storage.checkpointed(shingles(docs, n).withColumn("same", F.sha2(F.array_join(F.array_sort("shingles"), "\n"), 256)))
    sets = storage.checkpointed(members.groupBy("same").agg(F.first("shingles").alias("shingles")).withColumnRenamed("same", "id"))
    sig = storage.checkpointed(signatures(sets, bands, rows))
    a, b = sig.alias("a"), sig.alias("b")
    cand = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                  & (F.col("a.id") < F.col("b.id"))).select(F.col("a.id").alias("same_a"),
                                                            F.col("b.id").alias("same_b")).distinct()
    sa = sets.select(F.col("id").alias("same_a"), F.col("shingles").alias("sa"))
    sb = sets.select(F.col("id").alias("same_b"), F.col("shingles").alias("sb"))
    sim = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    near = cand.join(sa, "same_a").join(sb, "same_b").select("same_a", "same_b", sim.alias("similarity")).filter(
        F.col("similarity") >= min_similarity)
    equal = members.groupBy("same").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(
        F.col("same").alias("same_a"), F.col("same").alias("same_b"), F.lit(1.0).alias("similarity"))
    ma = members.select(F.col("same").alias("same_a"), F.col("id").alias("one"))
    mb = members.select(F.col("same").alias("same_b"), F.col("id").alias("other"))
    pairs = near.union(equal).join(ma, "same_a").join(mb, "same_b").filter((F.col("same_a") != F.col("same_b")) | (F.col("one") < F.col("other")))
    return pairs.select(F.least("one", "other").alias("id_a"), F.greatest("one", "other").alias("id_b"), "similarity")
