"""Connected groups and standing in networks given as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscape.storage import checkpointed, materialize, new_run_dir


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it can reach) for every node of the links ``a`` - ``b``.

    Large-star and small-star steps in turn: each node's neighbours are linked to the
    least of them until every link points at its group's root.
    """
    spark = edges.sparkSession
    both = lambda e: e.select(F.col("a").alias("u"), F.col("b").alias("v")).union(e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"))
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        for large in (True, False):
            pairs = both(edges) if large else edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
            least = materialize(pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), new_run_dir(spark, "components"))
            linked = pairs.where("v > u") if large else pairs
            moved = linked.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
            if not large:
                moved = moved.union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
            edges = checkpointed(moved.where("a != b").distinct())
        if edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, settled: float = 1e-7, steps: int = 5) -> DataFrame:
    """``node``, ``n_partners`` and ``rank`` in the undirected network of distinct links ``a`` - ``b`` with ``weight``.

    Ranks start at each node's share of all weight, which undirected networks are near
    to, and are improved ``steps`` times between looks at how far they still move.
    """
    both = edges.select("a", "b", "weight").union(edges.select("b", "a", "weight"))
    nodes = both.groupBy("a").agg(F.count(F.lit(1)).alias("n_partners"), F.sum("weight").alias("total"))
    nodes = checkpointed(nodes.withColumnRenamed("a", "node"))
    n, weight = nodes.agg(F.count(F.lit(1)), F.sum("total")).first()
    shares = checkpointed(both.join(nodes, both["a"] == nodes["node"]).select("a", "b", (F.col("weight") / F.col("total")).alias("share")))
    ranks = nodes.select("node", "n_partners", (F.col("total") / F.lit(weight)).alias("rank"))
    moved = 1.0 if n else 0.0
    while moved > settled:
        new = ranks.select("node", "rank")
        for _ in range(steps):
            new = shares.join(new, F.col("a") == F.col("node")).groupBy("b").agg(
                (F.sum(F.col("rank") * F.col("share")) * damping + (1 - damping) / n).alias("rank")).withColumnRenamed("b", "node")
        both_ranks = checkpointed(ranks.withColumnRenamed("rank", "old").join(new, "node"))
        moved = both_ranks.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = both_ranks.select("node", "n_partners", "rank")
    return ranks
