"""A training order that mixes sources by temperature.

Source shares p are raised to an exponent and normalised; an exponent of 1 keeps the
natural mix, 0 makes all sources equal.  The exponent is bisected to the flattest mix in
which no source repeats more often than allowed, or to a wanted entropy.  The largest
source is used once and every other one as often as its weight asks, so no document is
left out.  The uses are laid out in blocks of a fixed token budget: each block holds
every source by its weight, in an order of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from grantscape.storage import materialize, new_run_dir

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
SEED = 17
#: A source's order is cut into so many cells, whose tokens are summed to place documents.
CELLS = 64


def text_tokens(text: str = "text") -> Column:
    """A text's size in tokens, estimated as a quarter of its bytes, and one for its end."""
    return (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) / 4).cast("long") + 1


def bisect(reaches, low: float = 0.0, high: float = 1.0, steps: int = 24) -> float:
    """The least value for which ``reaches`` holds, if it holds from there to ``high``."""
    if reaches(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if reaches(middle) else (middle, high)
    return high


def exponent(sources: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> float:
    """The exponent for a table of sources with ``tokens``.

    With ``entropy`` (bits), the mix keeps to the repetition limit and is no flatter than
    that; the natural mix stays where its entropy is higher already.
    """
    least, most, total = sources.agg(F.min("tokens"), F.max("tokens"), F.sum("tokens")).first()
    if not total:
        return 1.0
    found = bisect(lambda a: (most / least) ** (1 - a) <= max_repeats)
    if entropy is None:
        return found

    def not_flatter(a: float) -> bool:
        log = F.log(F.col("tokens") / F.lit(total))
        z, mean = sources.agg(F.sum(F.exp(log * a)), F.sum(F.exp(log * a) * log * a)).first()
        return (math.log(z) - mean / z) / math.log(2) <= entropy

    return max(found, bisect(not_flatter))


def mix(docs: DataFrame, source: str = "source", tokens: Column | None = None, max_repeats: float = MAX_REPEATS, entropy: float | None = None,
        block_tokens: int = BLOCK_TOKENS, seed: int = SEED) -> DataFrame:
    """One row for every use of a document: a struct ``document`` of its columns, ``epoch``, ``block`` and ``place`` (its order in the block).

    A null source is a source of its own; empty texts count one token; equal rows are
    dealt out together; an empty table has no uses.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col(source).alias("source"), (text_tokens() if tokens is None else tokens).alias("tokens"),
                       F.xxhash64(F.lit(seed), *docs.columns).alias("hash"))
    sources = materialize(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), new_run_dir(spark, "mix"))
    power = exponent(sources, max_repeats, entropy)
    most, total = sources.agg(F.max("tokens"), F.sum("tokens")).first()
    repeats = F.pow(F.lit(most) / F.col("tokens"), F.lit(1 - power))
    plan = sources.select(F.col("source").alias("of"), F.col("tokens").alias("all_tokens"), repeats.alias("repeats"))
    budget = plan.agg(F.sum(F.col("all_tokens") * F.col("repeats"))).first()[0] or 0
    blocks = max(1, round(budget / block_tokens))

    epochs = F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)).alias("epoch")
    uses = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("document", "source", "tokens", "hash", "all_tokens", "repeats", epochs)
    draw = F.shiftrightunsigned(F.xxhash64("hash", "epoch"), 11) / F.lit(float(1 << 53))
    uses = uses.withColumn("draw", draw * CELLS).withColumn("cell", F.floor("draw").cast("int"))

    # Tokens of each cell and of those before it: at most CELLS rows per source and epoch.
    cells = uses.groupBy("source", "epoch", "cell").agg(F.sum("tokens").alias("n"))
    by_epoch = cells.groupBy("source", "epoch").agg(F.map_from_entries(F.collect_list(F.struct("cell", "n"))).alias("n"))
    count = lambda i: F.coalesce(F.try_element_at("n", i), F.lit(0))
    before = by_epoch.select("source", "epoch", F.explode(F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda i: F.struct(
        i.alias("cell"), count(i).alias("n"), F.aggregate(F.sequence(F.lit(0), i), F.lit(0).cast("long"), lambda s, j: s + F.when(j < i, count(j)).otherwise(0)).alias("before")))).alias("c"))
    before = materialize(before.select(F.col("source").alias("of"), F.col("epoch").alias("in"), "c.*").where("n > 0").withColumnRenamed("cell", "at"), new_run_dir(spark, "mix"))
    placed = uses.join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("epoch") == F.col("in")) & (F.col("cell") == F.col("at")))
    done = F.col("epoch") + (F.col("before") + (F.col("draw") - F.col("cell")) * F.col("n")) / F.col("all_tokens")
    used = placed.withColumn("done", done / F.col("repeats")).where("done < 1")
    return used.select("document", "epoch", F.floor(F.col("done") * blocks).cast("long").alias("block"), F.xxhash64("hash", "epoch", F.lit(seed)).alias("place"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` in the order of the mix, each row as often as the mix uses it."""
    uses = mix(docs, **options)
    return uses.repartitionByRange("block", "place").sortWithinPartitions("block", "place").select("document.*")
