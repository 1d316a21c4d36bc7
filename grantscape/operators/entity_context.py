"""Linking names to entities by what else a text mentions.

An ambiguous name has several candidates.  All candidates of a text form a graph, in which
entities with similar labels are neighbours.  A random walk that starts from the candidates'
priors and follows these ties visits those often that fit the rest of the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscape.operators.entities import link_entities

#: Share of the walk's steps that follow a tie instead of starting anew.
FOLLOW = 0.85


def candidates(aliases: DataFrame, min_support: int = 200) -> DataFrame:
    """``(surface, uri, prior)``: what each name can mean, with the share of its uses that meant it."""
    pairs = aliases.groupBy("surface", "uri").agg(F.sum("pair_count").alias("n"), F.max("support").alias("support"))
    totals = pairs.groupBy("surface").agg(F.sum("n").alias("total"))
    return pairs.where(F.col("support") >= min_support).join(totals, "surface").select("surface", "uri", F.coalesce(F.try_divide("n", "total"), F.lit(0.0)).alias("prior"))


def strengths(surface: np.ndarray, prior: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """How often the walk visits each candidate of one text."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)
    ties = np.maximum(unit @ unit.T, 0) * (surface[:, None] != surface)
    ties[ties < 1e-12] = 0  # rounding makes no neighbours
    total = ties.sum(axis=0)
    steps = np.divide(ties, total, out=np.zeros_like(ties), where=total > 0)
    start = prior / prior.sum() if prior.sum() else prior
    return np.linalg.solve(np.eye(len(prior)) - FOLLOW * steps, (1 - FOLLOW) * start)


def link_in_context(tokens: DataFrame, known: DataFrame, vectors: DataFrame, least: float = 0.5) -> DataFrame:
    """``(id, surface, uri, confidence)``: the entity that each name of a text means there, if its confidence is at least ``least``.

    ``known`` comes from ``candidates``; ``vectors`` has a ``vector`` per ``uri``.  The
    confidence is the entity's strength over that of all the name's candidates; ties go to
    the smallest uri.  A group is the candidates of one text.
    """
    surfaces = known.select("surface", F.col("surface").alias("uri")).distinct()
    found = link_entities(tokens, surfaces).select("id", F.col("uri").alias("surface")).distinct()
    rows = found.join(known, "surface").join(vectors, "uri").select("id", "surface", "uri", "prior", "vector")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["surface", "uri"], ignore_index=True)
        group["strength"] = strengths(group["surface"].to_numpy(), group["prior"].to_numpy(float), np.stack(group["vector"]).astype(float))
        total = group.groupby("surface")["strength"].transform("sum")
        group["confidence"] = (group["strength"] / total.where(total > 0)).fillna(0.0)
        order = group.assign(rounded=group["confidence"].round(12)).sort_values(["surface", "rounded", "uri"], ascending=[True, False, True])
        best = order.drop_duplicates("surface")
        return best.loc[best["rounded"] >= least, ["id", "surface", "uri", "confidence"]]

    return rows.groupBy("id").applyInPandas(choose, "id string, surface string, uri string, confidence double")
