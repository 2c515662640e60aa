"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.tables import stored


def connecting(x: np.ndarray, y: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same of ``n`` places as the links (x, y), at most one per place."""
    label = np.arange(n)  # smallest place reachable
    while True:
        low, before = np.minimum(label[x], label[y]), label.copy()
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        label = label[label]
        if (label == before).all():
            break
    moved = np.flatnonzero(label != np.arange(n))
    return moved, label[moved]


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on the smallest one of each vertex: the larger ones or the smaller ones."""
    ways = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    if large:
        ways = ways.unionByName(edges.select(F.col("a").alias("u"), F.col("b").alias("v")))
    least = ways.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    # a vertex with very many neighbours is only split, never gathered: the join needs no group in one place
    hung = ways.join(least, "u")
    if large:
        out = hung.filter("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        out = (hung.select(F.col("m").alias("a"), F.col("v").alias("b"))
               .unionByName(least.select(F.col("m").alias("a"), F.col("u").alias("b"))))
    return out.filter("a < b").distinct()


def components(edges: DataFrame, name: str) -> DataFrame:
    """``id, component`` (smallest id reachable) of all vertices of ``edges`` (``a, b``: bigint).

    Every round is stored, so lineage stays short.  The number of rounds grows
    with the logarithm of the longest chain.
    """
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .filter("a < b").distinct(), name)
    state = None
    while True:
        new = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if new == state or not new[0]:
            break
        state = new
        edges = stored(_stars(_stars(edges, large=True), large=False), name)
    return (edges.select(F.col("b").alias("id"), F.col("a").alias("component"))
            .unionByName(edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()))
