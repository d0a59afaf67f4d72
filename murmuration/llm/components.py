"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.session import cut_lineage


def _lowest_neighbours(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of every node to the lowest of them; ``links`` has a > b."""
    both = links if smaller_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = cut_lineage(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low")))
    moved = both.join(lowest, F.col("a") == F.col("node")).where("b > low" if smaller_only else "b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if smaller_only:
        moved = moved.unionByName(lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return cut_lineage(moved.where("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """The lowest node (``component``) that every linked ``node`` can reach, from links with the columns a and b.

    Alternates two steps until nothing changes: link a node's larger neighbours
    to its lowest one, then its smaller neighbours. Each pass is a few joins and
    aggregations, so a node may have any number of links; the passes grow with
    the logarithm of the nodes. Nodes without a link to another are not listed.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    now, before = cut_lineage(pairs), None
    while True:
        now = _lowest_neighbours(_lowest_neighbours(now, smaller_only=False), smaller_only=True)
        # checksums that hold for ids of any kind and size
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a", F.lit(1)))).first()
        if state == before:
            break
        before = state
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups of nodes after linking ``a[i]`` with ``b[i]``; a node's group is its first node, as ``root`` says."""
    while len(a):
        low = np.minimum(root[a], root[b])
        root = root.copy()
        for end in (a, b):
            np.minimum.at(root, root[end], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root
