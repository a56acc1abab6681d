"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.settings import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    The table cuts the lineage, so a lost executor costs a re-read and not a
    recomputation, and a costly column is computed once.
    """
    path = scratch_path(df.sparkSession, "goldleaf", "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it can reach, for every node of an edge (``a``, ``b``).

    Each round links a node's larger neighbours to its least one, then the
    smaller ones, until nothing changes; the rounds grow with the logarithm
    of the longest path.  Minima are aggregated before they meet the edges
    again, so a node with very many neighbours is no task of its own.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionAll(least.select("a", F.col("least").alias("b"))).distinct())
        links = stored(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least member of each of ``n`` items' components, within one task."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    while (root != root[root]).any():
        root = root[root]
    return root
