"""Connected components of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_run_dir, persist_parquet


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links with the same components: every node with the smallest one it is connected to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        apart = root[x] != root[y]
        x, y = x[apart], y[apart]
        if not len(x):
            break
        parent = np.arange(len(nodes))
        parent[np.maximum(root[x], root[y])] = np.minimum(root[x], root[y])
        while (parent[parent] != parent).any():
            parent = parent[parent]
        root = parent[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of links ``a, b`` that is not its component's smallest.

    Alternates two rewritings that keep the components: every node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones. The
    rounds, few for any shape of component, end when the links no longer change.
    They are written each time, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    path = new_run_dir(spark, "connected_components")

    def star(pairs: DataFrame) -> DataFrame:
        """Link the neighbours b of each a to the smallest of them and a."""
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return pairs.join(least, "a")

    def signature(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    stars = persist_parquet(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{path}/0")
    before, turn = signature(stars), 0
    while True:
        turn += 1
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = star(large)
        joined = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
        stars = persist_parquet(joined.where("a <> b").distinct(), f"{path}/{turn}")
        after = signature(stars)
        if after == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
