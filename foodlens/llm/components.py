"""Connected components of a graph, within one task and over the whole cluster."""

from __future__ import annotations

from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodlens.session import checkpoint_root


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of the nodes 0 to n - 1."""
    root = np.arange(n)
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root = up
    return root


def _with_least(links: DataFrame, parts: int) -> DataFrame:
    """``a, b`` and the least ``b`` among all links of the same ``a``, as ``low``.

    The links of one ``a`` are spread over ``parts`` parts, so none of them
    meet in one task but the least ones of each part.
    """
    links = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(parts)))
    some = links.groupBy("a", "part").agg(F.min("b").alias("low"))
    low = some.groupBy("a").agg(F.min("low").alias("low"))
    return links.join(some.select("a", "part").join(low, "a"), ["a", "part"]).select("a", "b", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns a, b) that isn't its component's smallest.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours too. The
    number of rounds grows with the logarithm of the component size, not
    with the length of its longest chain. Each round is checkpointed. Of n
    links, about the square root of n share a key, however many one node has.
    """
    checkpoint_root(edges.sparkSession)

    def frozen(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = df.distinct().checkpoint()
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, state = frozen(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        parts = isqrt(state[0]) + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both, parts).filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        smaller = _with_least(larger, parts)
        edges, now = frozen(smaller.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .unionByName(smaller.select("a", F.col("low").alias("b"))))
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
