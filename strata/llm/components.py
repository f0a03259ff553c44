"""Connected components of a link graph, inside a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import stored


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as (a, b) do, one for each node at most.

    Every node of a component but the smallest is linked to the smallest.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[: len(a)], ends[len(a) :]
    parent = np.arange(len(nodes))
    while True:
        high, low = np.maximum(parent[u], parent[v]), np.minimum(parent[u], parent[v])
        if np.array_equal(high, low):
            break
        np.minimum.at(parent, high, low)
        while not np.array_equal(up := parent[parent], parent):
            parent = up
    child = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[child], nodes[parent[child]]


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """Component of every node that has a link to another node.

    links: columns a and b (long).  Returns node and component, the smallest
    node reachable.  Each pass links the neighbours of every node to the
    smallest of them, first those above the node, then those below it, until
    nothing changes; the number of passes grows with the logarithm of the
    longest path.  The links of a pass never outnumber those of the first.
    Nulls and links of a node to itself are left out.
    """
    def sizes(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job
    )
    before = sizes(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        above = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("root"))
        below = (
            above.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("l"))
            .select("l.*").where("a <> b").distinct()
        )
        links = stored(below, job)
        after = sizes(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
