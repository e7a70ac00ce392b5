"""Connected components: distributed over an edge DataFrame, or in memory over edge arrays within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscan.llm.tables import ScratchStore, with_group_aggregate

# About one million edges at Spark's default Arrow batch size.
_BATCHES_PER_CONTRACTION = 100


def connected_components(links: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Return each non-isolated `node` in the edge list (`node`, `other`) with `root`, its component's smallest node.

    Each task first contracts the edges in its partition into stars. Large-star and small-star steps then alternate
    until every component is a single star (Kiveris et al., 2014), which takes few iterations even for long chains. A
    node's edges are never collected into one row or confined to one task.
    """
    node = F.col("node")
    child = F.col("child")
    parent = F.col("parent")
    directed = links.select(
        F.greatest("node", "other").alias("child"),
        F.least("node", "other").alias("parent"),
    )
    directed = directed.hint("rebalance", "child").mapInArrow(
        _contract_links, directed.schema
    )
    while True:
        edges = scratch.store(directed.filter(child != parent).distinct())
        endpoints = edges.select(
            F.explode(F.array(child, parent)).alias("node"), parent
        )
        nodes = scratch.store(
            endpoints.groupBy(node).agg(
                F.min(parent).alias("root"), F.count("*").alias("degree")
            )
        )
        if nodes.filter((F.col("root") < node) & (F.col("degree") > 1)).isEmpty():
            return nodes.select("node", "root")
        large_star = edges.join(nodes, parent == node).select(
            child, F.col("root").alias("parent")
        )
        directed = with_group_aggregate(
            large_star, "child", F.min(parent).alias("lowest")
        ).select(
            F.when(parent == F.col("lowest"), child).otherwise(parent).alias("child"),
            F.col("lowest").alias("parent"),
        )


def union_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each (`left`, `right`) pair in place. `roots` maps each index to the smallest index in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges in bounded chunks, emitting one edge from each node to its smallest connected node per chunk."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        nodes, idx = np.unique(
            np.append(edges["child"].to_numpy(), edges["parent"].to_numpy()),
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        union_links(roots, *np.split(idx, 2))
        yield pa.record_batch({"child": nodes, "parent": nodes[roots]})
