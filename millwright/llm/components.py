"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from millwright.llm.batches import Batches
from millwright.llm.scratch import Materializer
from millwright.operators.joins import salted_join

EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, checkpoint: Materializer, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest id in its component. Roots themselves get no row.

    ``edges`` must be materialized. Each task contracts its partition into star graphs. Pointer jumping,
    repartitioning by node and contraction then repeat until each component is a single star. Edges are
    never partitioned by root, so a huge component stays spread across all tasks.
    """
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    stars = checkpoint(
        edges.repartition(num_partitions).mapInArrow(_contract_edges, EDGE_SCHEMA)
    )
    while num_partitions > 1:
        roots = checkpoint(
            stars.groupBy("node").agg(
                F.min("root").alias("low"), F.max("root").alias("high")
            )
        )
        jumps = checkpoint(
            salted_join(stars, roots.select(col("node").alias("root"), "low"), ["root"])
        )
        if (
            roots.filter("low < high").isEmpty()
            and jumps.filter("low IS NOT NULL").isEmpty()
        ):
            return roots.select("node", col("low").alias("root"))
        compressed = jumps.select("node", coalesce("low", "root").alias("root"))
        stars = checkpoint(
            compressed.repartition(num_partitions, "node").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            )
        )
    return stars


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node of an in-memory graph with zero-based node ids."""
    root = np.arange(num_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        src, dst = root[src], root[dst]
    return root


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to a spanning forest that links each id to the smallest id in its component."""
    ids, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = ids[local_connected_components(len(ids), *np.split(indices, 2))]
    return pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})


def _contract_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        edges = pa.concat_batches(buffered)
        yield to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
