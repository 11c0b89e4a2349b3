"""Near-duplicate detection for embeddings, searching within spherical k-means cells.

Identical vectors are deduplicated first. Each vector is a member of its nearest cell and also probes the
next nearest ones, to find pairs across cell boundaries. A cell's members and probing vectors are split
into blocks, and each task multiplies pairs of blocks in double precision. Tasks emit per-vector link
counts and star edges, never the full list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from millwright.llm.batches import Batches, batch_by_key, to_matrix
from millwright.llm.cells import IvfPartitioner, to_unit_vectors
from millwright.llm.components import connected_components, local_connected_components
from millwright.llm.corpus import id_as_long, require
from millwright.llm.scratch import Materializer, scratch_tables
from millwright.operators.joins import lookup_join
from millwright.session import materialize, get_shuffle_partitions


def embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    cell_rows: int = 1024,
    probes: int | None = None,
    sample_rows: int = 100_000,
    block_rows: int = 512,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id) and ``kept`` for each input row.

    Vectors of the same dimension and group are linked if they are compared in a cell and their cosine
    similarity is at least ``threshold``. Vectors that are null, zero, or contain a null or non-finite element
    are never linked, nor are rows with a null id or group. Duplicate rows are linked to each other, and rows
    with the same id share a component.

    One cell is created per ``cell_rows`` vectors, regardless of input size. Each k-means is fitted on at most
    ``sample_rows`` rows, and every vector is then assigned to ``probes`` cells, by default
    ``ceil(log2(number of cells)) + 1``. ``block_rows`` does not affect the result.
    """
    require(0 < threshold <= 1, "The threshold must be above 0 and at most 1.")
    require(block_rows >= 1, "block_rows must be positive.")
    partitioner = IvfPartitioner(cell_rows, sample_rows, probes)
    vector = col(vector_col)
    group = col(group_col) if group_col else lit(0)
    key = struct(
        xxhash64(group, vector).alias("high"),
        xxhash64(lit(1), vector, group).alias("low"),
    )
    keyed = vectors.select(
        id_as_long(vectors, id_col).alias("vec_id"),
        when(
            _is_valid_vector(vector) & group.isNotNull() & col(id_col).isNotNull(), key
        ).alias("key"),
        xxhash64(group, size(vector)).alias("group"),
        vector.alias("vector"),
    )
    with scratch_tables(vectors.sparkSession) as checkpoint:
        distinct = keyed.dropna(subset="key").groupBy("key", "group", "vector")
        distinct = checkpoint(
            distinct.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        assigned = partitioner.place(distinct, checkpoint)
        schema = "key struct<high: long, low: long>, node long, links long, root long"
        matches = checkpoint(
            _build_tiles(assigned, block_rows, checkpoint).mapInArrow(
                partial(_compare_tiles, threshold), schema
            )
        )
        exact_links = distinct.select("key", "node", (col("copies") - 1).alias("links"))
        link_counts = (
            exact_links.unionByName(matches.drop("root"))
            .groupBy("key", "node")
            .agg(F.sum("links").alias("links"))
        )
        roots = connected_components(
            matches.filter("node != root").select("node", "root"), checkpoint
        )
        results = lookup_join(
            keyed.select("vec_id", "key"), checkpoint(link_counts), ["key"]
        )
        results = lookup_join(
            results.withColumn("node", coalesce("node", "vec_id")), roots, ["node"]
        )
        num_links = coalesce("links", lit(0)).alias("n_links")
        component = coalesce("root", "node")
        is_kept = col("vec_id").eqNullSafe(component).alias("kept")
        return materialize(
            results.select(
                "vec_id", num_links, component.alias("component_id"), is_kept
            )
        )


def _is_valid_vector(vector: Column) -> Column:
    """Check that the vector is non-zero and has no null or non-finite elements.

    Spark orders NaN above infinity, so the min and max are enough to detect any non-finite value.
    """
    low = array_min(vector)
    high = array_max(vector)
    has_no_nulls = size(array_compact(vector)) == size(vector)
    return (
        has_no_nulls
        & (low > -math.inf)
        & (high < math.inf)
        & ((low != 0) | (high != 0))
    )


def _build_tiles(
    assigned: DataFrame, block_rows: int, checkpoint: Materializer
) -> DataFrame:
    """Return rows partitioned and sorted by ``tile``, which pairs a member block (``host``) with a query block.

    Within a cell, probe blocks are numbered after member blocks. Each block is paired with every lower-numbered
    member block, and each member block is also paired with itself.
    """
    probe_rows = assigned.select("*", posexplode("cells").alias("choice", "cell"))
    conditions = {
        "home_blocks": col("choice") == 0,
        "visitor_blocks": col("choice") > 0,
    }
    block_counts = [
        ceil(count_if(condition) / block_rows).alias(name)
        for name, condition in conditions.items()
    ]
    block_counts = checkpoint(
        probe_rows.groupBy("group", "cell").agg(*block_counts).filter("home_blocks > 0")
    )
    member_blocks = col("home_blocks")
    probe_blocks = col("visitor_blocks")
    block = col("block")
    block_id = when(col("choice") == 0, pmod("key.high", member_blocks)).otherwise(
        member_blocks + pmod("key.high", probe_blocks)
    )
    probe_rows = lookup_join(
        probe_rows, block_counts, ["group", "cell"], "inner"
    ).withColumn("block", block_id)
    paired_blocks = sequence(
        lit(0),
        when(block < member_blocks, member_blocks + probe_blocks).otherwise(
            member_blocks
        )
        - 1,
    )
    probe_rows = probe_rows.withColumn("partner", explode(paired_blocks))
    tile = xxhash64(
        "group", "cell", least(block, "partner"), greatest(block, "partner")
    ).alias("tile")
    flag_cols = [
        (block <= col("partner")).alias("host"),
        (block == col("partner")).alias("alone"),
    ]
    probe_rows = probe_rows.select(
        tile, *flag_cols, "key", "node", "copies", "cells", "vector"
    )
    return probe_rows.repartition(
        get_shuffle_partitions(assigned.sparkSession), "tile"
    ).sortWithinPartitions("tile", "node")


def _compare_tiles(threshold: float, batches: Batches) -> Iterator[pa.RecordBatch]:
    for tile in batch_by_key(batches, "tile"):
        in_member_block = tile["host"].to_numpy(zero_copy_only=False)
        members = np.flatnonzero(in_member_block)
        queries = np.flatnonzero(~in_member_block)
        points = to_unit_vectors(tile["vector"])
        cells = to_matrix(tile["cells"], filler=-1)
        if tile["alone"][0].as_py():
            left, right = np.triu(points @ points.T >= threshold, 1).nonzero()
        else:
            left, right = (points[members] @ points[queries].T >= threshold).nonzero()
            left, right = members[left], queries[right]
        # Vectors that probe each other's cells are compared twice; count the pair only in the cell with the lower id.
        is_redundant = (cells[right, 0] < cells[left, 0]) & (
            cells[left] == cells[right, :1]
        ).any(axis=1)
        left = left[~is_redundant]
        right = right[~is_redundant]
        if len(left):
            copies = tile["copies"].to_numpy()
            link_counts = np.zeros(len(tile), np.int64)
            np.add.at(
                link_counts,
                np.concatenate([left, right]),
                copies[np.concatenate([right, left])],
            )
            root = tile["node"].take(local_connected_components(len(tile), left, right))
            matches = pa.record_batch(
                {
                    "key": tile["key"],
                    "node": tile["node"],
                    "links": link_counts,
                    "root": root,
                }
            )
            yield matches.filter(link_counts > 0)
