"""Binned training data for trees. A cell holds the row count for one combination of feature bins and label.

A tree cannot distinguish rows within a cell, so the aggregation is lossless, and the number of cells levels off
as the dataset grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from millwright.models.examples import SEED, Examples, task_count
from millwright.schemas import LABEL
from millwright.session import cached, get_shared_dir

# Bins per feature, and the approximate sample size for computing their quantile edges. Both match Spark ML.
BINS, _BORDER_ROWS = 32, 10_000
_CELLS_PER_BLOCK = 50_000
_FEWEST_CELLS_PER_TASK = 350_000
# A shuffled column takes eight bytes regardless of type, so pack eight bins per key, the first in the highest byte.
_KEY = np.dtype(">i8")

BinEdges = Sequence[Sequence[float]]


class BinnedCells(NamedTuple):
    """Bin indices, label and row count per cell. For regression, ``target`` is the weighted sum of the row targets."""

    bins: np.ndarray
    label: np.ndarray
    rows: np.ndarray
    target: np.ndarray | None = None

    def take(self, indices: np.ndarray) -> BinnedCells:
        """Select the cells at the given indices, which must be unique."""
        if len(indices) == len(self.rows) and (indices[:-1] < indices[1:]).all():
            return self
        return BinnedCells(
            *(take_unchecked(values, indices) for values in self if values is not None)
        )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values along the last axis. Indices must be valid; a bounds check would cost more than the read."""
    return values.take(indices, -1, mode="wrap")


def compute_bin_edges(
    examples: Examples, class_weights: tuple[float, float]
) -> list[list[float]]:
    """Compute the edges that split each feature into bins of approximately equal weight."""
    hash_bucket = pmod(
        xxhash64(lit("borders"), lit(SEED), *examples.rows.columns), lit(examples.count)
    )
    sample = (
        examples.rows.filter(hash_bucket < _BORDER_ROWS)
        .select(LABEL, *examples.features)
        .toArrow()
    )
    weights = np.take(class_weights, sample[LABEL].to_numpy().astype(int))
    return [
        _weighted_quantile_edges(
            sample[name].to_numpy().astype(float), weights
        ).tolist()
        for name in examples.features
    ]


def assign_bins(columns: Sequence[pa.Array], borders: BinEdges) -> np.ndarray:
    """Return a batch's bin indices with shape (features, rows). A value on an edge falls in the lower bin."""
    bins = [
        np.searchsorted(edges, column.to_numpy(zero_copy_only=False))
        for edges, column in zip(borders, columns)
    ]
    return np.array(bins, np.uint8)


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest dtype that can hold them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def cached_cells(examples: Examples, borders: BinEdges) -> AbstractContextManager[RDD]:
    """Cache the examples as numbered blocks of cells. A cell's block and position depend only on the data values."""
    return examples.derived(
        f"cells within {borders}", partial(_aggregate_cells, examples, borders)
    )


@contextmanager
def _aggregate_cells(examples: Examples, borders: BinEdges) -> Iterator[RDD]:
    num_fields = len(borders) + 1
    key_cols = [f"key_{i}" for i in range(math.ceil(num_fields / _KEY.itemsize))]
    key_bytes = [
        (shiftright(key, shift) % 256).cast("byte")
        for key in key_cols
        for shift in range(56, -1, -8)
    ][:num_fields]

    def encode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros((len(batch), len(key_cols) * _KEY.itemsize), np.uint8)
            cells[:, : num_fields - 1], cells[:, num_fields - 1] = (
                assign_bins(batch.columns, borders).T,
                batch.columns[-1].to_numpy(),
            )
            yield pa.record_batch(
                list(cells.view(_KEY).T.astype(np.int64, "C")), key_cols
            )

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([(key, "ascending") for key in key_cols])
        cells = (
            np.column_stack([block[key].to_numpy() for key in key_cols])
            .astype(_KEY)
            .view(np.uint8)
        )
        packed_keys = cells[:, :num_fields].T.tobytes()
        return pa.table(
            {
                "no": block["no"][:1],
                "keys": [packed_keys],
                "rows": [block["count"].to_numpy().tobytes()],
            }
        )

    def unpack_blocks(blocks: Iterator[tuple]) -> Iterator[tuple]:
        for block_no, (packed_keys, packed_counts) in sorted(blocks):
            cells = np.frombuffer(packed_keys, np.uint8).reshape(num_fields, -1)
            row_counts = np.frombuffer(packed_counts, np.int64)
            yield block_no, (cells[:-1], cells[-1], downcast_counts(row_counts))

    feature_cols = [col(name).cast("double") for name in examples.features]
    input_df = examples.rows.select(*feature_cols, col(LABEL).cast("byte"))
    keys_df = input_df.mapInArrow(
        encode_keys, ", ".join(f"{key} long" for key in key_cols)
    )
    with cached(keys_df.groupBy(*key_cols).count()) as cells_df:
        num_cells = cells_df.count()
        num_cores = cells_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = task_count(num_cells, num_cores, _FEWEST_CELLS_PER_TASK)
        bucketed_df = cells_df.withColumn(
            "no",
            pmod(xxhash64(*key_bytes), lit(math.ceil(num_cells / _CELLS_PER_BLOCK))),
        )
        packed_df = bucketed_df.groupBy("no").applyInArrow(
            pack_block, "no long, keys binary, rows binary"
        )
        blocks = (
            packed_df.rdd.map(lambda row: (row[0], row[1:]))
            .partitionBy(num_partitions, int)
            .mapPartitions(unpack_blocks)
        )
        # Checkpoint to truncate the lineage, which would otherwise be serialized with every training task.
        get_shared_dir(cells_df.sparkSession)
        blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        blocks.count()
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _weighted_quantile_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    distinct, inverse_idx = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < BINS:
        return midpoints
    cum_weights = np.bincount(inverse_idx, weights).cumsum()
    edge_nos = np.arange(1, BINS)
    nearest_idx = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2,
        edge_nos * cum_weights[-1] / BINS,
        "right",
    )
    # When one value spans several bins, shift the duplicate edges to the following midpoints.
    edge_idx = np.maximum.accumulate(nearest_idx - edge_nos) + edge_nos
    return midpoints[edge_idx[edge_idx < len(midpoints)]]
