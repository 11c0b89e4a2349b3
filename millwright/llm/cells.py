"""Partition unit vectors into IVF cells of roughly equal size using spherical k-means.

The top-level k-means is fitted on a bounded sample, which limits the number of centroids. If more cells are
needed, each cell is split by running k-means on its own members, and these fits run in parallel across tasks.
Vectors are assigned by beam search down this tree, keeping the nearest child cells at each level.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
)

from millwright.llm.batches import to_list_array, to_matrix
from millwright.llm.corpus import require
from millwright.llm.scratch import Materializer
from millwright.operators.joins import lookup_join

_KMEANS_ITERATIONS = 10
_DOT_PRODUCTS_PER_BATCH = 1 << 22
_ROWS_PER_CHUNK = 1 << 13
# Sample rows per centroid: the minimum required, and the point of diminishing returns.
_FEWEST_PER_CENTROID, _ENOUGH_PER_CENTROID = 8, 64
_CENTROID_SCHEMA = "cell long, turns long, part long, centroid array<double>"
_CANDIDATE_SCHEMA = (
    "key struct<high: long, low: long>, distance array<double>, part array<long>"
)


@dataclass(frozen=True)
class IvfPartitioner:
    """Build one cell per ``cell_rows`` vectors and assign each vector to its ``probes`` nearest cells.

    Each k-means fit uses at most ``sample_rows`` rows.
    """

    cell_rows: int
    sample_rows: int
    probes: int | None = None

    def __post_init__(self):
        require(
            self.cell_rows >= 1 and (self.probes is None or self.probes >= 1),
            "Sizes must be positive.",
        )
        require(
            self._most_parts >= 2,
            f"sample_rows must be {2 * _FEWEST_PER_CENTROID} or more.",
        )

    def place(self, vectors: DataFrame, checkpoint: Materializer) -> DataFrame:
        """Add a ``cells`` column with the ids of the cells nearest to each ``vector``, ordered by distance.

        The input must be materialized and uniquely keyed by ``key``, a struct of two hashes, ``high`` and ``low``.
        """
        num_rows = vectors.count()
        target_cells = max(1, math.ceil(num_rows / self.cell_rows))
        probes = self.probes or math.ceil(math.log2(target_cells)) + 1
        num_cells = min(target_cells, self._most_parts)
        assigned = checkpoint(
            vectors.withColumn(
                "cells", self._first_cells(vectors, num_rows, num_cells, probes)
            )
        )
        while num_cells < target_cells:
            assigned = checkpoint(self._split(assigned, probes, checkpoint))
            num_cells = num_cells * self._most_parts
        return assigned

    @property
    def _most_parts(self) -> int:
        return self.sample_rows // _FEWEST_PER_CENTROID

    def _first_cells(
        self, vectors: DataFrame, num_rows: int, num_cells: int, probes: int
    ) -> Column:
        if num_cells == 1:
            return array(lit(0).cast("long"))
        prefiltered = vectors.filter(
            pmod("key.low", lit(num_rows)) < 2 * self.sample_rows
        )
        sample = (
            prefiltered.orderBy("key")
            .limit(self.sample_rows)
            .select("vector")
            .toArrow()[0]
            .combine_chunks()
        )
        centroids = vectors.sparkSession.sparkContext.broadcast(
            _fit_centroids(to_unit_vectors(sample), num_cells)
        )

        def assign_cells(batch: pa.Array) -> pa.Array:
            return to_list_array(
                _find_nearest_centroids(
                    to_unit_vectors(batch, centroids.value.shape[1]),
                    centroids.value,
                    probes,
                )[0]
            )

        return arrow_udf(assign_cells, "array<long>")("vector")

    def _split(
        self, assigned: DataFrame, probes: int, checkpoint: Materializer
    ) -> DataFrame:
        """Split each cell into child cells and reassign the vectors. Skewed cells are processed in bounded chunks."""

        def fit_child_centroids(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by("draw")[: self.sample_rows]
            centroids = _fit_centroids(
                to_unit_vectors(sample["vector"].combine_chunks()),
                sample["parts"][0].as_py(),
            )
            children = sample.select(["cell", "turns"])[: len(centroids)]
            child_ids = pa.array(
                children["cell"].to_numpy() * self._most_parts
                + np.arange(len(children))
            )
            return children.append_column("part", child_ids).append_column(
                "centroid", to_list_array(centroids)
            )

        def find_nearest_children(queries: pa.Table, children: pa.Table) -> pa.Table:
            children = children.sort_by("part")
            centroids = to_matrix(children["centroid"].combine_chunks(), 0.0)
            points = to_unit_vectors(
                queries["vector"].combine_chunks(), centroids.shape[1]
            )
            nearest, distances = _find_nearest_centroids(points, centroids, probes)
            child_ids = children["part"].to_numpy()[nearest]
            return pa.table(
                {
                    "key": queries["key"],
                    "distance": to_list_array(distances),
                    "part": to_list_array(child_ids),
                }
            )

        probe_rows = assigned.select(
            "key", "vector", posexplode("cells").alias("choice", "cell")
        )
        is_member = col("choice") == 0
        num_chunks = ceil(count("*") / _ROWS_PER_CHUNK).alias("turns")
        sizes = (
            probe_rows.groupBy("cell")
            .agg(count_if(is_member).alias("residents"), num_chunks)
            .filter("residents > 0")
        )
        sizes = sizes.withColumn(
            "parts",
            least(ceil(col("residents") / self.cell_rows), lit(self._most_parts)),
        )
        probe_rows = lookup_join(
            probe_rows, checkpoint(sizes), ["cell"], "inner"
        ).withColumn("draw", col("key.high"))
        sample_size = least(
            col("parts") * _ENOUGH_PER_CENTROID, lit(2 * self.sample_rows)
        )
        sample = probe_rows.filter(
            is_member & (pmod("key.low", "residents") < sample_size)
        )
        children = checkpoint(
            sample.groupBy("cell").applyInArrow(fit_child_centroids, _CENTROID_SCHEMA)
        )
        children = children.withColumn(
            "turn", explode(sequence(lit(0), col("turns") - 1))
        ).groupBy("cell", "turn")
        queries = probe_rows.select(
            "cell", pmod("draw", "turns").alias("turn"), "key", "vector"
        ).groupBy("cell", "turn")
        ranked = sort_array(flatten(collect_list(arrays_zip("distance", "part"))))
        candidates = (
            queries.cogroup(children)
            .applyInArrow(find_nearest_children, _CANDIDATE_SCHEMA)
            .groupBy("key")
        )
        return assigned.drop("cells").join(
            candidates.agg(F.slice(ranked, 1, probes)["part"].alias("cells")), "key"
        )


def to_unit_vectors(vectors: pa.ListArray, dim: int | None = None) -> np.ndarray:
    """Return the L2-normalised vectors as matrix rows, zero-padded or truncated to ``dim`` columns."""
    matrix = to_matrix(vectors, 0.0, dim or 0)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]


def _fit_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first rows of a shuffled sample. Empty clusters keep their centroid."""
    centroids = sample[:k]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(sample, centroids, 1)[0][:, 0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and negated cosine similarities of up to ``k`` centroids per point, nearest first."""
    k = min(k, len(centroids))
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(centroids))
    indices, distances = [], []
    for start in range(0, len(points), batch_size):
        distance = -(points[start : start + batch_size] @ centroids.T)
        nearest = np.argpartition(distance, k - 1, axis=1)[:, :k]
        indices.append(
            np.take_along_axis(
                nearest, np.take_along_axis(distance, nearest, 1).argsort(axis=1), 1
            )
        )
        distances.append(np.take_along_axis(distance, indices[-1], 1))
    return np.concatenate(indices), np.concatenate(distances)
