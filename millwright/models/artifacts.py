"""Portable models stored as rows of the ``model_artifacts`` table.

Logistic models are scored with a short column expression. Trees are broadcast to executors as flat arrays
and traversed one batch of rows at a time, so the query plan does not grow with the model.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, struct

from millwright.errors import ModelError
from millwright.functions.numbers import sigmoid
from millwright.schemas import FAMILIES, FEATURES

_LOG = logging.getLogger(__name__)


class Trees(NamedTuple):
    """Flattened trees. Node n has ``children[2 * n]`` and ``children[2 * n + 1]``; a leaf points to itself."""

    roots: np.ndarray
    depths: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, nodes: pa.StructArray) -> Trees:
        """Validate and index stored nodes. Raises ``ModelError`` if they do not form complete trees."""
        table = pa.Table.from_arrays(
            nodes.flatten(), [field.name for field in nodes.type]
        )
        nodes_pdf = table.to_pandas().astype(float)
        node_keys = pd.MultiIndex.from_frame(nodes_pdf[["tree_no", "node_no"]])
        if (
            nodes_pdf.tree_no.hasnans
            or nodes_pdf.node_no.hasnans
            or not node_keys.is_unique
        ):
            raise ModelError("A node has no number of its own.")

        def get_node_indices(tree_no: np.ndarray, node_no: np.ndarray) -> np.ndarray:
            return node_keys.get_indexer(
                pd.MultiIndex.from_arrays(
                    [tree_no, np.nan_to_num(node_no, nan=math.inf)]
                )
            )

        tree_nos, tree_idx = np.unique(nodes_pdf.tree_no, return_inverse=True)
        is_leaf = nodes_pdf.feature_no.isna().to_numpy()
        children = np.column_stack(
            [
                get_node_indices(nodes_pdf.tree_no, nodes_pdf[side])
                for side in ("left_no", "right_no")
            ]
        )
        children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
        has_valid_split = (
            nodes_pdf.feature_no.isin(range(len(FEATURES)))
            & nodes_pdf.threshold.notna()
        )
        can_visit = np.append(
            np.where(is_leaf, np.isfinite(nodes_pdf.leaf_value), has_valid_split), False
        )
        frontier = roots = get_node_indices(tree_nos, np.zeros_like(tree_nos))
        depths = np.zeros(len(roots), int)
        while len(frontier):
            if not can_visit[frontier].all() or len(np.unique(frontier)) < len(
                frontier
            ):
                raise ModelError(
                    "A node is missing, reached twice, or has no usable split or value."
                )
            can_visit[frontier] = False
            internal_nodes = frontier[~is_leaf[frontier]]
            depths[tree_idx[internal_nodes]] += 1
            frontier = children[internal_nodes].ravel()
        feature = nodes_pdf.feature_no.fillna(0).to_numpy(int)
        return cls(
            roots,
            depths,
            feature,
            nodes_pdf.threshold.to_numpy(),
            children.ravel(),
            nodes_pdf.leaf_value.to_numpy(),
        )

    def total(self, features: np.ndarray) -> np.ndarray:
        """Sum the predictions of all trees for each row of a feature matrix."""
        values = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        total = np.zeros(len(features))
        for node, depth in zip(self.roots, self.depths):
            for _ in range(depth):
                goes_left = (
                    values[row_offsets + self.feature[node]] <= self.threshold[node]
                )
                node = self.children[2 * node + 1 - goes_left]
            total += self.value[node]
        return total


@dataclass(frozen=True)
class Artifact:
    """A validated model artifact, with either ``weights`` or broadcast ``trees``."""

    path: str
    family: str
    intercept: float
    weights: tuple[float, ...] = ()
    trees: Broadcast | None = None
    features = FEATURES

    @classmethod
    def of(cls, spark: SparkSession, row: pa.StructScalar) -> Artifact:
        """Parse an artifact from a table row. Raises ``ModelError`` if the row does not hold a complete model."""
        path, family, weights = (
            row[name].as_py() for name in ("artifact_path", "family", "weights")
        )
        intercept = (
            0.0 if family == "forest" else _require_finite(row["intercept"].as_py())
        )
        nodes = row["nodes"].values
        if family == "logistic" and len(weights or ()) == len(FEATURES) and not nodes:
            return cls(
                path, family, intercept, weights=tuple(map(_require_finite, weights))
            )
        if family in FAMILIES and family != "logistic" and nodes and not weights:
            return cls(
                path,
                family,
                intercept,
                trees=spark.sparkContext.broadcast(tuple(Trees.of(nodes))),
            )
        raise ModelError(
            f"{path} is no logistic, forest or boosted model of six features."
        )

    def probability(self) -> Column:
        """Return the failure probability, computed from the six feature columns."""
        if self.family == "logistic":
            terms = (weight * col(name) for weight, name in zip(self.weights, FEATURES))
            return sigmoid(sum(terms, lit(self.intercept)))
        broadcast_trees = self.trees
        is_forest = self.family == "forest"

        def predict_batch(*columns: pa.Array) -> pa.Array:
            trees = Trees(*broadcast_trees.value)
            total = trees.total(
                np.column_stack(
                    [column.to_numpy(zero_copy_only=False) for column in columns]
                )
            )
            return pa.array(total / len(trees.roots) if is_forest else total)

        raw_prediction = arrow_udf(predict_batch, "double")(
            *(col(name).cast("double") for name in FEATURES)
        )
        return raw_prediction if is_forest else sigmoid(self.intercept + raw_prediction)

    def score(self, rows: DataFrame, name: str = "probability") -> DataFrame:
        """Add a failure probability column to a batch or streaming DataFrame."""
        return rows.withColumn(name, self.probability())


def read_artifacts(artifacts_df: DataFrame) -> list[Artifact]:
    """Load models from the given artifact rows. Malformed artifacts are logged and skipped."""
    artifacts = []
    for row in artifacts_df.select(struct("*")).toArrow().column(0):
        try:
            artifacts.append(Artifact.of(artifacts_df.sparkSession, row))
        except ModelError as error:
            _LOG.warning("Ignoring the artifact %s: %s", row["artifact_path"], error)
    return artifacts


def _require_finite(number: float | None) -> float:
    if number is None or not math.isfinite(number):
        raise ModelError("A coefficient is not finite.")
    return number
