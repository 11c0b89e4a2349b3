"""Random forests and gradient-boosted trees for large datasets, using Spark ML's algorithms on pre-aggregated cells."""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from millwright.errors import ModelError
from millwright.models.cells import (
    BinEdges,
    BinnedCells,
    compute_bin_edges,
    assign_bins,
    cached_cells,
    downcast_counts,
    take_unchecked,
)
from millwright.models.examples import SEED, Examples
from millwright.models.growth import (
    TreeParams,
    Tree,
    grow_trees,
    grow_trees_jointly,
    packed,
)
from millwright.session import run_concurrently
from millwright.sources.folders import Folder

Weights = tuple[float, float]

_TREES_PER_PASS = 20
# Deep trees grow with the row count, so cap the total rows across the deep trees shuffled and collected at once.
_DEEP_ROWS_PER_PASS = 300_000_000
# Re-evaluating the latest trees in each pass is cheaper than caching new margins, up to this combined depth.
_LEVELS_PER_CACHE = 16
# Recompute margins from scratch after this many cache updates to keep their lineage short.
_ROUNDS_PER_CHECKPOINT = 20
# Loading a deep tree costs as much as scoring many rows with it, so coalesce batches up to this many rows.
_SCORING_BATCH_ROWS = 500_000
_METADATA_FILE = "ensemble.json"
_ARRAY_DTYPES = {
    "feature": "<u2",
    "border": "u1",
    "left": "<i4",
    "value": "<f8",
    "gains": "<f8",
}


class _TreeChunk(list):
    """A list of trees that is compressed when pickled, since every executor stores a copy."""

    def __reduce__(self) -> tuple:
        pickled = pickle.dumps(
            [_shift_child_indices(tree, -1) for tree in self], pickle.HIGHEST_PROTOCOL
        )
        return _decompress_trees, (
            pa.compress(pickled, "zstd", asbytes=True),
            len(pickled),
        )


def _decompress_trees(compressed: bytes, size: int) -> list[tuple]:
    return [
        _shift_child_indices(tree, 1)
        for tree in pickle.loads(pa.decompress(compressed, size, "zstd"))
    ]


def _shift_child_indices(tree: tuple, sign: int) -> tuple:
    """Convert child indices to (-1) or from (+1) offsets relative to their parents, which compress far better."""
    feature, split_bin, left, *rest = tree
    return (
        feature,
        split_bin,
        left + sign * np.arange(len(left), dtype=left.dtype),
        *rest,
    )


@dataclass(frozen=True)
class Ensemble:
    """Fitted trees, split into separately broadcast ``parts`` to limit memory use during fitting and scoring."""

    boosted: bool
    borders: BinEdges
    gains: list[float]
    parts: list[Broadcast]

    def importances(self) -> list[float]:
        """Return each feature's share of the total gain."""
        return _normalize_gains(np.array(self.gains)).tolist()

    def probability(self, features: Sequence[str]) -> Column:
        """Return the failure probability, computed from the feature columns."""
        boosted = self.boosted
        bin_edges = self.borders
        parts = self.parts

        def predict_batches(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            # A single-column batch arrives as a bare array rather than a tuple.
            for bins in _coalesce_batches(
                assign_bins(batch if len(bin_edges) > 1 else [batch], bin_edges)
                for batch in batches
            ):
                yield pa.array(_predict_probabilities(boosted, parts, bins))

        return arrow_udf(predict_batches, "double")(
            *(col(name).cast("double") for name in features)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees as Parquet with one row per part, and the metadata as JSON."""
        parts, sc = self.parts, spark.sparkContext

        def serialize_tree(tree: tuple) -> tuple:
            return (
                *(
                    values.astype(dtype).tobytes()
                    for values, dtype in zip(tree, _ARRAY_DTYPES.values())
                ),
                tree[-1],
            )

        part_nos = sc.parallelize(
            range(len(parts)), min(len(parts), sc.defaultParallelism)
        )
        rows = part_nos.map(
            lambda part_no: (
                part_no,
                [serialize_tree(tree) for tree in _load_trees_uncached(parts[part_no])],
            )
        )
        fields_ddl = ", ".join(f"`{name}` binary" for name in _ARRAY_DTYPES)
        trees_df = spark.createDataFrame(
            rows, f"part_no int, trees array<struct<{fields_ddl}, depth int>>"
        )
        trees_df.write.parquet(f"{path}/trees")
        Folder(spark, path).write_json(
            _METADATA_FILE,
            {"boosted": self.boosted, "borders": self.borders, "gains": self.gains},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble | None:
        """Load the ensemble saved at ``path``, or return None if there is none."""
        if not Folder(spark, path).exists(_METADATA_FILE):
            return None
        parts = {}
        for part_no, serialized_trees in spark.read.parquet(
            f"{path}/trees"
        ).toLocalIterator(prefetchPartitions=True):
            trees = [
                (*map(np.frombuffer, tree, _ARRAY_DTYPES.values()), tree.depth)
                for tree in serialized_trees
            ]
            parts[part_no] = spark.sparkContext.broadcast(_TreeChunk(trees))
        return cls(
            **Folder(spark, path).read_json(_METADATA_FILE),
            parts=[parts[part_no] for part_no in sorted(parts)],
        )


def fit_forests(
    train: Examples, weights: Weights, estimators: Sequence[RandomForestClassifier]
) -> list[Ensemble]:
    """Fit random forests, using a Poisson bootstrap of all rows per tree and a random feature subset per node.

    The forests share bootstraps, passes and shuffles, but each result is independent of the other forests.
    """
    forest_specs = [
        (_build_forest_params(train, weights, estimator), estimator.getNumTrees())
        for estimator in estimators
    ]
    max_trees = max(num_trees for _, num_trees in forest_specs)
    num_deep = sum(params.is_deep for params, _ in forest_specs)
    chunk_size = max(
        1, min(_TREES_PER_PASS, _DEEP_ROWS_PER_PASS // max(1, num_deep * train.count))
    )
    bin_edges = compute_bin_edges(train, weights)

    def grow_parts(
        blocks: RDD, tree_nos: range
    ) -> dict[int, tuple[np.ndarray, Broadcast]]:
        tree_specs = [
            [(params, tree_no) for tree_no in tree_nos if tree_no < num_trees]
            for params, num_trees in forest_specs
        ]
        bootstrapped = blocks.map(partial(_with_bootstraps, tree_nos)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            fitted_trees = iter(
                grow_trees_jointly(
                    bootstrapped,
                    [spec for specs in tree_specs for spec in specs],
                    _take_bootstrap_sample,
                )
            )
        finally:
            bootstrapped.unpersist()
        parts = {
            forest_idx: [next(fitted_trees) for _ in specs]
            for forest_idx, specs in enumerate(tree_specs)
            if specs
        }
        return {
            forest_idx: (
                sum(_normalize_gains(tree.gains) for tree in trees),
                blocks.context.broadcast(_TreeChunk(trees)),
            )
            for forest_idx, trees in parts.items()
        }

    with cached_cells(train, bin_edges) as blocks:
        jobs = [
            partial(grow_parts, blocks, range(max_trees)[start : start + chunk_size])
            for start in range(0, max_trees, chunk_size)
        ]
        # Run one more job than it takes to saturate the cores, so they stay busy while a job is between passes.
        concurrency = 1 + math.ceil(
            blocks.context.defaultParallelism / blocks.getNumPartitions()
        )
        results = run_concurrently(train.rows.sparkSession, jobs, concurrency)
    by_forest = (
        zip(*(parts[forest_idx] for parts in results if forest_idx in parts))
        for forest_idx in range(len(forest_specs))
    )
    return [
        Ensemble(False, bin_edges, sum(gains).tolist(), list(parts))
        for gains, parts in by_forest
    ]


def _build_forest_params(
    train: Examples, weights: Weights, estimator: RandomForestClassifier
) -> TreeParams:
    num_features = len(train.features)
    num_trees = estimator.getNumTrees()
    impurity = estimator.getImpurity().lower()
    max_depth = estimator.getMaxDepth()
    min_rows = estimator.getMinInstancesPerNode()
    if impurity not in ("gini", "entropy") or min(num_trees, max_depth, min_rows) < 1:
        raise ModelError(
            "A forest needs the criterion gini or entropy, and at least one tree, level and row a leaf."
        )
    features_per_node = (
        math.ceil(math.sqrt(num_features)) if num_trees > 1 else num_features
    )
    return TreeParams(
        train.count,
        num_features,
        features_per_node,
        max_depth,
        weights,
        min_rows,
        entropy=impurity == "entropy",
    )


def fit_boosted_trees(
    train: Examples,
    weights: Weights,
    estimator: GBTClassifier,
    validation: Examples | None,
    loss_weights: Weights,
    should_stop: Callable[[list[float]], bool],
) -> tuple[Ensemble, list[float]]:
    """Fit boosted trees with early stopping. Return the ensemble and the validation loss after each round."""
    if (
        min(estimator.getMaxIter(), estimator.getMaxDepth()) < 1
        or not 0 < estimator.getStepSize() <= 1
    ):
        raise ModelError(
            "Boosting needs a learning rate above 0 and up to 1, and at least one round and level."
        )
    num_features = len(train.features)
    min_weight = estimator.getMinWeightFractionPerNode() * _total_weight(train, weights)
    params = TreeParams(
        train.count,
        num_features,
        num_features,
        estimator.getMaxDepth(),
        weights,
        min_weight=min_weight,
    )
    bin_edges = compute_bin_edges(train, weights)
    gains = np.zeros(num_features)
    parts = []
    losses = []
    with ExitStack() as stack:

        def iter_margins(examples: Examples) -> Iterator[RDD]:
            return stack.enter_context(
                closing(
                    _iter_cached_margins(
                        stack.enter_context(cached_cells(examples, bin_edges)), parts
                    )
                )
            )

        train_margins = iter_margins(train)
        val_margins = (
            iter_margins(validation) if validation and validation.count else None
        )
        train_blocks, val_blocks, recent_parts = (
            next(train_margins),
            val_margins and next(val_margins),
            [],
        )
        for round_no in range(estimator.getMaxIter()):
            if len(recent_parts) * params.max_depth >= _LEVELS_PER_CACHE:
                train_blocks, recent_parts = next(train_margins), []
            (tree,) = grow_trees(
                train_blocks,
                params,
                [round_no],
                partial(_compute_residuals, weights, newest=tuple(recent_parts)),
            )
            learning_rate = estimator.getStepSize() if round_no else 1.0
            parts.append(
                train_blocks.context.broadcast(
                    [tuple(tree._replace(value=tree.value * learning_rate))]
                )
            )
            recent_parts.append(parts[-1])
            gains += tree.gains
            # Compute losses in one pass, deferred until the first round at which early stopping could trigger.
            pending_parts = parts[len(losses) :]
            if val_margins and (
                len(parts) == estimator.getMaxIter()
                or should_stop(losses + [math.inf] * len(pending_parts))
            ):
                loss_sums = val_blocks.map(
                    partial(_compute_staged_losses, loss_weights, pending_parts)
                ).sum()
                losses += (loss_sums / _total_weight(validation, loss_weights)).tolist()
                val_blocks = next(val_margins)
                if should_stop(losses):
                    break
    return Ensemble(True, bin_edges, gains.tolist(), parts), losses


def _iter_cached_margins(blocks: RDD, parts: list[Broadcast]) -> Iterator[RDD]:
    """Yield blocks with margins summed over the growing ``parts`` list. Each update stays cached for one more step."""
    initial = blocks.map(
        lambda block: (*block, np.zeros(len(BinnedCells(*block[1]).rows)))
    )
    current, num_applied, persisted = initial, 0, []
    try:
        yield initial
        for iteration in itertools.count(1):
            if iteration % _ROUNDS_PER_CHECKPOINT == 0:
                current, num_applied = initial, 0
            current, num_applied = current.map(
                partial(_update_margins, parts[num_applied:])
            ), len(parts)
            persisted.append(current.persist(StorageLevel.MEMORY_AND_DISK))
            if len(persisted) > 2:
                persisted.pop(0).unpersist()
            yield current
    finally:
        for margins in persisted:
            margins.unpersist()


def _update_margins(parts: Sequence[Broadcast], block: tuple) -> tuple:
    block_no, cells, margin = block
    return block_no, cells, margin + _sum_tree_predictions(parts, cells[0])


def _sum_tree_predictions(
    parts: Sequence[Broadcast], bins: np.ndarray
) -> np.ndarray | float:
    return sum(_iter_tree_predictions((part.value for part in parts), bins), 0.0)


def _iter_tree_predictions(
    parts: Iterable[list], bins: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's predictions for the binned rows."""
    get_packed_bins = cache(partial(packed, bins))
    for tree in itertools.starmap(Tree, itertools.chain.from_iterable(parts)):
        yield take_unchecked(
            tree.value,
            (
                tree.leaves(bins)
                if tree.is_small
                else tree.walk(get_packed_bins(), 0, tree.depth)
            ),
        )


def _load_trees_uncached(part: Broadcast) -> list[tuple]:
    """Load a part's trees from its broadcast file, if any. ``value`` would cache the whole forest in every worker."""
    return part.load_from_path(part._path) if part._path else part.value


def _coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_rows = [], 0
    for bins in batches:
        buffer.append(bins)
        num_rows += bins.shape[1]
        if num_rows >= _SCORING_BATCH_ROWS:
            yield np.concatenate(buffer, 1)
            buffer, num_rows = [], 0
    if buffer:
        yield np.concatenate(buffer, 1)


def _predict_probabilities(
    boosted: bool, parts: Sequence[Broadcast], bins: np.ndarray
) -> np.ndarray:
    """Predict failure probabilities. Rows are scored in sorted order so that adjacent rows visit the same nodes."""
    order = np.lexsort(bins)
    total = np.zeros(bins.shape[1])
    num_trees = 0
    for predictions in _iter_tree_predictions(
        map(_load_trees_uncached, parts), bins.take(order, 1)
    ):
        total += predictions
        num_trees += 1
    total[order] = _expit(2 * total) if boosted else total / num_trees
    return total


def _with_bootstraps(tree_nos: Sequence[int], block: tuple) -> tuple:
    """Add per-tree bootstrap counts to a block. One Poisson(n) draw per cell equals Poisson(1) for each of its n rows."""
    block_no, (_, _, row_counts) = block
    return *block, {
        tree_no: downcast_counts(
            np.random.default_rng([SEED + 1, tree_no, block_no]).poisson(row_counts)
        )
        for tree_no in tree_nos
    }


def _take_bootstrap_sample(
    tree_no: int, block: tuple, places: np.ndarray
) -> BinnedCells:
    _, (bins, label, _), bootstrap_counts = block
    return BinnedCells(bins, label, bootstrap_counts[tree_no]).take(places)


def _compute_residuals(
    weights: Weights,
    round_no: int,
    block: tuple,
    places: np.ndarray,
    newest: Sequence[Broadcast] = (),
) -> BinnedCells:
    """Compute boosting targets: the labels as -1 and 1 in the first round, then the negative gradient of the loss.

    ``newest`` holds the trees not yet included in the block's margins.
    """
    _, arrays, margin = block
    cells = BinnedCells(*arrays).take(places)
    sign = 2.0 * cells.label - 1
    margin = take_unchecked(margin, places) + _sum_tree_predictions(newest, cells.bins)
    target = 4 * sign * _expit(-2 * sign * margin) if round_no else sign
    return cells._replace(
        target=take_unchecked(np.array(weights), cells.label) * cells.rows * target
    )


def _compute_staged_losses(
    weights: Weights, parts: Sequence[Broadcast], block: tuple
) -> np.ndarray:
    """Return the block's total weighted log loss after adding each tree in ``parts``."""
    _, (bins, label, row_counts), margin = block
    cell_weights = np.take(weights, label) * row_counts
    margin_scale = 2 - 4.0 * label
    losses = []
    for predictions in _iter_tree_predictions((part.value for part in parts), bins):
        margin = margin + predictions
        losses.append((cell_weights * np.logaddexp(0, margin_scale * margin)).sum())
    return np.array(losses)


def _total_weight(examples: Examples, weights: Weights) -> float:
    return examples.normals * weights[0] + examples.failures * weights[1]


def _expit(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-log_odds, 700)))


def _normalize_gains(gains: np.ndarray) -> np.ndarray:
    return gains / (gains.sum() or 1)
