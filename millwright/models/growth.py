"""Distributed, histogram-based decision tree training on blocks of binned cells.

Large nodes are split level by level, using histograms aggregated across all partitions. A deep tree has far too
many small nodes for that, so their cells are shuffled by node and each subtree is finished locally in a task.

Trees with the same tree number sample the same cells regardless of their parameters. A node they share is
therefore aggregated and shuffled only once, and each tree is identical to one trained on its own.
"""

from __future__ import annotations

import gc
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from millwright.models.cells import BINS, BinnedCells, downcast_counts, take_unchecked
from millwright.models.examples import MOST_ROWS_PER_TASK, SEED

# Up to this depth, per-level histograms are cheaper than a shuffle.
_SHALLOW = 8
# Drop cells that have reached a leaf once the active cells hold less than this fraction of the rows.
_SWEEP_BELOW = 0.7
# Minimum gain per unit of weight; anything smaller is floating-point error.
_LEAST_GAIN = 1e-14
# A packed word holds this many features' bins, in lanes with a carry bit on top. The node index sits above the lanes.
_LANES, _LANE_BITS = 6, BINS.bit_length()
_NODE_SHIFT = _LANES * _LANE_BITS
_NODE_AND_SPARE_BITS = (-1 << _NODE_SHIFT) + sum(
    BINS << lane * _LANE_BITS for lane in range(_LANES)
)
# Subtree cells use one byte per feature instead, so their bins can be read without unpacking.
_BYTES = 8
_SPARE_BIT_OF_BYTES = int.from_bytes(bytes([BINS] * _BYTES), "little")
# Batch sizes that fit in the CPU cache for tree traversal, histogram building and split search.
_ROWS_PER_WALK = 16_384
_CELLS_PER_COUNT = 32_768
_HISTOGRAMS_PER_SEARCH = 768
# Limits for growing two levels per pass: features, nodes per task and nodes across all tasks.
_JOINT_WIDTH = 8
_JOINT_NODES_PER_TASK = 16
_JOINT_NODES = 512

# Maps (tree number, block, cell indices) to those cells as sampled for training that tree.
CellSampler = Callable[[int, tuple, np.ndarray], BinnedCells]
# The path from the root to a node: each split's feature and threshold, and whether the node is above the threshold.
NodePath = tuple[tuple[int, int, bool], ...]


@dataclass(frozen=True)
class TreeParams:
    """Parameters for training on ``rows`` rows of ``width`` features, sampling ``features_per_node`` at each node."""

    rows: int
    width: int
    features_per_node: int
    max_depth: int
    class_weights: tuple[float, float]
    min_rows: int = 1
    min_weight: float = 0.0
    entropy: bool = False

    @property
    def is_deep(self) -> bool:
        """Whether small nodes are deferred and grown as local subtrees."""
        return self.max_depth > _SHALLOW

    def features_of(self, nodes: int, *seed: int) -> np.ndarray:
        """Sample the candidate split features for each of ``nodes`` nodes."""
        order = (
            np.random.default_rng([SEED, *seed]).random((nodes, self.width)).argsort()
        )
        return np.sort(order[:, : self.features_per_node])

    def measures(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row count, weight and mean target. The label serves as the target if ``stats`` has none."""
        pos_weight = stats[1] * self.class_weights[1]
        weight = stats[0] * self.class_weights[0] + pos_weight
        return (
            stats[0] + stats[1],
            weight,
            (stats[2] if len(stats) > 2 else pos_weight) / np.maximum(weight, 1e-100),
        )

    def purity(self, stats: np.ndarray) -> np.ndarray:
        """Return the score that splits maximize, or -inf for undersized nodes. Binary Gini ranks like variance."""
        counts, weight, mean = self.measures(stats)
        score = (
            sum(p * np.log(np.maximum(p, 1e-300)) for p in (mean, 1 - mean))
            if self.entropy
            else mean * mean
        )
        return np.where(
            (counts >= self.min_rows) & (weight >= self.min_weight),
            weight * score,
            -np.inf,
        )


class Tree(NamedTuple):
    """An array-backed tree. Node n points to ``left[n]``, or ``left[n] + 1`` above its threshold; a leaf to itself."""

    feature: np.ndarray
    border: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gains: np.ndarray
    depth: int

    @classmethod
    def sapling(cls, num_features: int) -> Tree:
        """Create a tree with a single leaf."""
        leaf = (
            np.zeros(1, np.uint16),
            np.full(1, BINS, np.uint8),
            np.zeros(1, np.int32),
            np.zeros(1),
        )
        return cls(*leaf, np.zeros(num_features), 0)

    def routes(self) -> list[NodePath]:
        """Return the path from the root to each node."""
        paths = [()] * len(self.left)
        for node, feature, threshold, left in self._splits():
            paths[left : left + 2] = [
                (*paths[node], (feature, threshold, is_right))
                for is_right in (False, True)
            ]
        return paths

    def walk(
        self, words: np.ndarray, node: np.ndarray | int, levels: int
    ) -> np.ndarray:
        """Return the node each bit-packed row reaches after descending ``levels`` levels from ``node``.

        Each node is encoded as an integer that is added to the row. The addition sets the carry bit of the split
        feature's lane if the row is above the threshold, and that bit is then carried into the left child's index.
        """
        word_idx, lane = np.divmod(self.feature, _LANES)
        carry_offset = (
            np.maximum(BINS - 1 - self.border.astype(np.int64), 0) << lane * _LANE_BITS
        )
        addends = [carry_offset * (word_idx == i) for i in range(len(words))]
        addends[0] += self.left.astype(np.int64) << _NODE_SHIFT
        node_ids = np.full(words.shape[1], node, np.int64)
        for start in range(0, len(node_ids), _ROWS_PER_WALK):
            current = node_ids[start : start + _ROWS_PER_WALK]
            batch = list(words[:, start : start + _ROWS_PER_WALK])
            for _ in range(levels):
                bits = take_unchecked(addends[0], current)
                bits += batch[0]
                for addend, word in zip(addends[1:], batch[1:]):
                    bits |= take_unchecked(addend, current) + word
                bits &= _NODE_AND_SPARE_BITS
                bits += (1 << _NODE_SHIFT) - 1
                np.right_shift(bits, _NODE_SHIFT, out=current)
        return node_ids

    def descend(
        self,
        bins: np.ndarray,
        indices: np.ndarray | slice,
        node: np.ndarray | int,
        levels: int,
    ) -> np.ndarray:
        """Return the node each row at ``indices`` reaches after descending ``levels`` levels from ``node``."""
        return self.walk(packed(bins[:, indices]), node, levels)

    @property
    def is_small(self) -> bool:
        """Whether comparing whole columns at every node is faster than traversing the tree."""
        return len(self.left) < 64

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        if not self.is_small:
            return self.descend(bins, slice(None), 0, self.depth)
        node_ids = np.zeros(bins.shape[1], np.uint8)
        for node, feature, threshold, left in self._splits():
            node_ids += (node_ids == node).view(np.uint8) * (
                (bins[feature] > threshold).view(np.uint8) + (left - node)
            )
        return node_ids

    def _splits(self) -> Iterator[tuple[int, int, int, int]]:
        nodes = zip(range(len(self.left)), *(values.tolist() for values in self[:3]))
        return (split for split in nodes if split[0] != split[-1])


def packed(bins: np.ndarray) -> np.ndarray:
    """Bit-pack the bins into 64-bit words, with one array of words per ``_LANES`` features."""
    words = np.zeros((-(-len(bins) // _LANES), bins.shape[1]), np.int64)
    for i in reversed(range(len(bins))):
        word = words[i // _LANES]
        word <<= _LANE_BITS
        word += bins[i]
    return words


def _unpack_bins(words: np.ndarray, num_features: int) -> Iterator[np.ndarray]:
    for i in range(num_features):
        yield (words[i // _LANES] >> i % _LANES * _LANE_BITS) & (BINS - 1)


class _TreeBuilder:
    """Builds a tree level by level. Only the smaller sibling is ``counted``; histogram subtraction gives the other.

    ``rows`` holds the row counts of the ``open`` nodes, and ``forks`` holds the parents of the counted nodes. Nodes
    with at most ``branch_rows`` rows are deferred to ``branches`` and grown as local subtrees.
    """

    def __init__(
        self,
        params: TreeParams,
        no: int,
        root: int = 0,
        depth: int = 0,
        branch_rows: int = 0,
    ):
        self.rules = params
        self.no = no
        self.depth = depth
        self.branches = {}
        self.tree = Tree.sapling(params.width)
        self.counted = np.zeros(1, int)
        self.open = np.zeros(1, int)
        self.rows = np.array([params.rows])
        self.forks = np.zeros(1, int)
        self._root = root
        self._branch_rows = branch_rows
        self._parents = None
        self._is_open = None

    def completed(self, histograms: np.ndarray) -> np.ndarray:
        """Derive the histograms of the open nodes from those of the counted nodes."""
        if self._parents is None:
            return histograms
        return np.concatenate(
            [histograms, _subtract_histograms(self._parents, histograms)], 1
        ).compress(self._is_open, 1)

    def split(self, histograms: np.ndarray) -> None:
        """Grow the tree by one level, using the histograms of the open nodes."""
        features = self.rules.features_of(
            len(self.open), self.no, self._root, self.depth
        )
        first_child = len(self.tree.left)
        self.tree, split_indices, child_stats = _split(
            self.tree, self.open, features, histograms, self.rules
        )
        self.depth += 1

        counts = child_stats[0] + child_stats[1]
        can_split = (counts >= 2 * self.rules.min_rows) & (
            (len(histograms) > 2) | (child_stats[:2] > 0).all(0)
        )
        can_split &= self.depth < self.rules.max_depth
        is_open = can_split & (counts > self._branch_rows)
        pairs = np.flatnonzero(is_open[::2] | is_open[1::2])
        smaller = 2 * pairs + (counts[1::2] < counts[::2])[pairs]
        siblings = np.concatenate([smaller, smaller ^ 1])
        self._parents, self._is_open = (
            histograms.take(split_indices[pairs], 1),
            is_open[siblings],
        )
        open_children, self.forks = (
            siblings[self._is_open],
            self.open[split_indices[pairs]],
        )
        self.counted, self.open, self.rows = (
            first_child + smaller,
            first_child + open_children,
            counts[open_children],
        )
        if self._branch_rows:
            self.branches |= {
                first_child + int(child): counts[child]
                for child in np.flatnonzero(can_split & ~is_open)
            }

    def routes(self, nodes: Iterable[int]) -> list[NodePath]:
        """Return the paths from the root to the given nodes."""
        paths = self.tree.routes()
        return [paths[node] for node in nodes]


@dataclass
class _NodeAssignments:
    """Tracks the current node of each cell in a subtree. ``at`` is ``2 * marks[node] + label`` for each cell.

    The larger child inherits its parent's ID in ``marks``, so each level only reassigns cells it must count anyway.
    ``terms`` holds the cells' row counts and optional targets, and ``rows`` is the total row count.
    """

    words: np.ndarray
    terms: list[np.ndarray]
    at: np.ndarray
    rows: int
    marks: np.ndarray
    mark_count: int = 1

    @classmethod
    def of(cls, cells: BinnedCells) -> _NodeAssignments:
        """Assign all cells to the root of their subtree."""
        lanes = np.zeros(
            (-(-len(cells.bins) // _BYTES), len(cells.rows), _BYTES), np.uint8
        )
        for i, bins in enumerate(cells.bins):
            lanes[i // _BYTES, :, i % _BYTES] = bins
        terms = (
            [cells.rows.astype(np.int32)]
            if cells.target is None
            else [term.astype(float) for term in cells[2:]]
        )
        return cls(
            lanes.view(np.int64)[..., 0],
            terms,
            cells.label.astype(np.intp),
            cells.rows.sum(),
            np.zeros(1, int),
        )

    def count(self, builder: _TreeBuilder) -> np.ndarray:
        """Reassign cells to the counted nodes of the latest level and return those nodes' histograms."""
        tree = builder.tree
        parents = builder.forks
        num_features = builder.rules.width
        parent_ids = self.marks[parents]
        slots = np.arange(len(parents))
        is_right = builder.counted - tree.left[parents]
        histograms = np.zeros(
            (len(self.terms) + 1, len(parents), num_features, BINS), self.terms[0].dtype
        )

        # Adding a node's addend to one of its cells sets a carry bit if the cell belongs to the counted child.
        word_idx, lane = np.divmod(tree.feature[parents], _BYTES)
        addends = np.zeros((len(self.words), self.mark_count, _BYTES), np.uint8)
        addends[word_idx, parent_ids, lane] = (
            (2 - is_right) * BINS - 1 - np.minimum(tree.border[parents], BINS - 1)
        )
        addends = addends.view(np.int64)[..., 0].repeat(2, 1)
        transitions, offsets = np.zeros((2, 2 * self.mark_count), np.intp)
        for label in (0, 1):
            transitions[2 * parent_ids + label] = 2 * (self.mark_count + slots) + label
            offsets[2 * parent_ids + label] = (
                (label * len(parents) + slots) * num_features * BINS
            )
        offsets = (
            [offsets, offsets % histograms[0].size + 2 * histograms[0].size]
            if len(histograms) > 2
            else [offsets]
        )
        feature_views = [histograms.ravel()[i * BINS :] for i in range(num_features)]

        for start in range(0, len(self.at), _CELLS_PER_COUNT):
            batch = slice(start, start + _CELLS_PER_COUNT)
            current, words = self.at[batch], list(self.words[:, batch])
            bits = take_unchecked(addends[0], current)
            bits += words[0]
            for addend, word in zip(addends[1:], words[1:]):
                bits |= take_unchecked(addend, current) + word
            bits &= _SPARE_BIT_OF_BYTES
            (idx,) = (bits != 0).nonzero()
            previous = take_unchecked(current, idx)
            lanes = [take_unchecked(word, idx).view(np.uint8) for word in words]
            current[idx] = take_unchecked(transitions, previous)
            for offset, term in zip(offsets, self.terms):
                offset = take_unchecked(offset, previous)
                values = take_unchecked(term[batch], idx)
                for i, view in enumerate(feature_views):
                    np.add.at(
                        view, offset + lanes[i // _BYTES][i % _BYTES :: _BYTES], values
                    )

        self.marks = np.zeros(len(tree.left) + 1, int)
        self.marks[tree.left[parents] + 1 - is_right], self.marks[builder.counted] = (
            parent_ids,
            self.mark_count + slots,
        )
        self.mark_count += len(parents)
        return histograms

    def swept(self, builder: _TreeBuilder) -> _NodeAssignments:
        """Drop cells that have reached a leaf once the fraction of active rows falls below ``_SWEEP_BELOW``."""
        if builder.rows.sum() >= _SWEEP_BELOW * self.rows:
            return self
        is_open = np.zeros((self.mark_count, 2), bool)
        is_open[self.marks[builder.open]] = True
        (indices,) = take_unchecked(is_open.ravel(), self.at).nonzero()
        words, current, *terms = (
            take_unchecked(values, indices)
            for values in (self.words, self.at, *self.terms)
        )
        return replace(
            self, words=words, terms=terms, at=current, rows=builder.rows.sum()
        )


def grow_trees(
    blocks: RDD, params: TreeParams, tree_nos: Sequence[int], draw: CellSampler
) -> list[Tree]:
    """Grow one tree per tree number, all with the same parameters."""
    return grow_trees_jointly(blocks, [(params, tree_no) for tree_no in tree_nos], draw)


def grow_trees_jointly(
    blocks: RDD, tree_specs: Sequence[tuple[TreeParams, int]], draw: CellSampler
) -> list[Tree]:
    """Grow one tree per (parameters, tree number) pair, with at most one shared pass over the data per upper level."""
    builders = [
        _TreeBuilder(params, tree_no, branch_rows=_branch_rows(params))
        for params, tree_no in tree_specs
    ]
    if len(builders) == 1 and 1 < builders[0].rules.width <= _JOINT_WIDTH:
        _grow_two_levels_per_pass(blocks, builders[0], draw)
    while level := {
        builder: builder.routes(builder.counted)
        for builder in builders
        if len(builder.open)
    }:
        slots = defaultdict(dict)
        for builder, paths in level.items():
            for path in paths:
                slots[builder.no].setdefault(path, len(slots[builder.no]))
        histograms = blocks.flatMap(
            partial(_level_histograms, slots, draw)
        ).reduceByKeyLocally(np.add)
        for builder, paths in level.items():
            builder.split(
                builder.completed(
                    histograms[builder.no].take(
                        [slots[builder.no][path] for path in paths], 1
                    )
                )
            )
    if any(builder.branches for builder in builders):
        _grow_branches(blocks, builders, draw)
    return [builder.tree for builder in builders]


def _grow_two_levels_per_pass(
    blocks: RDD, builder: _TreeBuilder, draw: CellSampler
) -> None:
    """Grow a single tree by two levels per pass while it has few open nodes, since per-pass overhead dominates.

    A node's joint histograms over all feature pairs determine the per-feature histograms of any possible child.
    Its largest open grandchild is derived by histogram subtraction rather than counted.
    """
    max_nodes, joint_hists = (
        min(_JOINT_NODES_PER_TASK, _JOINT_NODES // blocks.getNumPartitions()),
        {},
    )
    pairs = list(combinations(range(builder.rules.width), 2))
    while (
        0 < len(builder.open) <= max_nodes
        and builder.depth + 2 <= builder.rules.max_depth
    ):
        open_paths, prev_depth = builder.routes(builder.open), builder.depth - 2
        largest = {
            open_paths[i][:prev_depth]: open_paths[i]
            for i in builder.rows.argsort(kind="stable")
            if joint_hists
        }
        leaf_paths = builder.routes(np.flatnonzero(builder.tree.border == BINS))
        counted = [
            path
            for path in leaf_paths
            if not joint_hists or largest.get(path[:prev_depth], path) != path
        ]
        partials = blocks.mapPartitions(
            partial(_joint_histograms, builder.no, counted, pairs, draw)
        ).collect()
        totals = np.concatenate(
            [np.sum(arrays, 0, float) for arrays in zip(*partials)], 1
        )
        prev_hists, joint_hists = joint_hists, dict(zip(counted, totals))
        for ancestor, derived in largest.items():
            joint_hists[derived] = _subtract_histograms(
                prev_hists[ancestor],
                sum(
                    joint_hists[path]
                    for path in counted
                    if path[:prev_depth] == ancestor
                ),
            )
        builder.split(
            np.stack(
                [
                    _child_histograms(joint_hists[path], pairs, 0, BINS, False)
                    for path in open_paths
                ],
                1,
            )
        )
        if children := builder.routes(builder.open):
            builder.split(
                np.stack(
                    [
                        _child_histograms(joint_hists[path[:-1]], pairs, *path[-1])
                        for path in children
                    ],
                    1,
                )
            )


def _joint_histograms(
    no: int, routes: list, pairs: list, draw: CellSampler, blocks: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield a partition's row counts by node path, label, feature pair and bin pair, plus target sums if present."""
    histograms, cells = (
        np.zeros((len(pairs), len(routes), 2, BINS, BINS), complex),
        None,
    )
    for block in blocks:
        cells, slot = _select_path_cells(no, routes, draw, block)
        # Store row counts and targets as real and imaginary parts to accumulate both in one operation.
        values = cells.rows.astype(complex)
        values.imag = 0 if cells.target is None else cells.target
        base_offset = (2 * slot.astype(np.int32) + cells.label) * BINS
        offsets = [
            ((base_offset + bins) * BINS).astype(np.intp) for bins in cells.bins[:-1]
        ]
        for histogram, (feature_a, feature_b) in zip(histograms, pairs):
            np.add.at(
                histogram.ravel(), offsets[feature_a] + cells.bins[feature_b], values
            )
    if cells is not None:
        histograms = np.moveaxis(histograms, 0, 2)
        target_sums = (
            [] if cells.target is None else [histograms.imag.sum(1, keepdims=True)]
        )
        yield downcast_counts(histograms.real.astype(np.int64)), *target_sums


def _child_histograms(
    joint: np.ndarray, pairs: list, feature: int, border: int, is_right: bool
) -> np.ndarray:
    """Marginalize a node's joint histograms into per-feature histograms for one side of a split."""
    marginals = np.zeros((len(joint), pairs[-1][1] + 1, BINS))
    bin_range = slice(border + 1, None) if is_right else slice(border + 1)
    for i, pair in enumerate(pairs):
        if feature in pair:
            histogram = (
                joint[:, i] if feature == pair[0] else joint[:, i].swapaxes(1, 2)
            )[:, bin_range]
            marginals[:, feature, bin_range], marginals[:, sum(pair) - feature] = (
                histogram.sum(2),
                histogram.sum(1),
            )
    return marginals


def _branch_rows(params: TreeParams) -> int:
    return min(MOST_ROWS_PER_TASK, params.rows // 2) if params.is_deep else 0


def _grow_branches(
    blocks: RDD, builders: Sequence[_TreeBuilder], draw: CellSampler
) -> None:
    """Shuffle cells by subtree, grow the subtrees in tasks (round-robin, largest first) and attach the results."""
    owners = defaultdict(list)
    workload = defaultdict(float)
    for i, builder in enumerate(builders):
        for (node, num_rows), path in zip(
            builder.branches.items(), builder.routes(builder.branches)
        ):
            owners[builder.no, path].append((i, node, builder.rules))
            workload[builder.no, path] += num_rows
    branches = [
        (*key, owners[key]) for key in sorted(workload, key=workload.get, reverse=True)
    ]
    num_tasks = max(
        blocks.getNumPartitions(),
        len({tree_no for tree_no, _ in workload}) * blocks.getNumPartitions() // 4,
    )
    chunks = blocks.flatMap(partial(_emit_branch_cells, branches, draw))
    subtrees = chunks.groupByKey(num_tasks, int).flatMap(
        lambda kv: _grow_local_subtrees(*branches[kv[0]], kv[1])
    )
    for i, node, depth, subtree in sorted(
        subtrees.collect(), key=lambda entry: entry[:2]
    ):
        builders[i].tree = _attach_subtree(
            builders[i].tree, node, depth, Tree(*subtree)
        )
    subtrees.cleanShuffleDependencies()


@cache
def _freeze_gc() -> None:
    """Exempt existing objects from GC. Workers collect after every task, and scanning all modules outlasts a pass."""
    gc.collect()
    gc.freeze()


def _find_path_indices(routes: Iterable[NodePath], block: tuple) -> list[np.ndarray]:
    """Return the indices of the block's cells that match each node path."""
    _freeze_gc()
    bins = BinnedCells(*block[1]).bins
    masks = {(): np.ones(bins.shape[1], bool)}
    indices = []
    for path in routes:
        cached_depth = len(path)
        while path[:cached_depth] not in masks:
            cached_depth -= 1
        for depth, (feature, threshold, is_right) in enumerate(
            path[cached_depth:], cached_depth
        ):
            mask = bins[feature] > threshold if is_right else bins[feature] <= threshold
            masks[path[: depth + 1]] = np.logical_and(
                mask, masks[path[:depth]], out=mask
            )
        indices.append(masks[path].nonzero()[0])
    return indices


def _select_path_cells(
    no: int, routes: Iterable[NodePath], draw: CellSampler, block: tuple
) -> tuple[BinnedCells, np.ndarray]:
    """Return the cells that match any of the node paths, and the index of each cell's path."""
    indices = _find_path_indices(routes, block)
    return draw(no, block, np.concatenate(indices)), np.repeat(
        np.arange(len(indices)), [len(idx) for idx in indices]
    )


def _level_histograms(
    level: dict, draw: CellSampler, block: tuple
) -> Iterator[tuple[int, np.ndarray]]:
    for tree_no, paths in level.items():
        cells, slot = _select_path_cells(tree_no, paths, draw, block)
        yield tree_no, _build_histograms(cells, slot, len(paths))


def _emit_branch_cells(
    branches: Sequence[tuple], draw: CellSampler, block: tuple
) -> Iterator[tuple]:
    paths_by_tree = defaultdict(dict)
    for key, (tree_no, path, _) in enumerate(branches):
        paths_by_tree[tree_no][key] = path
    for tree_no, paths in paths_by_tree.items():
        for key, indices in zip(paths, _find_path_indices(paths.values(), block)):
            chunk = draw(tree_no, block, indices)
            if not chunk.rows.all():
                chunk = chunk.take(np.flatnonzero(chunk.rows > 0))
            yield key, (block[0], [values for values in chunk if values is not None])


def _grow_local_subtrees(
    no: int, path: NodePath, owners: Sequence[tuple], chunks: Iterable[tuple]
) -> list[tuple]:
    """Grow each owning tree's subtree from all of a node's cells. Subtrees share histograms until they diverge."""
    sorted_chunks = (chunk for _, chunk in sorted(chunks, key=lambda entry: entry[0]))
    builders = [_TreeBuilder(params, no, node, len(path)) for _, node, params in owners]
    stack = [
        (
            builders,
            _NodeAssignments.of(
                BinnedCells(
                    *(np.concatenate(parts, -1) for parts in zip(*sorted_chunks))
                )
            ),
        )
    ]
    while stack:
        current_group, assignments = stack.pop()
        leader = current_group[0]
        histograms = leader.completed(assignments.count(leader))
        assignments = assignments.swept(leader)
        groups = defaultdict(list)
        for builder in current_group:
            builder.split(histograms)
            if len(builder.open):
                signature = (
                    (*builder.tree[:3], builder.counted, builder.open)
                    if len(current_group) > 1
                    else ()
                )
                groups[tuple(values.tobytes() for values in signature)].append(builder)
        for i, group in enumerate(groups.values()):
            stack.append(
                (
                    group,
                    (
                        replace(assignments, at=assignments.at.copy())
                        if i
                        else assignments
                    ),
                )
            )
    return [
        (i, node, len(path), tuple(builder.tree))
        for (i, node, _), builder in zip(owners, builders)
    ]


def _build_histograms(
    cells: BinnedCells, slot: np.ndarray, num_slots: int
) -> np.ndarray:
    """Sum the negative counts, positive counts and optional targets by node slot, feature and bin."""
    histograms = np.zeros(
        (2 + (cells.target is not None), num_slots, len(cells.bins), BINS)
    )
    base_offset = slot * histograms[0, 0].size
    terms = [
        (
            base_offset + cells.label * np.intp(histograms[0].size),
            cells.rows.astype(float),
        )
    ]
    if cells.target is not None:
        terms.append((base_offset + histograms[:2].size, cells.target.astype(float)))
    for i, column in enumerate(cells.bins):
        for offset, values in terms:
            np.add.at(histograms.ravel()[i * BINS :], offset + column, values)
    return histograms


def _subtract_histograms(total: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Return ``total - part``, zeroing the target sums of empty bins to remove floating-point error."""
    remainder = total - part
    if len(remainder) > 2:
        remainder[2] *= remainder[0] + remainder[1] > 0
    return remainder


def _find_best_splits(histograms: np.ndarray, params: TreeParams) -> tuple:
    """Return each node's mean and whether a split improves it; if so, also the best split, its gain and child stats."""
    cumulative = histograms.cumsum(-1, histograms.dtype).reshape(len(histograms), -1)
    num_candidates = histograms[0, 0].size

    def get_child_stats(splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left_stats = take_unchecked(cumulative, splits).astype(float)
        return left_stats, take_unchecked(cumulative, splits | (BINS - 1)) - left_stats

    # Skip empty bins: most bins of a deep node are empty, and splitting after one duplicates the previous split.
    nonempty = np.flatnonzero(histograms[0] + histograms[1] > 0)
    purity = np.full(histograms[0].size, -np.inf)
    purity[nonempty] = np.add(*map(params.purity, get_child_stats(nonempty)))
    node_stats = cumulative[:, BINS - 1 :: num_candidates].astype(float)
    _, weight, mean = params.measures(node_stats)
    best = purity.reshape(-1, num_candidates).argmax(1) + np.arange(
        0, len(purity), num_candidates
    )
    node_purity = params.purity(node_stats)
    split_purity = purity[best]
    has_gain = split_purity > node_purity + _LEAST_GAIN * weight
    child_stats = np.stack(get_child_stats(best[has_gain]), -1).reshape(
        len(histograms), -1
    )
    return (
        mean,
        has_gain,
        best[has_gain] % num_candidates,
        split_purity[has_gain] - node_purity[has_gain],
        child_stats,
    )


def _split(
    tree: Tree,
    nodes: np.ndarray,
    features: np.ndarray,
    histograms: np.ndarray,
    params: TreeParams,
) -> tuple:
    """Split the nodes with positive gain. Return the new tree, their indices in ``nodes`` and the new leaves' stats."""
    candidates = np.arange(len(nodes))[:, None] * params.width + features
    flat_hists = histograms.reshape(len(histograms), -1, BINS)
    stride = max(1, _HISTOGRAMS_PER_SEARCH // params.features_per_node)
    splits = [
        _find_best_splits(flat_hists.take(candidates[i : i + stride], 1), params)
        for i in range(0, len(nodes), stride)
    ]
    mean, has_gain, best, gain, child_stats = (
        np.concatenate(parts, -1) for parts in zip(*splits)
    )
    (split_indices,) = has_gain.nonzero()
    counts, _, child_means = params.measures(child_stats)

    children = len(tree.left) + np.arange(len(counts))
    parents = nodes[split_indices]
    leaves = np.zeros(len(counts)), np.full(len(counts), BINS), children, child_means
    feature, border, left, value = (
        np.concatenate([old, new.astype(old.dtype)]) for old, new in zip(tree, leaves)
    )
    feature[parents], border[parents], left[parents] = (
        features[split_indices, best // BINS],
        best % BINS,
        children[::2],
    )
    value[nodes] = mean
    gains = tree.gains + np.bincount(feature[parents], gain, params.width)
    return (
        Tree(feature, border, left, value, gains, tree.depth + bool(len(parents))),
        split_indices,
        child_stats,
    )


def _attach_subtree(tree: Tree, node: int, depth: int, subtree: Tree) -> Tree:
    reindexed = subtree._replace(left=subtree.left + len(tree.left))
    merged = [np.append(old, new) for old, new in zip(tree[:4], reindexed)]
    for values in merged:
        values[node] = values[len(tree.left)]
    return Tree(
        *merged, tree.gains + subtree.gains, max(tree.depth, depth + subtree.depth)
    )
