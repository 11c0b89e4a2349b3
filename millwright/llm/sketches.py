"""Shingle sets, their bottom-k sketches, and pairwise Jaccard similarity between blocks of sets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from millwright.llm.batches import find_run_starts
from millwright.llm.corpus import require
from millwright.llm.hashing import hash_each, window_hashes

Sets = Sequence[np.ndarray]

_VALUES_PER_PRODUCT = 1 << 16


@dataclass(frozen=True)
class SimilarityRule:
    """Near-duplicate criterion: two texts' shingle sets have a Jaccard similarity of at least ``threshold``.

    ``miss_rate`` bounds the sketches' false negative rate for a pair exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self):
        require(
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1,
            "threshold and miss_rate must lie between 0 and 1.",
        )
        require(
            min(self.shingle_words, self.sketch_size) >= 1,
            "shingle_words and sketch_size must be positive.",
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles. The first ``sketch_size`` form its sketch."""
        word_hashes = hash_each(text.lower().split())
        shingle_hashes = np.sort(
            window_hashes(word_hashes, min(self.shingle_words, len(word_hashes))).view(
                np.int64
            )
        )
        return shingle_hashes[find_run_starts(shingle_hashes)]

    def lowest_estimate(self) -> float:
        """Return the estimate cutoff whose false negative rate is at most ``miss_rate``, by the Chernoff bound."""
        if self.threshold == 1:
            return 1.0
        grid = np.linspace(0, self.threshold, 1000)[1:]
        kl_divergence = grid * np.log(grid / self.threshold) + (1 - grid) * np.log(
            (1 - grid) / (1 - self.threshold)
        )
        return float(
            grid[self.sketch_size * kl_divergence >= -math.log(self.miss_rate)].max(
                initial=1e-9
            )
        )

    def estimates(self, left: Sets, right: Sets) -> np.ndarray:
        """Estimate pairwise Jaccard similarity as the fraction of the union sketch present in both sketches.

        The union sketch contains all values of the two sketches up to the lower of their truncation points.
        """
        overlap = intersection_sizes(left, right)
        return overlap / (
            self._known(left, right) + self._known(right, left).T - overlap
        )

    def confirms(self, left: Sets, right: Sets) -> np.ndarray:
        """Return a mask of the pairs of full sets that meet the threshold, using integer arithmetic so ties match."""
        overlap = intersection_sizes(left, right)
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        union = (
            np.add.outer(
                [len(values) for values in left], [len(values) for values in right]
            )
            - overlap
        )
        return threshold.denominator * overlap >= threshold.numerator * union

    def _known(self, sketches: Sets, others: Sets) -> np.ndarray:
        bounds = np.array(
            [
                other[-1] if len(other) == self.sketch_size else np.iinfo(np.int64).max
                for other in others
            ]
        )
        return np.array([sketch.searchsorted(bounds, "right") for sketch in sketches])


def intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Return the pairwise intersection sizes between two sequences of sorted sets.

    Multiplies their incidence matrices, restricted to the values present on both sides. Large inputs
    are split recursively at a pivot value until the matrices are small.
    """
    if (
        sum(map(len, [*left, *right])) > _VALUES_PER_PRODUCT
        and len(longest := max([*left, *right], key=len)) > 1
    ):
        pivot = longest[len(longest) // 2]
        lower = (
            [values[: values.searchsorted(pivot)] for values in side]
            for side in (left, right)
        )
        upper = (
            [values[values.searchsorted(pivot) :] for values in side]
            for side in (left, right)
        )
        return intersection_sizes(*lower) + intersection_sizes(*upper)
    flattened = [np.sort(np.concatenate(side)) for side in (left, right)]
    common = np.intersect1d(
        *(values[find_run_starts(values)] for values in flattened), assume_unique=True
    )
    return (
        _build_incidence_matrix(left, common) @ _build_incidence_matrix(right, common).T
    ).astype(np.int64)


def _build_incidence_matrix(sets: Sets, columns: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(sets), len(columns)), np.float32)
    if len(columns):
        values, row_idx = np.concatenate(sets), np.repeat(
            np.arange(len(sets)), [len(values) for values in sets]
        )
        col_idx = columns[:-1].searchsorted(values)
        is_present = columns[col_idx] == values
        matrix[row_idx[is_present], col_idx[is_present]] = 1
    return matrix
