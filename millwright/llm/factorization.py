"""A factorization machine (Rendle) for documents represented as sets of terms."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_BATCH_ROWS = 128
_STEPS = 1200
_LEARNING_RATE = 0.1


class Machine(NamedTuple):
    """Model parameters. A document's logit is the sum of the bias, term weights and pairwise factor interactions.

    The interaction sum is divided by the term count so it grows no faster with document length than the linear part.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, terms: np.ndarray, num_docs: int
    ) -> np.ndarray:
        """Return the probability of label 1 for ``num_docs`` documents, given as distinct (row, term) pairs."""
        return self._forward(rows, terms, num_docs)[0]

    def gradients(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> Machine:
        """Return the gradient of the log loss, weighting documents by ``sample_weights``."""
        probabilities, term_factors, sums, sizes = self._forward(
            rows, terms, len(labels)
        )
        errors = (probabilities - labels) * sample_weights
        vocab_size = len(self.weights)
        factor_grads = (sums.take(rows, axis=1) - term_factors) * (errors / sizes)[rows]
        return Machine(
            errors.sum(keepdims=True),
            np.bincount(terms, errors[rows], vocab_size),
            _sum_by_group(factor_grads, terms, vocab_size),
        )

    def _forward(
        self, rows: np.ndarray, terms: np.ndarray, num_docs: int
    ) -> tuple[np.ndarray, ...]:
        term_factors = self.factors.take(terms, axis=1)
        sizes = np.maximum(np.bincount(rows, minlength=num_docs), 1)
        sums = _sum_by_group(term_factors, rows, num_docs)
        interactions = (
            (sums**2).sum(axis=0)
            - np.bincount(rows, (term_factors**2).sum(axis=0), num_docs)
        ) / 2
        log_odds = (
            self.bias
            + np.bincount(rows, self.weights[terms], num_docs)
            + interactions / sizes
        )
        return (1 + np.tanh(log_odds / 2)) / 2, term_factors, sums, sizes


def fit_factorization_machine(
    docs_by_label: Sequence[Sequence[np.ndarray]],
    prior: float,
    penalties: np.ndarray,
    rank: int,
    seed: int,
) -> Machine:
    """Fit the model with Adam on the term sets of labels 0 and 1. ``prior`` is the proportion of label 1.

    Each batch samples equally from both classes. ``penalties`` is the per-term weight decay.
    """
    rng = np.random.default_rng(seed)
    vocab_size = len(penalties)
    model = Machine(
        np.log([prior / (1 - prior)]),
        np.zeros(vocab_size),
        rng.normal(0, 0.05, (rank, vocab_size)),
    )
    if not vocab_size:
        return model
    labels = np.repeat([0, 1], _BATCH_ROWS // 2)
    sample_weights = np.where(labels, prior, 1 - prior) * 2 / _BATCH_ROWS
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch = [
            docs[index]
            for docs in docs_by_label
            for index in rng.integers(len(docs), size=_BATCH_ROWS // 2)
        ]
        rows = np.repeat(np.arange(_BATCH_ROWS), [len(terms) for terms in batch])
        gradients = model.gradients(rows, np.concatenate(batch), labels, sample_weights)
        step_size = (
            _LEARNING_RATE
            * (1 - step / (_STEPS + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, decay, m, v in zip(
            model, gradients, (0, penalties, penalties), first_moments, second_moments
        ):
            gradient = gradient + decay * param
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-10)
    return model


def _sum_by_group(
    values: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.array(
        [np.bincount(groups, row, num_groups) for row in values], float
    ).reshape(len(values), num_groups)
