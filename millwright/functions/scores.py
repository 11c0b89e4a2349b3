"""Binary classification metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from millwright.functions.numbers import ratio_or_zero

# Confusion matrix outcomes, each mapped to (actual class, whether a failure was predicted).
OUTCOMES = {"tp": (1, True), "fp": (0, True), "fn": (1, False), "tn": (0, False)}


def outcome_conditions() -> dict[str, Column]:
    """Return a predicate on ``actual`` and ``prediction`` for each confusion matrix outcome."""
    is_positive = col("prediction").eqNullSafe(1)
    return {
        name: (col("actual") == actual) & (is_positive == predicted)
        for name, (actual, predicted) in OUTCOMES.items()
    }


def outcome() -> Column:
    """Label a prediction with its confusion matrix outcome, or 'pending' if it has no actual."""
    return coalesce(
        *(when(condition, name) for name, condition in outcome_conditions().items()),
        lit("pending"),
    )


def outcome_counts() -> list[Column]:
    """Return one count aggregate per outcome, aliased to the outcome's name."""
    return [
        count_if(condition).alias(name)
        for name, condition in outcome_conditions().items()
    ]


def rates() -> dict[str, Column]:
    """Compute recall, F1 and accuracy from the outcome counts. Recall and F1 default to 0 when undefined."""
    tp, fp, fn, tn = map(col, OUTCOMES)
    return {
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "accuracy": try_divide(tp + tn, tp + fp + fn + tn),
    }
