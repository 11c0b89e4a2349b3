"""Column expressions for extracting metrics and parameters from logged training runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    sort_array,
    transform,
    try_element_at,
)

from millwright.functions.numbers import finite_or_null
from millwright.schemas import FAMILIES

# Maps each metric to the name it is logged under.
METRIC_NAMES = {
    "recall": "test_recall",
    "roc_auc": "test_roc_auc",
    "f1": "test_f1_score",
    "accuracy": "test_accuracy",
}


def logged_metric(metric: str) -> Column:
    """Return the run's last logged value for a metric, or null if it is missing or not finite."""
    return finite_or_null(_last_entry("metrics", METRIC_NAMES[metric]))


def logged_param(name: str) -> Column:
    """Return the run's last logged value for a parameter."""
    return _last_entry("params", name)


def recall_or_zero() -> Column:
    """Return the recall used to rank runs. A missing recall is treated as 0 (no failures detected)."""
    return coalesce(logged_metric("recall"), lit(0.0))


def family_rank() -> Column:
    """Return the model family's 1-based tie-break rank."""
    return array_position(lit(list(FAMILIES)), col("family"))


def params_text() -> Column:
    """Format parameters as sorted, semicolon-separated ``name=value`` pairs, skipping null names or values."""
    valid_params = F.filter(
        "params", lambda entry: entry["name"].isNotNull() & entry["value"].isNotNull()
    )
    pairs = transform(
        sort_array(valid_params),
        lambda entry: concat_ws("=", entry["name"], entry["value"]),
    )
    return concat_ws(";", pairs)


def _last_entry(array_col: str, name: str) -> Column:
    return try_element_at(
        F.filter(array_col, lambda entry: entry["name"] == name), lit(-1)
    )["value"]
