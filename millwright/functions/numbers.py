"""Numeric helpers that tolerate null, NaN and infinite sensor values."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    try_divide,
    when,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Never null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value.cast("double")) < math.inf, value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clamped_mean(value: Column | str) -> Column:
    """Return the mean clamped to [min, max], so floating-point error cannot shift the mean of identical values."""
    return least(greatest(avg(value), F.min(value)), F.max(value))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))
