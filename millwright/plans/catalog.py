"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millwright.plans import (
    dashboard,
    deliveries,
    drift,
    evaluation,
    readings,
    registry,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        deliveries,
        readings,
        training,
        evaluation,
        drift,
        registry,
        dashboard,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
