"""Labelled datasets, counted and cached once for reuse across training passes."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, when, xxhash64

from millwright.operators.features import (
    get_distinct_labelled_readings,
    filter_trainable_readings,
)
from millwright.operators.manifests import fingerprint
from millwright.operators.splits import stable_split
from millwright.schemas import FEATURES, LABEL
from millwright.session import cached

SEED = 42
HOLDOUT_FRACTIONS = {"fit": 0.8, "validation": 0.2}
# Training runs hundreds of short stages, so a partition must justify the task overhead but still fit in memory.
FEWEST_ROWS_PER_TASK = 25_000
MOST_ROWS_PER_TASK = 1_000_000
_HASH_RANGE = 2**48


class _ExampleCache(ExitStack):
    """A cache of datasets derived from the same examples, each built once and shared across fits."""

    def __init__(self) -> None:
        super().__init__()
        self._forms, self._lock = {}, threading.Lock()

    def get(self, key: str, factory: Callable[[], AbstractContextManager]) -> Any:
        """Get or create the dataset for ``key``. It is retained until the cache is closed."""
        with self._lock:
            if key not in self._forms:
                self._forms[key] = self.enter_context(factory())
                self.callback(self._forms.pop, key)
            return self._forms[key]


@dataclass(frozen=True)
class Examples:
    """Rows with finite ``features`` and a 0/1 label. ``version`` is a fingerprint of their values."""

    rows: DataFrame
    features: tuple[str, ...]
    count: int
    failures: int
    version: str
    shelf: _ExampleCache | None = field(default=None, compare=False, repr=False)

    @classmethod
    def of(cls, rows: DataFrame, features: Sequence[str] = FEATURES) -> Examples:
        """Build examples from a DataFrame, computing the counts and fingerprint in one pass."""
        stats_df = rows.agg(
            F.count("*"), count_if(col(LABEL) == 1), fingerprint([*features, LABEL])
        )
        return cls(rows, tuple(features), *stats_df.first())

    @property
    def normals(self) -> int:
        """The number of non-failure rows."""
        return self.count - self.failures

    @property
    def has_both_classes(self) -> bool:
        """Whether both failure and non-failure rows are present."""
        return 0 < self.failures < self.count

    def derived(
        self, key: str, factory: Callable[[], AbstractContextManager]
    ) -> AbstractContextManager:
        """Return a context manager for a derived dataset. Cached examples share the dataset across fits."""
        return nullcontext(self.shelf.get(key, factory)) if self.shelf else factory()

    @contextmanager
    def hold_out(self) -> Iterator[tuple[Examples, Examples]]:
        """Yield cached training and validation splits, so that tuning never uses the test set."""
        is_validation = (
            stable_split(self.rows.columns, HOLDOUT_FRACTIONS, SEED) == "validation"
        )
        with (
            cached_examples(self.rows.filter(~is_validation), self.features) as train,
            cached_examples(
                self.rows.filter(is_validation), self.features
            ) as validation,
        ):
            yield train, validation

    @contextmanager
    def at_most(self, rows: int) -> Iterator[Examples]:
        """Yield all examples or, if there are more than ``rows``, a cached, seeded sample of about that size.

        Each class is allotted half of the sample, so the rare failure class is downsampled last.
        """
        if self.count <= rows:
            yield self
            return
        normal_fraction = max(rows / 2, rows - self.failures) / self.normals
        failure_fraction = max(rows / 2, rows - self.normals) / self.failures
        uniform_hash = (
            pmod(
                xxhash64(lit("sample"), lit(SEED), *self.rows.columns), lit(_HASH_RANGE)
            )
            / _HASH_RANGE
        )
        sampled_df = self.rows.filter(
            uniform_hash
            < when(col(LABEL) == 1, failure_fraction).otherwise(normal_fraction)
        )
        with cached_examples(sampled_df, self.features) as sample:
            yield sample


@contextmanager
def cached_examples(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> Iterator[Examples]:
    """Yield the rows as examples that stay cached until the context exits."""
    with _order_deterministically(
        rows.repartition(_num_partitions(rows, rows.count()), xxhash64(*rows.columns)),
        features,
    ) as examples:
        yield examples


@contextmanager
def cached_readings(readings: DataFrame) -> Iterator[Examples]:
    """Yield the labelled readings as cached examples, deduplicated and partitioned in a single shuffle.

    The result is repartitioned only if deduplication removes so many rows that fewer partitions are needed.
    """
    num_partitions = _num_partitions(
        readings, filter_trainable_readings(readings).count()
    )
    with _order_deterministically(
        get_distinct_labelled_readings(readings, partitions=num_partitions), FEATURES
    ) as deduplicated:
        partition_count_matches = (
            _num_partitions(readings, deduplicated.count) == num_partitions
        )
        with (
            nullcontext(deduplicated)
            if partition_count_matches
            else cached_examples(deduplicated.rows)
        ) as examples:
            yield examples


def task_count(rows: int, num_cores: int, min_rows_per_task: int) -> int:
    """Return the number of tasks for a pass. Tasks fill whole waves, since one extra task would double the pass time."""
    if rows > num_cores * MOST_ROWS_PER_TASK:
        return num_cores * math.ceil(rows / (num_cores * MOST_ROWS_PER_TASK))
    return max(1, min(num_cores, rows // min_rows_per_task))


def _num_partitions(rows: DataFrame, row_count: int) -> int:
    return task_count(
        row_count,
        rows.sparkSession.sparkContext.defaultParallelism,
        FEWEST_ROWS_PER_TASK,
    )


@contextmanager
def _order_deterministically(
    dealt: DataFrame, features: Sequence[str]
) -> Iterator[Examples]:
    """Sort and cache rows partitioned by value, so the same rows and seed give the same model for any file layout."""
    with (
        cached(dealt.sortWithinPartitions(*dealt.columns)) as sorted_df,
        _ExampleCache() as example_cache,
    ):
        yield replace(Examples.of(sorted_df, features), shelf=example_cache)
