"""Seeded, hash-based dataset splits that depend only on row keys, not on row order or partitioning."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, shiftright, struct, when, xxhash64

from millwright.errors import InputError

SHARES = {"train": 0.70, "test": 0.15, "stream": 0.15}
SPLIT_SEED = 20
# Maximum number of keys to sort when locating one boundary of an exact split.
SORTABLE_ROWS = 50_000
_BITS_PER_PASS = 10


def stable_split(
    key: Sequence[str], fractions: Mapping[str, float] = SHARES, seed: int = SPLIT_SEED
) -> Column:
    """Return each row's split name from a hash of its key, so assignments stay stable as the table grows."""
    key_hash = _draw(key, seed)
    thresholds = [
        math.floor(end * 2**64) - 2**63 for end in _split_boundaries(fractions)
    ]
    return _first_matching_split(
        fractions, [key_hash < threshold for threshold in thresholds]
    )


def exact_split(
    rows: DataFrame,
    key: Sequence[str],
    fractions: Mapping[str, float] = SHARES,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``split_name`` with exact split sizes. ``key`` must be unique.

    Rows are ranked by a hash of their key. Only the boundary ranks are located, using histograms of
    the hash, which avoids sorting or shuffling the full dataset.
    """
    sort_key = struct(_draw(key, seed).alias("_draw"), *key)
    sort_keys = rows.select(sort_key.alias("place")).select("place.*")
    histogram = _collect_histogram(sort_keys, 64 - _BITS_PER_PASS)
    sizes = compute_split_sizes(sum(count for _, count in histogram), fractions)
    bounds = [
        _find_position_at_rank(sort_keys, rank, histogram)
        for rank in accumulate(sizes[:-1])
    ]
    return rows.withColumn(
        "split_name",
        _first_matching_split(fractions, [sort_key < bound for bound in bounds]),
    )


def compute_split_sizes(
    total: int, fractions: Mapping[str, float] = SHARES
) -> list[int]:
    """Size each split as its proportion of the remaining rows, rounded down. The last split gets the remainder."""
    sizes, start = [], Fraction(0)
    for end in _split_boundaries(fractions):
        sizes.append(math.floor((total - sum(sizes)) * (end - start) / (1 - start)))
        start = end
    return [*sizes, total - sum(sizes)]


def _draw(key: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed).cast("bigint"), *key)


def _split_boundaries(fractions: Mapping[str, float]) -> list[Fraction]:
    """Return the cumulative upper bound, between 0 and 1, of every split except the last."""
    if (
        len(fractions) < 2
        or min(fractions.values()) <= 0
        or not math.isclose(sum(fractions.values()), 1)
    ):
        raise InputError(
            f"A split needs two or more positive shares that sum to 1, not {dict(fractions)}."
        )
    return list(accumulate(Fraction(str(fraction)) for fraction in fractions.values()))[
        :-1
    ]


def _first_matching_split(
    fractions: Mapping[str, float], conditions: Sequence[Column]
) -> Column:
    *splits, last_split = fractions
    return coalesce(
        *(when(condition, name) for name, condition in zip(splits, conditions)),
        lit(last_split),
    )


def _collect_histogram(sort_keys: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(sort_keys.groupBy(shiftright("_draw", shift)).count().collect())


def _find_position_at_rank(
    sort_keys: DataFrame,
    rank: int,
    histogram: Sequence[tuple[int, int]],
    shift: int = 64 - _BITS_PER_PASS,
) -> Column:
    """Return the sort key at zero-based ``rank``. Each pass narrows the search to one histogram bucket."""
    for prefix, count in histogram:
        if rank >= count:
            rank -= count
            continue
        bucket = sort_keys.filter(shiftright("_draw", shift) == prefix)
        if count <= SORTABLE_ROWS:
            row = bucket.orderBy(*bucket.columns).offset(rank).first()
            return struct(
                *(
                    lit(row[field.name]).cast(field.dataType).alias(field.name)
                    for field in bucket.schema
                )
            )
        if shift == 0:
            raise InputError("An exact split needs a unique key.")
        shift = max(shift - _BITS_PER_PASS, 0)
        return _find_position_at_rank(
            bucket, rank, _collect_histogram(bucket, shift), shift
        )
    return lit(None)
