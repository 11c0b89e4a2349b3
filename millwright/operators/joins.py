"""Broadcast and salted joins for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from millwright.session import (
    get_broadcast_bytes,
    get_hot_group_rows,
    get_shuffle_partitions,
)

MAX_SALT_BUCKETS = 1024
_SAMPLES_PER_HOT_KEY = 50
_ROW_OVERHEAD_BYTES = 32
_SALT = "_salt"


def fits_broadcast(lookup: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the broadcast threshold."""
    row_bytes = octet_length(to_json(struct(*lookup.columns))) + _ROW_OVERHEAD_BYTES
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_bytes(
        lookup.sparkSession
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    small: bool | None = None,
) -> DataFrame:
    """Join to a lookup table, broadcasting it if it is small enough and falling back to a salted join otherwise.

    To skip the size check, set ``small`` to the ``fits_broadcast`` result for the lookup or a superset of it.
    """
    if fits_broadcast(lookup) if small is None else small:
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup of any size with few rows per key, salting the hot keys of ``df`` to spread them across tasks.

    Only lookup rows for hot keys are replicated. ``how`` must be 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    return _join_with_salt(df, lookup, on, how, find_hot_keys(df, on), set())


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either side."""
    hot_left = find_hot_keys(left, on)
    return _join_with_salt(
        left, right, on, "inner", hot_left, find_hot_keys(right, on) - hot_left
    )


def filter_to_range_of(history: DataFrame, column: str, df: DataFrame) -> DataFrame:
    """Filter ``history`` to rows where ``column`` is between its minimum and maximum in ``df``.

    The bounds are collected as literals so that predicate pushdown can skip whole Parquet files.
    """
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    low, high = (lit(bound).cast(history.schema[column].dataType) for bound in bounds)
    return history.filter(col(column).between(low, high))


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> set[int]:
    """Return the hashes of join keys, including null, that have too many rows for one task.

    Counts are estimated from a sample, which affects only partitioning and never the join result.
    Only the most frequent keys are returned; any key past the limit has under a quarter of an average task's rows.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / get_hot_group_rows(spark))
    counts = (
        df.select(*on)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*on).alias("key_hash"))
        .count()
    )
    hot_keys = counts.filter(
        col("count") >= fraction * get_hot_group_rows(spark)
    ).orderBy(desc("count"))
    return {row.key_hash for row in hot_keys.take(4 * get_shuffle_partitions(spark))}


def _join_with_salt(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    hot_left: set[int],
    hot_right: set[int],
) -> DataFrame:
    if not hot_left and not hot_right:
        return left.join(right, list(on), how)
    left = _with_salt(left, on, hot_left, hot_right)
    right = _with_salt(right, on, hot_right, hot_left)
    return left.join(right, [*on, _SALT], how).drop(_SALT)


def _with_salt(
    df: DataFrame, on: Sequence[str], salted_keys: set[int], replicated_keys: set[int]
) -> DataFrame:
    """Add a salt column, assigning rows of ``salted_keys`` to one bucket each and copying ``replicated_keys`` to all.

    The salt hashes in the input partition ID, which separates identical rows but is stable across task retries.
    """
    num_buckets = min(get_shuffle_partitions(df.sparkSession), MAX_SALT_BUCKETS)
    key_hash = xxhash64(*on)
    salt = pmod(F.hash(*df.columns, spark_partition_id()), lit(num_buckets))
    salted = df.withColumn(_SALT, when(key_hash.isin(salted_keys), salt).otherwise(0))
    max_salt = when(key_hash.isin(replicated_keys), num_buckets - 1).otherwise(
        col(_SALT)
    )
    return (
        salted.withColumn(_SALT, explode(sequence(_SALT, max_salt)))
        if replicated_keys
        else salted
    )
