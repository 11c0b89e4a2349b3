"""Skew-tolerant window calculations over ordered groups of any size.

Spark processes each window partition in one task, which fails when one machine or model holds a third of a table.
This module measures group sizes first and range-partitions oversized groups into blocks by their sort key.
Windows run within each block, and only a small summary is carried between blocks.
Block boundaries are sampled, but they affect only partitioning, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from millwright.session import get_hot_group_rows, materialize, get_shuffle_partitions
from millwright.sources.tables import local_frame

Span = Literal["before", "through", "after", "all"]

# Limits the number of block boundaries and summaries, since both are broadcast.
MAX_BLOCKS = 65_536
# Blocks are hash-partitioned, so the load is balanced only if there are many more blocks than tasks.
_BLOCKS_PER_TASK = 16
_SAMPLES_PER_BLOCK = 20
_BLOCK = "_block"
_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}
_MERGE_FUNCTIONS = {
    "sum": lambda a, b: coalesce(a + b, a, b),
    "max": greatest,
    "min": least,
}


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over a window frame within a group.

    ``span`` selects the preceding rows ('before'), those plus the current row ('through'), the following
    rows ('after') or the whole group ('all'). With no values, a sum is 0 and a maximum or minimum is null.
    """

    how: Literal["sum", "max", "min"]
    value: Column | str
    span: Span

    def aggregate(self) -> Column:
        """Return the aggregate expression without a window."""
        return _AGGREGATES[self.how](self.value)


class OrderedGroups:
    """Skew-tolerant windows partitioned on ``by`` and sorted ascending on ``order``.

    ``sizing_df`` is used to measure group sizes and sample block boundaries. It can be the input itself
    or a version that is cheaper to read, such as the table before deduplication.
    """

    def __init__(self, sizing_df: DataFrame, by: Sequence[str], order: Sequence[str]):
        self._by, self._order = list(by), list(order)
        self._cuts, self._most_cuts = None, 0
        spark = sizing_df.sparkSession
        total_rows, max_group_rows = (
            sizing_df.groupBy(*by).count().agg(F.sum("count"), F.max("count")).first()
        )
        if total_rows and max_group_rows > max(
            get_hot_group_rows(spark), total_rows / get_shuffle_partitions(spark) / 2
        ):
            block_count = min(
                _BLOCKS_PER_TASK * get_shuffle_partitions(spark), MAX_BLOCKS
            )
            block_rows = math.ceil(
                max(get_hot_group_rows(spark) / 4, total_rows / block_count)
            )
            self._cuts = self._find_cuts(sizing_df, block_rows)
            self._most_cuts = max_group_rows // block_rows

    def running(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates."""
        if self._cuts is None:
            result = rows.withColumns(self._windows(self._by, aggregates))
        else:
            result = self._running_in_blocks(rows, aggregates)
        sum_columns = [name for name, spec in aggregates.items() if spec.how == "sum"]
        return result.withColumns(
            {name: coalesce(name, lit(0)) for name in sum_columns}
        )

    def trailing(
        self,
        rows: DataFrame,
        depth: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add the window columns returned by ``build_columns``, which may look back at most ``depth`` rows."""
        if self._cuts is None:
            return rows.withColumns(
                dict(build_columns(Window.partitionBy(*self._by).orderBy(*self._order)))
            )
        overlap = self._rows_before_blocks(rows, depth).withColumn("_own", lit(False))
        extended = (
            self._in_blocks(rows).withColumn("_own", lit(True)).unionByName(overlap)
        )
        window = Window.partitionBy(*self._by, _BLOCK).orderBy(*self._order)
        return (
            extended.withColumns(dict(build_columns(window)))
            .filter("_own")
            .drop(_BLOCK, "_own")
        )

    def ranges(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a range ID that increases with the sort key within each group. Tied rows share a range.

        An odd range holds a single sort key value and can be any size. An even range is small enough for one task.
        """
        if self._cuts is None:
            return rows.withColumn(name, lit(0))
        on_boundary = get("_cuts", col(_BLOCK) - 1).eqNullSafe(struct(*self._order))
        return (
            self._among_cuts(rows)
            .withColumn(name, 2 * col(_BLOCK) - on_boundary.cast("int"))
            .drop(_BLOCK, "_cuts")
        )

    def _find_cuts(self, sizing_df: DataFrame, block_rows: int) -> DataFrame:
        step = min(_SAMPLES_PER_BLOCK, block_rows)
        row_number = F.row_number().over(
            Window.partitionBy(*self._by).orderBy(*self._order)
        )
        sample = (
            sizing_df.select(*self._by, *self._order)
            .sample(step / block_rows, seed=0)
            .withColumn("_place", row_number)
        )
        boundaries = sample.filter(col("_place") % step == 0).groupBy(
            struct(*self._by).alias("_key")
        )
        return materialize(
            boundaries.agg(
                sort_array(collect_list(struct(*self._order))).alias("_cuts")
            )
        )

    def _in_blocks(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Add each row's block ID: the number of boundaries at or before it. An inner join keeps only split groups."""
        return self._among_cuts(rows, how).drop("_cuts")

    def _among_cuts(self, rows: DataFrame, how: str = "left") -> DataFrame:
        sort_key = struct(*self._order)
        block_id = col(_BLOCK)
        bucketed = _join_block_values(rows, self._cuts, self._by, how).withColumn(
            _BLOCK, lit(0)
        )
        # Unroll the binary search so it stays in codegen, which avoids copying the boundary array for each row.
        for stride in (2**bit for bit in reversed(range(self._most_cuts.bit_length()))):
            reached_boundary = get("_cuts", block_id + (stride - 1)) <= sort_key
            bucketed = bucketed.withColumn(
                _BLOCK, block_id + when(reached_boundary, stride).otherwise(0)
            )
        return bucketed

    def _windows(
        self, by: Sequence[str], aggregates: Mapping[str, RunningAggregate]
    ) -> dict[str, Column]:
        return {
            name: spec.aggregate().over(_build_window_spec(by, self._order, spec.span))
            for name, spec in aggregates.items()
        }

    def _running_in_blocks(
        self, rows: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        block_keys = [*self._by, _BLOCK]
        totals = self._in_blocks(rows, "inner").groupBy(*block_keys)
        totals = totals.agg(
            *(spec.aggregate().alias(name) for name, spec in aggregates.items())
        )
        cross_block_columns, merged_columns = [], {}
        for name, spec in aggregates.items():
            cross_block_window = _build_window_spec(
                self._by, [_BLOCK], "before" if spec.span == "through" else spec.span
            )
            cross_block_columns.append(
                _AGGREGATES[spec.how](name).over(cross_block_window).alias(name)
            )
            merge = coalesce if spec.span == "all" else _MERGE_FUNCTIONS[spec.how]
            merged_columns[name] = merge(col("_outside")[name], col(name))
        cross_block = totals.select(
            struct(*block_keys).alias("_key"),
            struct(*cross_block_columns).alias("_outside"),
        )
        within_block = self._in_blocks(rows).withColumns(
            self._windows(block_keys, aggregates)
        )
        return (
            _join_block_values(within_block, cross_block, block_keys)
            .withColumns(merged_columns)
            .drop(_BLOCK, "_outside")
        )

    def _rows_before_blocks(self, rows: DataFrame, depth: int) -> DataFrame:
        """Return copies of the ``depth`` rows preceding each block, tagged with that block's ID."""
        reverse_rank = F.row_number().over(
            Window.partitionBy(*self._by, _BLOCK).orderBy(*map(desc, self._order))
        )
        ranked = self._in_blocks(rows, "inner").withColumn("_from_end", reverse_rank)
        # Only the last ``depth`` rows of each block reach this window, regardless of group size.
        group_window = Window.partitionBy(*self._by).orderBy(*self._order)
        tails = ranked.filter(col("_from_end") <= depth).select(
            _BLOCK,
            (lag(_BLOCK).over(group_window) != col(_BLOCK)).alias("_first_of_block"),
            collect_list(struct(*rows.columns))
            .over(group_window.rowsBetween(-depth, -1))
            .alias("_earlier"),
        )
        return tails.filter("_first_of_block").select(_BLOCK, inline("_earlier"))


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, checkpointing the input first to avoid expensive recomputation."""
    rows = materialize(rows)
    return OrderedGroups(rows, by, order).running(rows, **aggregates)


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, using one range shuffle and per-partition offsets."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = materialize(
        sorted_df.withColumns(
            {_BLOCK: spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    block_stats = sorted(
        blocks.groupBy(_BLOCK)
        .agg(count("*").alias("size"), F.max(name).alias("last"))
        .collect()
    )
    block_ends = accumulate(block.size for block in block_stats)
    offsets = [
        {_BLOCK: block[_BLOCK], "_shift": end - block.last}
        for block, end in zip(block_stats, block_ends)
    ]
    numbered = blocks.join(
        broadcast(
            local_frame(rows.sparkSession, offsets, f"{_BLOCK} int, _shift bigint")
        ),
        _BLOCK,
    )
    return numbered.select(*rows.columns, (col(name) + col("_shift")).alias(name))


def _join_block_values(
    rows: DataFrame,
    block_values: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    conditions = [col(name).eqNullSafe(col("_key")[name]) for name in join_keys]
    return rows.join(broadcast(block_values), conditions, how).drop("_key")


def _build_window_spec(
    by: Sequence[str], order: Sequence[str], span: Span
) -> WindowSpec:
    window = Window.partitionBy(*by)
    if span == "after":
        # Spark recomputes an unbounded-following frame for every row; reversing the sort order keeps it linear.
        return window.orderBy(*map(desc, order)).rowsBetween(
            Window.unboundedPreceding, -1
        )
    end = {
        "before": -1,
        "through": Window.currentRow,
        "all": Window.unboundedFollowing,
    }[span]
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
