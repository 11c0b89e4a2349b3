"""Tests that skew handling matches standard joins and windows and distributes hot keys and large groups across tasks."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, spark_partition_id, when

from millwright.operators.joins import lookup_join, many_to_many_join, salted_join
from millwright.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    with_row_number,
)
from millwright.session import BROADCAST_BYTES, HOT_GROUP_ROWS
from tests.helpers import assert_rows_equal, make_df, rows, settings


@pytest.fixture
def lopsided(spark):
    rng = random.Random(1)
    keys = ["hot"] * 60 + [None] * 30 + [f"k{i}" for i in range(40)]
    records = [
        (rng.choice(keys), rng.choice([None, math.nan, 1.0, rng.random()]), i)
        for i in range(1500)
    ]
    skewed_df = make_df(spark, "key string, position double, no int", *records)
    return skewed_df.withColumn("amount", when(col("no") % 7 > 0, col("no") * 37 % 101))


@pytest.fixture
def one_third_hot(spark):
    conf = {
        HOT_GROUP_ROWS: 500,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, conf):
        yield spark.range(90_000).withColumn(
            "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 5_000)
        )


def busiest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_running_aggregates_match_standard_windows(lopsided, at_any_size):
    window = Window.partitionBy("key").orderBy("position", "no")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    frames = {
        "before": (start, -1),
        "through": (start, 0),
        "after": (1, end),
        "all": (start, end),
    }
    aggregates = {
        f"{func}_{span}": RunningAggregate(func, "amount", span)
        for func in ("sum", "max", "min")
        for span in frames
    }
    window_columns = {
        name: agg.aggregate().over(window.rowsBetween(*frames[agg.span]))
        for name, agg in aggregates.items()
    }
    expected_df = lopsided.withColumns(window_columns).fillna(
        0, [f"sum_{span}" for span in frames]
    )
    actual_df = OrderedGroups(lopsided, ["key"], ["position", "no"]).running(
        lopsided, **aggregates
    )
    assert_rows_equal(rows(actual_df), rows(expected_df))


@pytest.mark.parametrize("depth", [1, 10, 200])
def test_trailing_windows_match_standard_windows_across_blocks(
    lopsided, as_if_huge, depth
):
    def build_window_columns(window):
        return {
            "back": lag("no", depth).over(window),
            "sum": F.sum("amount").over(window.rowsBetween(-depth, -1)),
        }

    expected_df = lopsided.withColumns(
        build_window_columns(Window.partitionBy("key").orderBy("position", "no"))
    )
    actual_df = OrderedGroups(lopsided, ["key"], ["position", "no"]).trailing(
        lopsided, depth, build_window_columns
    )
    assert_rows_equal(rows(actual_df), rows(expected_df))


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(spark.range(1000), [desc("id")], "row_no")
        assert rows(numbered_df) == [(i, 1000 - i) for i in range(1000)]
    assert rows(with_row_number(spark.range(0), ["id"], "row_no")) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, lopsided, as_if_huge, how):
    lookup_df = make_df(
        spark,
        "key string, label int",
        ("hot", 1),
        ("hot", 2),
        ("k3", 3),
        ("absent", 4),
        (None, 5),
    )
    assert_rows_equal(
        rows(salted_join(lopsided, lookup_df, ["key"], how)),
        rows(lopsided.join(lookup_df, "key", how)),
    )


def test_many_to_many_join_handles_hot_keys_on_either_or_both_sides(spark, as_if_huge):
    left_df = make_df(
        spark, "key string, a int", *((key, i) for i, key in enumerate("llllllbbbbbrc"))
    )
    right_df = make_df(
        spark, "key string, b int", *((key, i) for i, key in enumerate("rrrrrrbbbbblc"))
    )
    assert rows(many_to_many_join(left_df, right_df, ["key"])) == rows(
        left_df.join(right_df, "key")
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, capsys):
    lookup_df = spark.range(100)
    for threshold_bytes, is_broadcast in ((10_000, True), (1_000, False)):
        with settings(
            spark,
            {
                BROADCAST_BYTES: threshold_bytes,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            },
        ):
            lookup_join(spark.range(1000), lookup_df, ["id"]).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_salted_join_distributes_hot_key_across_tasks(spark, one_third_hot):
    lookup_df = spark.range(-1, 5_000).toDF("key")
    assert busiest_task_share(one_third_hot.join(lookup_df, "key")) > 0.33
    assert (
        busiest_task_share(salted_join(one_third_hot, lookup_df, ["key"], "inner"))
        < 0.1
    )


def test_running_aggregate_distributes_large_group_across_tasks(one_third_hot):
    running_sum_df = OrderedGroups(one_third_hot, ["key"], ["id"]).running(
        one_third_hot, sum=RunningAggregate("sum", "id", "through")
    )
    assert busiest_task_share(running_sum_df.filter(col("sum") >= 0)) < 0.1
