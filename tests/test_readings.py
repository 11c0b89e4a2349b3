"""Tests for profiling, validation and feature engineering of sensor readings."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from millwright.errors import InputError, ValidationError
from millwright.jobs.feature_sets import read_feature_set, write_feature_set
from millwright.jobs.validation import training_features, validate_readings
from millwright.operators import history, profiling
from millwright.operators.features import with_class_weights, with_category_codes
from millwright.plans.readings import sensor_profile_approx, split_readings_stable
from millwright.schemas import FEATURES, SENSORS
from millwright.sources.stored import StoredTable
from millwright.sources.tables import read_table
from tests.helpers import assert_rows_equal, at, make_reading, rows, table


def make_readings_df(spark, *readings):
    return table(spark, "sensor_readings", readings)


def test_unknown_grades_are_quarantined_or_fail_in_strict_mode(spark, tmp_path):
    readings_df = make_readings_df(
        spark,
        *(
            make_reading(i, product_type=grade)
            for i, grade in enumerate(["H", "l", None], 1)
        )
    )
    assert rows(training_features(readings_df, tmp_path)) == [
        (300.0, 310.0, 1500, 40.0, 10, 2, 0)
    ]
    assert rows(StoredTable(spark, tmp_path / "set_aside").read(), "udi") == [
        (2,),
        (3,),
    ]
    assert training_features(
        readings_df.drop("machine_failure"), tmp_path
    ).columns == list(FEATURES)
    with pytest.raises(ValidationError, match="other than L, M or H"):
        training_features(readings_df.where("udi <> 2"), tmp_path, strict=True)


def test_violations_are_stored_with_rule_names_before_validation_raises(
    spark, tmp_path
):
    invalid_reading = make_reading(2, torque_nm=-math.inf, tool_wear_min=-1, twf=9)
    with pytest.raises(ValidationError, match=r"not_finite \(2\)"):
        validate_readings(
            make_readings_df(spark, make_reading(1), invalid_reading, invalid_reading),
            tmp_path,
            fail_fast=True,
        )
    violated_rules = ["not_finite", "negative_sensor", "not_binary", "repeated_id"]
    assert (
        rows(StoredTable(spark, tmp_path / "violations").read(), "udi", "broken_rules")
        == [(2, violated_rules)] * 2
    )


def test_schema_mismatch_fails_validation(spark, tmp_path):
    invalid_df = make_readings_df(spark).drop("twf").withColumn("torque_nm", lit("40"))
    with pytest.raises(
        ValidationError, match="torque_nm is string, expected double; twf is missing"
    ):
        validate_readings(invalid_df, tmp_path)


def test_empty_table_produces_reports(spark, tmp_path):
    empty_df = make_readings_df(spark)
    assert (
        rows(
            validate_readings(empty_df, tmp_path, fail_fast=True),
            "checked_rows",
            "passed",
        )
        == [(0, True)] * 7
    )
    assert (
        rows(profiling.profile(empty_df), "row_count", "missing_count") == [(0, 0)] * 17
    )
    assert (
        rows(profiling.get_first_readings(empty_df))
        == rows(with_class_weights(empty_df))
        == []
    )


def test_preview_returns_distinct_readings_despite_many_duplicates(spark):
    readings_df = make_readings_df(
        spark, *[make_reading(1)] * 250, *[make_reading(4)] * 250, make_reading(9)
    )
    assert rows(profiling.get_first_readings(readings_df), "row_no", "udi") == [
        (1, 1),
        (2, 4),
        (3, 9),
    ]


def test_category_codes_follow_sort_order(spark):
    readings_df = make_readings_df(
        spark,
        *(
            make_reading(i, product_type=grade, twf=10 - i * 4)
            for i, grade in enumerate("LMH")
        )
    )
    assert rows(
        with_category_codes(readings_df), "product_type", "type_code", "twf_code"
    ) == [
        ("H", 0, 0),
        ("L", 1, 2),
        ("M", 2, 1),
    ]


def test_balanced_weight_is_one_for_single_class(spark):
    failures_df = make_readings_df(
        spark, make_reading(1, machine_failure=1), make_reading(2, machine_failure=1)
    )
    assert (
        rows(with_class_weights(failures_df), "balanced_weight", "boosting_weight")
        == [(1.0, 27.5)] * 2
    )


def test_lag_features_ignore_invalid_values_without_dropping_rows(spark):
    torques = [0.1, math.nan, 0.1, 0.1, 99.0]
    readings_df = make_readings_df(
        spark,
        *[make_reading(i, torque_nm=torque) for i, torque in enumerate(torques)] * 2
    )
    assert_rows_equal(
        rows(
            history.lag_features(readings_df),
            "udi",
            "torque_lag",
            "torque_mean",
            "torque_std",
        ),
        [
            (0, None, None, None),
            (1, 0.1, 0.1, None),
            (2, None, 0.1, None),
            (3, 0.1, 0.1, 0.0),
            (4, 0.1, 0.1, 0.0),
        ],
        tolerance=0,
    )


def test_rolling_day_window_includes_start_and_excludes_current_timestamp(
    spark, at_any_size
):
    timestamps = [
        at(hours=6),
        at(hours=30),
        at(hours=30),
        at(hours=30, microseconds=1),
        at(hours=90),
    ]
    readings = [
        make_reading(i, recorded_at=ts, tool_wear_min=9 - i)
        for i, ts in enumerate(timestamps)
    ]
    actual = rows(
        history.compute_rolling_day_features(make_readings_df(spark, *readings)),
        "udi",
        "history_count",
        "wear_max",
    )
    assert actual == [(0, 0, None), (1, 1, 9), (2, 1, 9), (3, 2, 8), (4, 0, None)]


def test_feature_set_version_depends_on_values_and_params_but_not_partitioning(
    spark, tmp_path
):
    original = write_feature_set(spark.range(50), tmp_path, ["id"], depth=10)
    assert (
        write_feature_set(
            spark.range(50).repartition(3), tmp_path, ["id"], depth=10
        ).version
        == original.version
    )
    assert (
        write_feature_set(spark.range(50), tmp_path, ["id"], depth=5).version
        != original.version
    )
    assert (
        write_feature_set(spark.range(51), tmp_path, ["id"], depth=10).version
        != original.version
    )
    reloaded = read_feature_set(spark, tmp_path, original.version)
    assert (reloaded.rows.count(), reloaded.params) == (50, {"depth": 10})
    assert read_feature_set(spark, tmp_path).rows.count() == 51
    with pytest.raises(InputError, match="no feature set of version"):
        read_feature_set(spark, tmp_path, "unknown")


def test_daily_quantile_rank_error_is_within_one_percent(spark, small_tables):
    readings_pdf = (
        read_table(spark, small_tables, "sensor_readings").toArrow().to_pandas()
    )
    readings_by_date = dict(
        list(readings_pdf.groupby(readings_pdf.recorded_at.dt.date))
    )
    profile = sensor_profile_approx(spark, small_tables).collect()
    assert len(profile) == len(readings_by_date) * len(SENSORS)
    for row in profile:
        values = readings_by_date[row.reading_date][row.column_name].to_numpy(float)
        values = values[np.isfinite(values)]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, probability in profiling.QUANTILES.items():
            assert (
                (values < row[name]).mean() - 0.01
                <= probability
                <= (values <= row[name]).mean() + 0.01
            )


def test_split_assignment_is_stable_as_table_grows(spark, tiny_tables, small_tables):
    before_df, after_df = (
        split_readings_stable(spark, data_dir)
        for data_dir in (tiny_tables, small_tables)
    )
    assert set(rows(before_df, "udi", "split_name")) < set(
        rows(after_df, "udi", "split_name")
    )
    assert (
        after_df.toPandas().copies.sum()
        == read_table(spark, small_tables, "sensor_readings").count()
    )
