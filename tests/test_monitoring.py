"""Tests for drift metrics against a brute-force NumPy reference, and for the jobs that publish them and raise alarms."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from millwright.operators.summaries import estimate_drift, summarize
from millwright.plans import drift as queries
from millwright.sources.tables import read_table
from tests.helpers import at, make_df, make_reading, rows, table

RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "normal": RNG.normal(300, 2, 3_000),
    "shifted": RNG.normal(300.5, 3, 2_000),
    "steps": RNG.integers(298, 303, 2_500).astype(float),
    "outliers": np.append(RNG.normal(300, 2, 2_000), [-5e4, 25.0, 1e6]),
    "constant": np.full(40, 300.0),
    "single": np.array([301.0]),
}


def brute_force_distances(reference, current):
    """Return the Wasserstein distance (in reference standard deviations) and the Kolmogorov-Smirnov distance."""
    grid = np.unique(np.concatenate([reference, current]))
    reference_cdf, current_cdf = (
        np.searchsorted(np.sort(sample), grid, "right") / len(sample)
        for sample in (reference, current)
    )
    cdf_diff = np.abs(reference_cdf - current_cdf)
    return (cdf_diff[:-1] * np.diff(grid)).sum() / max(
        reference.std(), 0.001
    ), cdf_diff.max()


def make_numeric_df(spark, **groups):
    records = [
        (name, x)
        for name, values in groups.items()
        for x in [*values, None, math.nan, math.inf]
    ]
    return make_df(spark, "name string, x double", *records)


def make_varied_readings_df(spark, count=60, **overrides):
    records = [
        make_reading(i, torque_nm=30.0 + i, air_temperature_k=300 + i / 10) | overrides
        for i in range(count)
    ]
    return table(spark, "sensor_readings", records)


@pytest.mark.parametrize("shape", ["normal", "steps", "outliers", "constant"])
def test_summary_drift_estimates_are_within_tolerance_for_any_distribution(
    spark, shape
):
    reference_df = make_numeric_df(spark, reference=DISTRIBUTIONS[shape]).select(
        *(col("x").alias(name) for name in DISTRIBUTIONS)
    )
    current_df = make_numeric_df(spark, **DISTRIBUTIONS).withColumns(
        {name: when(col("name") == name, col("x")) for name in DISTRIBUTIONS}
    )
    estimates = estimate_drift(
        summarize(reference_df, list(DISTRIBUTIONS)), current_df
    ).collect()
    assert len(estimates) == len(DISTRIBUTIONS)
    for row in estimates:
        wasserstein, ks = brute_force_distances(
            DISTRIBUTIONS[shape], DISTRIBUTIONS[row.column_name]
        )
        assert (row.reference_count, row.current_count) == (
            len(DISTRIBUTIONS[shape]),
            len(DISTRIBUTIONS[row.column_name]),
        )
        assert row.wasserstein_estimate == pytest.approx(
            wasserstein, rel=0.01, abs=0.005
        )
        assert row.ks_estimate == pytest.approx(ks, abs=0.005)


def test_machine_report_matches_individual_drift_tests(spark, small_tables):
    def collect_by_key(query, column=None):
        result_rows = query(spark, small_tables).collect()
        return {(row.machine_id, column or row.column_name): row for row in result_rows}

    report = collect_by_key(queries.drift_report_per_machine)
    choices = collect_by_key(queries.drift_test_choice)
    proportion_results = collect_by_key(queries.drift_proportion_per_machine)
    results_by_test = {
        "ks": collect_by_key(queries.drift_ks_per_machine),
        "chi_square": collect_by_key(
            queries.drift_chi_square_per_machine, "product_type"
        ),
        "z": {
            key: row
            for key, row in proportion_results.items()
            if key[1] != "machine_failure"
        },
    }
    assert {key: row.test_name for key, row in report.items()} == {
        key: row.test_name for key, row in choices.items()
    }
    assert {row.test_name for row in report.values()} == {
        *results_by_test,
        "wasserstein",
        "jensen_shannon",
    }
    for key, row in report.items():
        if expected := results_by_test.get(row.test_name, {}).get(key):
            assert (row.p_value, row.drifted) == (
                pytest.approx(expected.p_value),
                expected.drifted,
            )
        elif row.test_name not in results_by_test:
            assert (row.p_value, row.drifted) == (None, row.statistic >= 0.1)
        drift_share = np.mean(
            [
                other.drifted
                for (machine_id, _), other in report.items()
                if machine_id == row.machine_id
            ]
        )
        assert (row.drift_share, row.alarm) == (
            pytest.approx(drift_share),
            drift_share > 0.3,
        )


def test_unbiased_split_raises_no_alarm(spark, small_tables):
    report_pdf = queries.drift_between_sets(spark, small_tables).toPandas()
    assert (
        len(report_pdf) == 12
        and not report_pdf.alarm.any()
        and not report_pdf.drifted.any()
    )


def make_alarm_inputs(spark, daily_values, periods):
    metric = {"metric_namespace": "Plant", "metric_name": "DriftScore"}
    rule = {
        **metric,
        "statistic": "Maximum",
        "period_s": 86_400,
        "evaluation_periods": periods,
        "threshold": 0.3,
    }
    invalid_overrides = [
        {"period_s": 0},
        {"evaluation_periods": 0},
        {"threshold": math.nan},
        {"statistic": "Sum"},
    ]
    rules = [
        rule | overrides | {"alarm_name": f"rule {i}"}
        for i, overrides in enumerate([{}, *invalid_overrides])
    ]
    points = [
        metric | {"point_ts": at(days=day), "metric_value": value}
        for day, value in daily_values.items()
    ]
    return table(spark, "alarm_rules", rules), table(spark, "metric_points", points)
