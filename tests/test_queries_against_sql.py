"""Tests comparing every built-in query expressible in SQL with its DuckDB result, row by row."""

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from millwright.plans import deliveries_sql, drift_sql, evaluation_sql, registry_sql
from millwright.plans.catalog import QUERIES
from tests.awkward import write_edge_case_tables
from tests.helpers import LARGE_SCALE_CONF, assert_matches_sql, settings, started


def _get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


# Query name -> (reference SQL, columns excluded because the SQL does not specify them, tolerance).
CASES = {
    name: (_get_reference_sql(name), [], 1e-9)
    for name in QUERIES
    if _get_reference_sql(name)
} | {
    "dataset_manifest": (deliveries_sql.FILE_DIGESTS, ["dataset_version"], 0),
    "partition_dataset": (deliveries_sql.WELL_FORMED_LINES, ["split_name"], 0),
    "ensure_experiments": (registry_sql.EXPERIMENT_LISTING, ["experiment_id"], 0),
    "roc_auc_approx": (evaluation_sql.EXACT_DAILY_AUC, [], 0.005),
    "drift_distance_approx": (drift_sql.EXACT_SENSOR_DISTANCES, ["drifted"], 0.01),
}


def check(spark, name, data_dir):
    sql, excluded_columns, tolerance = CASES[name]
    assert_matches_sql(
        QUERIES[name](spark, data_dir).drop(*excluded_columns), sql, data_dir, tolerance
    )


def start_checks(request, spark, data_dir):
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    return started(
        {name: partial(check, spark, name, data_dir) for name in query_names}
    )


@pytest.fixture(scope="module")
def sample_checks(request, spark, small_tables):
    with start_checks(request, spark, small_tables) as checks:
        yield checks


@pytest.fixture(scope="module")
def awkward_checks(request, spark, tiny_tables, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    session = spark.newSession()
    write_edge_case_tables(tiny_tables, data_dir)
    stress_conf = LARGE_SCALE_CONF | {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.files.maxPartitionBytes": "24k",
    }
    with settings(session, stress_conf), start_checks(
        request, session, data_dir
    ) as checks:
        yield checks


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql_on_sample_tables(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql_on_edge_cases_with_large_scale_conf_and_non_utc_timezone(
    awkward_checks, name
):
    awkward_checks[name].result()
