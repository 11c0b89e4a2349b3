"""Tests comparing the large-dataset learners with Spark ML and exact minimisers. All readings are synthetic."""

import math
import os
import pickle
import uuid
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    pmod,
    size,
    spark_partition_id,
    xxhash64,
)
from millwright.models import cells, ensembles, growth
from millwright.models.examples import Examples, cached_examples, cached_readings
from millwright.models.fitted import VECTOR, feature_vector
from millwright.operators.features import (
    boosting_weight,
    get_distinct_labelled_readings,
)
from millwright.schemas import FEATURES, LABEL
from millwright.session import SMALL_FIT_ROWS
from tests.helpers import rows, settings


def make_synthetic_readings_df(spark, count, seed):
    rng = np.random.default_rng(seed)
    sensors = rng.normal(
        [300, 310, 1500, 40, 100], [2, 1.5, 180, 10, 30], (count, 5)
    ).round(1)
    features_pdf = pd.DataFrame(sensors, columns=FEATURES[:5]).assign(
        type_encoded=rng.integers(0, 3, count)
    )
    failure_prob = (
        0.02
        + 0.6 * (features_pdf.torque_nm > 54)
        + 0.3 * (features_pdf.tool_wear_min > 145)
    )
    labelled_pdf = features_pdf.assign(
        udi=range(count), **{LABEL: (rng.random(count) < failure_prob).astype(int)}
    )
    return spark.createDataFrame(pa.Table.from_pandas(labelled_pdf))


@pytest.fixture(scope="module")
def train(spark):
    unique_df = make_synthetic_readings_df(spark, 3000, 0)
    with cached_examples(unique_df.union(unique_df.where("udi < 500"))) as examples:
        yield examples


@pytest.fixture(scope="module")
def held(spark):
    with cached_examples(make_synthetic_readings_df(spark, 2000, 1)) as examples:
        yield examples


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(cells, "_CELLS_PER_BLOCK", 700)
    monkeypatch.setattr(cells, "_FEWEST_CELLS_PER_TASK", 1400)
    with settings(spark, {SMALL_FIT_ROWS: 0}):
        yield


@contextmanager
def jobs_run(spark):
    group_id, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)


def probabilities(model, examples):
    return [
        probability
        for _, probability in rows(model.score(examples.rows), "udi", "probability")
    ]


def test_cells_count_every_row_and_duplicates_add_no_cells(spark, train):
    bin_edges = cells.compute_bin_edges(train, (1, 1))
    cell_counts = []
    for examples in (train, Examples.of(train.rows.crossJoin(spark.range(150)))):
        with cells.cached_cells(examples, bin_edges) as blocks:
            _, labels, row_counts = (
                np.concatenate(parts, -1) for parts in zip(*blocks.values().collect())
            )
        assert (row_counts.sum(), row_counts[labels == 1].sum()) == (
            examples.count,
            examples.failures,
        )
        cell_counts.append(len(row_counts))
    assert cell_counts[0] == cell_counts[1] < train.count


@pytest.mark.parametrize(
    "criterion, depth", [("gini", 5), ("gini", 30), ("entropy", 12)]
)
def test_tree_trained_on_cells_matches_spark_ml_tree_trained_on_rows(
    train, criterion, depth
):
    weighted_df = train.rows.select(
        "*", feature_vector(FEATURES), boosting_weight().alias("weight")
    )
    estimator = DecisionTreeClassifier(
        featuresCol=VECTOR, labelCol=LABEL, weightCol="weight"
    )
    spark_ml_model = (
        estimator.setImpurity(criterion)
        .setMaxDepth(depth)
        .setMinInstancesPerNode(20)
        .fit(weighted_df)
    )
    expected = (
        spark_ml_model.transform(weighted_df).select(*FEATURES, "prediction").toArrow()
    )

    weights = (1.0, 27.5)
    bin_edges = cells.compute_bin_edges(train, weights)
    params = growth.TreeParams(
        train.count, 6, 6, depth, weights, min_rows=20, entropy=criterion == "entropy"
    )
    with cells.cached_cells(train, bin_edges) as blocks:
        cells_cls = cells.BinnedCells
        (tree,) = growth.grow_trees(
            blocks,
            params,
            [0],
            lambda tree_no, block, indices: cells_cls(*block[1]).take(indices),
        )
    bins = cells.assign_bins(expected.columns, bin_edges)
    leaves = tree.leaves(bins)
    assert (
        leaves
        == tree.descend(
            bins, np.arange(train.count), np.zeros(train.count, int), tree.depth
        )
    ).all()
    assert ((tree.value[leaves] > 0.5) == expected["prediction"].to_numpy()).all()
    assert tree.depth <= depth and np.unique(leaves, return_counts=True)[1].min() >= 20


def test_row_and_cell_partition_counts_round_up_to_multiple_of_cores(
    spark, train, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr("millwright.models.examples.MOST_ROWS_PER_TASK", 2900 // cores)
    with cached_examples(train.rows.where("udi > 9")) as examples:
        with cells.cached_cells(
            examples, cells.compute_bin_edges(examples, (1, 1))
        ) as blocks:
            assert (
                examples.rows.rdd.getNumPartitions()
                == blocks.getNumPartitions()
                == 2 * cores
            )
            assert (
                sum(row_counts.sum() for _, _, row_counts in blocks.values().collect())
                == examples.count
            )


def get_tree_arrays(model):
    return [
        [values.tolist() for values in tree[:5]]
        for part in model.classifier.parts
        for tree in part.value
    ]


@pytest.mark.parametrize("width", [1, 6, 7, 13])
def test_packed_traversal_matches_unpacked_for_any_feature_count(width):
    rng = np.random.default_rng(width)
    nodes = np.arange(255)
    split_bins = np.where(
        nodes < 127, rng.integers(0, cells.BINS, 255), cells.BINS
    ).astype(np.uint8)
    left = np.where(nodes < 127, 2 * nodes + 1, nodes).astype(np.int32)
    tree = growth.Tree(
        rng.integers(0, width, 255, np.uint16),
        split_bins,
        left,
        np.zeros(255),
        np.zeros(width),
        7,
    )
    bins = rng.integers(0, cells.BINS, (width, 20_000), np.uint8)
    node_ids = np.zeros(20_000, int)
    for _ in range(tree.depth):
        node_ids = left[node_ids] + (
            bins[tree.feature[node_ids], np.arange(len(node_ids))]
            > split_bins[node_ids]
        )
    assert (tree.walk(growth.packed(bins), 0, tree.depth + 2) == node_ids).all()


@pytest.mark.parametrize("depth, passes", [(4, 2), (5, 3), (6, 3)])
def test_boosted_tree_grows_two_levels_per_pass_and_matches_level_wise_growth(
    spark, train, monkeypatch, depth, passes
):
    weights = (1.0, 27.5)
    params = growth.TreeParams(train.count, 6, 6, depth, weights)
    residuals_fn = partial(ensembles._compute_residuals, weights)
    with cells.cached_cells(train, cells.compute_bin_edges(train, weights)) as blocks:
        initial_blocks = blocks.map(lambda block: (*block, np.zeros(len(block[1][1]))))
        with jobs_run(spark) as job_ids:
            (tree,) = growth.grow_trees(initial_blocks, params, [0], residuals_fn)
        assert len(job_ids) == passes and tree.depth == depth
        monkeypatch.setattr(growth, "_JOINT_NODES", 0)
        (level_wise_tree,) = growth.grow_trees(
            initial_blocks, params, [0], residuals_fn
        )
    assert all(map(np.array_equal, tree, level_wise_tree))


@pytest.mark.parametrize("width", [1, 8, 11])
def test_subtree_growth_matches_level_wise_growth_for_any_feature_count(
    spark, monkeypatch, width
):
    rng = np.random.default_rng(width)
    cells_cls = cells.BinnedCells
    bins = rng.integers(0, cells.BINS, (width, 80_000), np.uint8)
    labels = rng.integers(0, 2, 80_000, np.uint8)
    blocks = spark.sparkContext.parallelize(
        [(0, (bins, labels | (bins[-1] > 14), np.ones(80_000, np.uint8)))], 1
    )
    params = growth.TreeParams(80_000, width, width, 9, (1.0, 2.0), min_rows=3)
    predictions = []
    for shallow_depth in (8, 9):
        monkeypatch.setattr(growth, "_SHALLOW", shallow_depth)
        (tree,) = growth.grow_trees(
            blocks,
            params,
            [0],
            lambda tree_no, block, indices: cells_cls(*block[1]).take(indices),
        )
        predictions.append(tree.value[tree.leaves(bins)])
    assert (predictions[0] == predictions[1]).all() and tree.depth > 5


@pytest.mark.parametrize(
    "features, columns", [(FEATURES, 2), ((*FEATURES, "udi", "twice"), 3)]
)
def test_cell_shuffle_uses_packed_keys_and_preserves_blocks_and_order(
    train, monkeypatch, features, columns
):
    examples = Examples.of(
        train.rows.selectExpr("*", "2 * torque_nm AS twice"), features
    )
    bin_edges = cells.compute_bin_edges(examples, (1, 1))
    shuffled_column_counts = []
    original_cached = cells.cached
    monkeypatch.setattr(
        cells,
        "cached",
        lambda df: shuffled_column_counts.append(len(df.columns))
        or original_cached(df),
    )
    with cells.cached_cells(examples, bin_edges) as blocks:
        actual = [
            (block_no, *cell)
            for block_no, block in sorted(blocks.collect())
            for cell in np.vstack(block).T.tolist()
        ]
    bins = [
        size(F.filter(lit(edges), col(name).__gt__)).cast("byte")
        for name, edges in zip(features, bin_edges)
    ]
    keys_df = examples.rows.select(*bins, col(LABEL).cast("byte")).toDF(
        *features, LABEL
    )
    block_col = pmod(
        xxhash64(*keys_df.columns), lit(math.ceil(len(actual) / cells._CELLS_PER_BLOCK))
    )
    assert actual == sorted(
        map(tuple, keys_df.groupBy(block_col, *keys_df.columns).count().collect())
    )
    assert shuffled_column_counts == [columns]


@pytest.mark.parametrize("copied, shuffles", [("udi < 100", 1), ("true", 2)])
def test_cached_readings_deduplicates_and_matches_example_partitioning_with_minimal_shuffles(
    spark, monkeypatch, copied, shuffles
):
    monkeypatch.setattr(
        "millwright.models.examples.task_count",
        lambda count, cores, min_per_task: count // 1000,
    )
    unique_df = make_synthetic_readings_df(spark, 2500, 2).withColumn(
        "udi", nullif("udi", lit(7))
    )
    readings_df = unique_df.withColumn("torque_nm", lit(0.0)).union(
        unique_df.where(copied).withColumn("torque_nm", lit(-0.0))
    )
    with cached_examples(get_distinct_labelled_readings(readings_df)) as expected:
        expected_rows = expected.rows.select("*", spark_partition_id()).collect()
    with cached_readings(readings_df) as actual:
        assert actual.rows.select("*", spark_partition_id()).collect() == expected_rows
    assert (actual.count, actual.failures, actual.version) == (
        2500,
        expected.failures,
        expected.version,
    )
    assert (
        actual.rows.select("*")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == shuffles
    )
