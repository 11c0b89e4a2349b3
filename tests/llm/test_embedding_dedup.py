"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from millwright.llm.cells import IvfPartitioner
from millwright.llm.embedding_dedup import embedding_duplicates
from millwright.llm.scratch import scratch_tables
from tests.helpers import make_df, rows
from tests.llm.corpora import smallest_reachable, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def build_adjacency_matrix(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(vectors), dtype=bool)
    )


def table(spark, vectors, labels):
    return make_df(
        spark,
        VECTORS_SCHEMA,
        *zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )


@pytest.mark.parametrize("sample_rows", [100_000, 24], ids=["one level", "two levels"])
def test_probing_all_cells_counts_each_edge_once(spark, at_any_size, sample_rows):
    rng = np.random.default_rng(0)
    vectors = np.concatenate(
        [rng.normal(size=(150, 4)), 1 + rng.normal(0, 0.2, (100, 4)), np.ones((50, 4))]
    )
    labels = rng.integers(2, size=len(vectors))
    adjacency = build_adjacency_matrix(vectors, labels)
    roots = smallest_reachable(range(len(vectors)), list(zip(*adjacency.nonzero())))
    vectors_df = with_clashing_columns(table(spark, vectors, labels))
    options = {
        "cell_rows": 50,
        "probes": 99,
        "sample_rows": sample_rows,
        "block_rows": 16,
    }
    result_df = embedding_duplicates(vectors_df, **options, group_col="label")
    assert rows(result_df) == [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in roots.items()
    ]


@pytest.mark.parametrize(
    "cell_rows, sample_rows", [(200, 100_000), (10, 100_000), (10, 400), (10, 80)]
)
def test_recall_of_pairs_just_above_the_threshold(spark, cell_rows, sample_rows):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(2000, 64))
    vectors = np.concatenate(
        [base_vectors, base_vectors + rng.normal(0, 0.37, base_vectors.shape)]
    )
    labels = np.zeros(4000, int)
    expected = build_adjacency_matrix(vectors, labels).sum(axis=1)
    actual = embedding_duplicates(
        table(spark, vectors, labels), cell_rows=cell_rows, sample_rows=sample_rows
    )
    actual = np.array(rows(actual))[:, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum() > 1000


def test_cell_size_is_bounded_when_sample_is_too_small_for_one_level(spark):
    vectors = np.random.default_rng(2).normal(size=(6000, 8))
    key_expr = (
        "named_struct('high', xxhash64(vec_id), 'low', xxhash64(1, vec_id)) AS key"
    )
    vectors_df = table(spark, vectors, np.zeros(len(vectors), int)).selectExpr(
        key_expr, "embedding AS vector"
    )
    with scratch_tables(spark) as materialize:
        primary_cells_df = (
            IvfPartitioner(cell_rows=30, sample_rows=160)
            .place(materialize(vectors_df), materialize)
            .selectExpr("cells[0] AS cell")
        )
        cell_sizes = [
            size for (size,) in rows(primary_cells_df.groupBy("cell").count(), "count")
        ]
    assert (
        sum(cell_sizes) == len(vectors)
        and len(cell_sizes) >= 190
        and max(cell_sizes) <= 3 * 30
    )


def test_handles_invalid_vectors_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    cases = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    cases += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (None, [1.0, 1.0], 0),
        (22, [1.0, 1.0, 0.0], 0),
    ]
    cases += [(30, [1.0, 1.0], 0), (30, [1.0, 1.0], 0), (31, [1e300, 1e300], 0)]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [None, *range(14), 20, 21, 22]
    ]
    result_df = embedding_duplicates(
        make_df(spark, VECTORS_SCHEMA, *cases), group_col="label"
    )
    assert rows(result_df) == [
        *singletons,
        (30, 2, 30, True),
        (30, 2, 30, True),
        (31, 2, 30, False),
    ]


def test_handles_empty_input(spark):
    assert rows(embedding_duplicates(make_df(spark, VECTORS_SCHEMA))) == []
