"""Tests for batching, Bloom filters, scratch tables and connected components."""

import random
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from millwright.errors import InputError
from millwright.llm.batches import batch_by_key
from millwright.llm.bloom import build_filter
from millwright.llm.components import EDGE_SCHEMA, connected_components
from millwright.llm.corpus import sparse_join, select_texts
from millwright.llm.scratch import scratch_tables
from millwright.session import BROADCAST_BYTES, get_shared_dir
from tests.helpers import make_df, rows, settings
from tests.llm.corpora import smallest_reachable


@hypothesis.settings(deadline=None)
@hypothesis.given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 7))
def test_batch_by_key_preserves_rows_and_never_splits_groups(
    keys, input_batch_size, target_batch_size
):
    input_batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        input_batch_size
    )
    actual = [
        batch["key"].to_pylist()
        for batch in batch_by_key(input_batches, "key", target_batch_size)
    ]
    assert sum(actual, []) == sorted(keys)
    assert all(
        batch[-1] != next_batch[0] and len(batch) >= target_batch_size
        for batch, next_batch in zip(actual, actual[1:])
    )
    assert all(batch.index(batch[-1]) < target_batch_size for batch in actual)


@pytest.mark.parametrize("most_bytes, false_hits", [(1 << 20, 0.05), (512, 1.0)])
def test_bloom_filter_detects_all_duplicates_within_size_limit(
    spark, most_bytes, false_hits
):
    keys_df = spark.range(0, 42_000, numPartitions=5).selectExpr(
        "xxhash64(id % 40000) AS key"
    )
    with settings(spark, {BROADCAST_BYTES: most_bytes}):
        bloom_filter = build_filter(keys_df, repeated_only=True)
    hits = bloom_filter.contains(keys_df.toArrow()["key"].to_numpy().view(np.uint64))
    assert hits[:2000].all() and hits[2000:40_000].mean() <= false_hits
    assert bloom_filter.segments.value[1].nbytes <= most_bytes


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(spark, as_if_huge, how):
    left_df = make_df(
        spark,
        "key long, text string",
        (None, "n"),
        (3, "again"),
        *((key, str(key)) for key in range(50)),
    )
    right_df = make_df(
        spark, "key long, note long", *((key, -key) for key in range(0, 90, 3))
    )
    assert rows(sparse_join(left_df, right_df, ["key"], how)) == rows(
        left_df.join(right_df, "key", how)
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        scratch_dir = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        ).parents[1]
        assert scratch_dir.exists() and scratch_dir.parent == Path(
            get_shared_dir(spark)
        )
    assert not scratch_dir.exists()


def test_ids_must_be_integers(spark):
    with pytest.raises(InputError, match="must hold integers"):
        select_texts(make_df(spark, "name string, text string"), "name", "text")


@pytest.mark.parametrize("links_per_task", [1000, 60])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(200, 299))]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    expected = smallest_reachable(range(400), edges)
    with scratch_tables(spark) as materialize:
        actual = rows(
            connected_components(
                make_df(spark, EDGE_SCHEMA, *edges), materialize, links_per_task
            )
        )
    assert actual == [(node, root) for node, root in expected.items() if node != root]
