"""Tests for near-duplicate detection against brute-force pairwise Jaccard similarity."""

from itertools import combinations

import numpy as np
import pytest

from millwright.llm.near_dedup import drop_near_duplicates, near_duplicates
from millwright.llm.sketches import SimilarityRule, intersection_sizes
from tests.helpers import LARGE_SCALE_CONF, rows, settings
from tests.llm.corpora import (
    make_docs_df,
    apply_random_edits,
    ascii_lowercase,
    random_text,
    smallest_reachable,
    with_clashing_columns,
    words,
)


def brute_force_near_dedup(texts, threshold_percent):
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}
        for tokens in (words(ascii_lowercase(t)) for t in texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    roots = smallest_reachable(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def make_edge_case_texts():
    base_text = random_text(1, 150)
    shared_passage = random_text(2, 90)
    long_text = random_text(3, 60_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "Two words",
        "two\x0bWORDS",
        "two words",
        "É b",
        "é b",
        "x " * 9,
        "x " * 5,
    ]
    texts += [
        random_text(4, 24),
        random_text(4, 21),
        random_text(5, 104),
        random_text(5, 88),
        long_text,
        apply_random_edits(long_text, 0, 300),
    ]
    texts += [apply_random_edits(base_text, seed, 1 + seed % 3) for seed in range(70)]
    texts += [
        f"{random_text(100 + seed, 3 + seed)} {shared_passage}" for seed in range(40)
    ]
    sliding_window_tokens = random_text(6, 700).split()
    texts += [
        " ".join(sliding_window_tokens[start : start + 300])
        for start in range(380, -1, -20)
    ]
    return texts + [random_text(200 + seed % 25, 40) for seed in range(30)]


@pytest.mark.parametrize(
    "cell_rows, conf", [(256, {}), (6, LARGE_SCALE_CONF)], ids=["small", "huge"]
)
def test_duplicate_groups_match_brute_force(spark, cell_rows, conf):
    texts = make_edge_case_texts()
    with settings(spark, conf):
        result_df = near_duplicates(
            with_clashing_columns(make_docs_df(spark, texts)),
            SimilarityRule(0.85),
            cell_rows,
        )
    assert rows(result_df) == brute_force_near_dedup(texts, 85)


def test_null_ids_are_singletons_and_rows_with_same_id_share_a_group(spark):
    text_a = random_text(1, 200)
    text_b = random_text(2, 200)
    texts = [
        text_a,
        text_a,
        text_a,
        apply_random_edits(text_a, 1, 1),
        text_b,
        apply_random_edits(text_b, 1, 1),
        None,
        None,
    ]
    corpus_df = with_clashing_columns(
        make_docs_df(spark, texts, ids=[None, 1, 1, 2, 2, 3, 4, 5])
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert rows(deduplicated_df, "doc_id") == [(None,), (1,), (1,), (4,), (5,)]


def test_handles_empty_input(spark):
    assert rows(drop_near_duplicates(make_docs_df(spark, []))) == []


def test_jaccard_estimates_are_close_and_intersection_sizes_are_exact():
    rule = SimilarityRule()
    text = random_text(1, 9000)
    shingle_sets = [
        rule.shingles(apply_random_edits(text, num_edits, num_edits).encode())
        for num_edits in (0, 50, 200, 800, 5000)
    ]
    intersections = np.array(
        [[len(np.intersect1d(a, b)) for b in shingle_sets] for a in shingle_sets]
    )
    sizes = np.diag(intersections)
    sketches = [shingles[: rule.sketch_size] for shingles in shingle_sets]
    assert (intersection_sizes(shingle_sets, shingle_sets) == intersections).all()
    assert (
        np.abs(
            rule.estimates(sketches, sketches)
            - intersections / (np.add.outer(sizes, sizes) - intersections)
        ).max()
        < 0.15
    )
