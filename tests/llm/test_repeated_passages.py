"""Tests for the FM-index, BWT merging and the two dedup operators built on them, against brute-force search."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.fm_index import FmIndex
from millwright.llm.passages import RepeatedWindowFinder
from millwright.llm.substring_dedup import remove_earlier_passages
from millwright.llm.suffix_dedup import remove_repeated_bytes
from millwright.llm.suffixes import merge_transforms, suffix_array
from tests import helpers
from tests.helpers import LARGE_SCALE_CONF, rows
from tests.llm.corpora import (
    make_docs_df,
    apply_random_edits,
    random_text,
    with_clashing_columns,
    words,
)

SHARD_STRATEGY = st.lists(
    st.lists(st.integers(1, 3), max_size=14), min_size=1, max_size=6
)
PARAMETRIZE_SCALE = pytest.mark.parametrize(
    "shard_rows, conf", [(1024, {}), (4, LARGE_SCALE_CONF)], ids=["small", "huge"]
)


def joined(texts):
    return np.array([symbol for text in texts for symbol in (*text, 0)])


def to_spans(positions):
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [{"start": run[0][1], "end": run[-1][1] + 1} for run in runs]


def make_edge_case_texts():
    passage = random_text(1, 110)
    long_text = random_text(2, 70_000)
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a" * 400,
        "b" * 401,
        "ab " * 3000,
        "ab " * 13,
        "x " * 12,
        "x " * 12,
        "é" * 199,
        "\x00" * 450,
    ]
    texts += [
        random_text(3, 13),
        random_text(3, 13).replace(" ", " \t\n"),
        random_text(3, 13).upper(),
        random_text(4, 100) * 2,
    ]
    texts += [
        "ü" + random_text(5, 200)[:398],
        "ü" + random_text(5, 200)[:398] + "!",
        random_text(6, 200)[:399],
        random_text(6, 200)[:399],
    ]
    texts += [
        long_text,
        " ".join(long_text.split()[65_400:65_700]),
        long_text[65_000:66_500],
        passage[:300],
        passage[300:],
    ]
    texts += [
        f"{random_text(10 + seed, seed, 2)} {passage} {random_text(90 + seed, seed % 9, 2)}"
        for seed in range(40)
    ]
    texts += [
        apply_random_edits(random_text(7, 400), seed % 9, 3) for seed in range(12)
    ]
    return texts + [" ".join(rng.choices("ab", k=300)) for _ in range(10)]


@settings(deadline=None)
@given(
    SHARD_STRATEGY,
    st.lists(
        st.tuples(st.lists(st.integers(1, 5), max_size=14), st.integers(0, 6)),
        min_size=1,
    ),
)
def test_matching_statistics_return_longest_matches_in_earlier_texts(
    indexed_texts, queries
):
    texts, ranks = zip(*queries)
    actual = FmIndex(
        joined(indexed_texts), np.arange(len(indexed_texts))
    ).matching_statistics(joined(texts), np.array(ranks))

    def longest_match_length(text, rank):
        return sum(
            any(
                bytes(text[: end + 1]) in bytes(earlier)
                for earlier in indexed_texts[:rank]
            )
            for end in range(len(text))
        )

    assert list(actual) == [
        longest_match_length(text[start:], rank)
        for text, rank in queries
        for start in range(len(text) + 1)
    ]


@settings(deadline=None)
@given(st.lists(SHARD_STRATEGY, min_size=1, max_size=4), st.integers(1, 11))
def test_merge_transforms_returns_sorted_order_and_lcp_bounds(shards, depth):
    transforms, prefixes = [], []
    for symbols in map(joined, shards):
        suffix_order = suffix_array(symbols)
        transforms.append(symbols[suffix_order - 1])
        prefixes += [
            bytes(symbols[start:].tolist()).split(b"\0")[0][:depth]
            for start in suffix_order
        ]
    interleave, lcp_bounds = merge_transforms(transforms, depth)
    merged = [prefixes[row] for row in interleave]
    assert merged == sorted(prefixes)
    for lcp_bound, pair in zip(lcp_bounds, zip(merged, merged[1:]), strict=True):
        exact_lcp = len(os.path.commonprefix(pair))
        assert exact_lcp / 2 <= lcp_bound <= exact_lcp and (lcp_bound == depth) == (
            exact_lcp == depth
        )


@PARAMETRIZE_SCALE
def test_removes_passages_seen_in_earlier_documents(spark, shard_rows, conf):
    texts = make_edge_case_texts()
    seen = set()
    expected = []
    for doc_id, tokens in enumerate(map(words, texts)):
        windows = [
            tuple(tokens[start : start + 13]) for start in range(len(tokens) - 12)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(13)
        }
        kept_text = " ".join(
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                len(removed_positions),
                to_spans(removed_positions),
                kept_text,
            )
        )
        seen.update(windows)
    with helpers.settings(spark, conf):
        actual_df = remove_earlier_passages(
            with_clashing_columns(make_docs_df(spark, texts)), shard_rows=shard_rows
        )
        assert rows(actual_df) == expected


@PARAMETRIZE_SCALE
def test_removes_repeated_byte_sequences(spark, shard_rows, conf):
    texts, expected = make_edge_case_texts(), []
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + 400]
        for text in encoded
        for start in range(len(text) - 399)
    )
    for doc_id, text in enumerate(encoded):
        starts = [
            start
            for start in range(len(text) - 399)
            if counts[text[start : start + 400]] > 1
        ]
        removed_positions = set().union(
            *(range(start, start + 400) for start in starts)
        )
        kept_bytes = bytes(
            byte
            for position, byte in enumerate(text)
            if position not in removed_positions
        )
        expected.append(
            (
                doc_id,
                len(text),
                len(removed_positions),
                to_spans(removed_positions),
                kept_bytes,
            )
        )
    with helpers.settings(spark, conf):
        actual_df = remove_repeated_bytes(
            with_clashing_columns(make_docs_df(spark, texts)), shard_rows=shard_rows
        )
        assert rows(actual_df) == expected


def test_repetitive_text_does_not_cause_shard_skew(spark, monkeypatch):
    original_cut = RepeatedWindowFinder.cut
    max_anchor_counts = []

    def spy_cut(finder, texts, materialize):
        passages_df = original_cut(finder, texts, materialize)
        max_anchor_counts.append(
            passages_df.groupBy("anchor").count().agg({"count": "max"}).first()[0]
        )
        return passages_df

    monkeypatch.setattr(RepeatedWindowFinder, "cut", spy_cut)
    actual_df = remove_earlier_passages(
        make_docs_df(spark, ["a b c " * 50_000, "x " + "b c a " * 20_000 + "y"]),
        shard_rows=4,
    )
    assert rows(actual_df, "doc_id", "n_removed") == [(0, 0), (1, 60_000)]
    assert len(max_anchor_counts) > 1 and max(max_anchor_counts) < 30


def test_handles_null_ids_and_duplicate_rows(spark):
    docs_df = make_docs_df(
        spark, ["a b c", "a b c", "a b c", "d e f", "d e"], ids=[None, 5, 5, 5, 9]
    )
    assert rows(remove_earlier_passages(docs_df, window=2), "doc_id", "kept_text") == [
        (None, ""),
        (5, "a b c"),
        (5, "a b c"),
        (5, "d e f"),
        (9, ""),
    ]
    actual_df = remove_repeated_bytes(docs_df, length=3)
    assert rows(actual_df, "doc_id", "kept_bytes") == [
        (None, b""),
        (5, b""),
        (5, b""),
        (5, b" f"),
        (9, b""),
    ]


def test_handles_empty_input(spark):
    assert (
        rows(remove_earlier_passages(make_docs_df(spark, [])))
        == rows(remove_repeated_bytes(make_docs_df(spark, [])))
        == []
    )
