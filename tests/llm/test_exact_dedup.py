"""Tests for exact deduplication against a dict-based reference implementation."""

import hashlib

from millwright.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.helpers import rows
from tests.llm.corpora import (
    make_docs_df,
    ascii_lowercase,
    random_text,
    with_clashing_columns,
)

TEXTS = [
    "Abc",
    "aBC",
    "abc ",
    "É",
    "é",
    None,
    "",
    "x" * 2_000_000,
    "X" * 2_000_000,
    *["hot"] * 40,
]
TEXTS += [random_text(seed % 70, 5) for seed in range(80)]


def test_duplicate_groups_match_reference(spark, at_any_size):
    ids_by_text = {}
    for doc_id, text in enumerate(TEXTS):
        ids_by_text.setdefault(ascii_lowercase(text), []).append(doc_id)
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    corpus_df = with_clashing_columns(make_docs_df(spark, TEXTS)).repartition(3)
    assert rows(exact_duplicates(corpus_df)) == sorted(expected)
    assert rows(drop_exact_duplicates(corpus_df)) == rows(
        corpus_df.filter(corpus_df.doc_id.isin([row[1] for row in expected]))
    )


def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark):
    corpus_df = make_docs_df(
        spark, ["a", "a", "A", "b", "b"], ids=[7, 7, None, None, None]
    )
    assert rows(exact_duplicates(corpus_df).drop("text_sha256")) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 7, 3, False),
        (7, 7, 3, False),
        (7, 7, 3, True),
    ]
    assert rows(drop_exact_duplicates(corpus_df), "doc_id", "text") == [
        (None, "b"),
        (7, "a"),
    ]


def test_handles_empty_input(spark):
    assert (
        rows(exact_duplicates(make_docs_df(spark, [])))
        == rows(drop_exact_duplicates(make_docs_df(spark, [])))
        == []
    )
