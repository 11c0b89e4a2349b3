"""Tests for token counts against the tokenizer libraries, and for cache reuse."""

import os
from contextlib import contextmanager

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millwright.errors import InputError
from millwright.llm.queries import resolve_piece_model_path
from millwright.llm.scratch import scratch_tables
from millwright.llm.token_counts import count_tokens
from millwright.sources.stored import StoredTable
from tests.helpers import sort_rows, rows
from tests.llm.corpora import make_docs_df, random_text, with_clashing_columns

TEXTS = [
    None,
    "",
    " ",
    "a  b\n",
    "A  b\n",
    "<s>hi</s><|endoftext|>",
    "日本語 🙂\x00",
    random_text(1, 50_000),
    *["hot"] * 20,
]


def test_counts_match_tokenizer_with_null_and_duplicate_ids(
    spark, tmp_path, at_any_size
):
    ids = [None, None, 1, 1, 2, 3, 4, 5, *[6] * 20]
    processor = SentencePieceProcessor(model_file=resolve_piece_model_path())
    actual_df = count_tokens(
        with_clashing_columns(make_docs_df(spark, TEXTS, ids)),
        resolve_piece_model_path(),
        tmp_path,
    )
    texts = [text or "" for text in TEXTS]
    assert rows(actual_df) == sort_rows(
        (doc_id, len(text.encode()), len(processor.encode(text)))
        for doc_id, text in zip(ids, texts)
    )
    assert StoredTable(spark, tmp_path).read().count() == len(set(texts))


def test_encodes_only_cache_misses_and_caches_per_tokenizer(spark, tmp_path):
    cache = StoredTable(spark, tmp_path)
    count_tokens(
        make_docs_df(spark, ["old", "old"]), resolve_piece_model_path(), tmp_path
    )
    cache.replace(cache.read().selectExpr("tokenizer", "digest", "99L AS n_tokens"))
    assert rows(
        count_tokens(
            make_docs_df(spark, ["old", "new"]), resolve_piece_model_path(), tmp_path
        )
    ) == [(0, 3, 99), (1, 3, 1)]
    version = cache.version
    assert rows(
        count_tokens(make_docs_df(spark, ["new"]), resolve_piece_model_path(), tmp_path)
    ) == [(0, 3, 1)]
    assert (cache.version, cache.read().count()) == (version, 2)
    bpe_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["old", *TEXTS[1:8]]
    expected = map(
        len, Tokenizer.from_file(bpe_path).encode_batch(texts, add_special_tokens=False)
    )
    assert rows(
        count_tokens(make_docs_df(spark, texts), bpe_path, tmp_path),
        "doc_id",
        "n_tokens",
    ) == list(enumerate(expected))


def test_small_batch_does_not_materialize_large_cache(
    spark, tmp_path, monkeypatch, at_any_size
):
    cache = StoredTable(spark, tmp_path)
    row_counts = []
    count_tokens(make_docs_df(spark, ["old"]), resolve_piece_model_path(), tmp_path)
    filler_df = cache.read().selectExpr("tokenizer", "explode(sequence(1, 5000)) AS n")
    cache.append(
        cache.read().union(
            filler_df.selectExpr("tokenizer", "unhex(sha2(string(n), 256))", "99L")
        )
    )

    @contextmanager
    def spy_scratch_tables(session):
        def record_row_count(df):
            row_counts.append(df.count())
            return df

        with scratch_tables(session) as materialize:
            yield lambda df: record_row_count(materialize(df))

    monkeypatch.setattr(
        "millwright.llm.token_counts.scratch_tables", spy_scratch_tables
    )
    actual_df = count_tokens(
        make_docs_df(spark, ["old", "new", "7"]), resolve_piece_model_path(), tmp_path
    )
    assert (
        rows(actual_df) == [(0, 3, 1), (1, 3, 1), (2, 1, 99)] and max(row_counts) == 3
    )


def test_handles_empty_input_and_rejects_unknown_tokenizer(spark, tmp_path):
    assert (
        rows(
            count_tokens(make_docs_df(spark, []), resolve_piece_model_path(), tmp_path)
        )
        == []
    )
    with pytest.raises(InputError):
        count_tokens(make_docs_df(spark, []), "ranks.txt", tmp_path)
