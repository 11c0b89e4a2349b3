"""Tests for the built-in corpus queries and the corpus pipeline on the sample tables."""

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from millwright.errors import InputError
from millwright.llm import queries, queries_sql
from millwright.sources.tables import table_path
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpora import (
    make_docs_df,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.minhash_near_dedup, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.exact_dedup, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.substring_dedup, queries_sql.WORDS_SEEN_EARLIER),
    ],
    ids=["near", "exact", "substring"],
)
def test_queries_match_reference_sql(spark, small_tables, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(small_tables, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(sql)
        actual_df = query(spark, small_tables)
        assert actual_df.columns == expected.columns
        assert_rows_equal(rows(actual_df), expected.fetchall())


def test_suffix_dedup_uses_400_byte_threshold_regardless_of_word_count(spark, tmp_path):
    # Synthetic data: two passages of over 50 words, each shared by two documents, plus one document with no repeats.
    short = random_text(1, 100)[:399]
    long = random_text(2, 100)[:400]
    texts = [
        f"<{short}>",
        f"({short})",
        f"<{long}>",
        f"({long})",
        random_text(3, 100)[:450],
    ]
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = rows(
        queries.suffix_dedup(spark, str(tmp_path)),
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
    )
    assert len(short.split()) > 50
    assert actual == [
        (0, 401, 0, 0),
        (1, 401, 0, 0),
        (2, 402, 400, 1),
        (3, 402, 400, 1),
        (4, 450, 0, 0),
    ]


def test_language_id_held_out_accuracy(spark, small_tables):
    predictions = (
        queries.language_id(spark, small_tables)
        .join(queries.read(spark, small_tables), "doc_id")
        .toPandas()
    )
    assert 0.2 < predictions.held_out.mean() < 0.3
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.97


def test_toxicity_held_out_accuracy(spark, small_tables):
    labels_df = queries.read(spark, small_tables, "labels")
    predictions = (
        queries.toxicity_scores(spark, small_tables)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (predictions.predicted == predictions.toxic).mean() >= 0.95


def test_pipeline_cleans_mixes_and_encodes(spark, small_tables, tmp_path):
    encoded = (
        corpus_pipeline.run(spark, small_tables, tmp_path).drop("piece_ids").toPandas()
    )
    stages = [
        spark.read.parquet(str(tmp_path / name)).toPandas()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    clean, exact_deduped, near_deduped, mixed = stages
    original, labels = (
        queries.read(spark, small_tables, name).toPandas()
        for name in ("documents", "labels")
    )
    assert all(list(stage.columns) == list(original.columns) for stage in stages)
    assert (labels.doc_id.isin(clean.doc_id) == (labels.toxic == 0)).mean() >= 0.98
    assert (
        set(mixed.doc_id)
        <= set(near_deduped.doc_id)
        < set(exact_deduped.doc_id)
        < set(clean.doc_id)
    )
    assert exact_deduped.text.is_unique and mixed.doc_id.value_counts().max() == 2
    word_counts = [
        stage.text.str.split().str.len().sum() for stage in (mixed, near_deduped)
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], rel=0.02)
    assert set(encoded.doc_id) == set(mixed.doc_id) and encoded.lossless.all()
    ordered_mix = pd.concat(
        map(pd.read_parquet, sorted((tmp_path / "mix_sources").glob("part-*")))
    )
    first_samples = encoded[encoded.sample_no == 0].sort_values("position")
    assert list(zip(first_samples.position, first_samples.doc_id)) == list(
        enumerate(ordered_mix.doc_id)
    )


def test_interrupted_pipeline_resumes_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "output")
    calls = []
    for name in ("documents", "labels"):
        make_docs_df(spark, ["a", "b"]).write.parquet(f"{input_dir}/{name}.parquet")

    def filter_stage(spark, df, tables_dir):
        calls.append("first")
        return df.where("text = 'b'")

    def fail_once_stage(spark, df, tables_dir):
        calls.append("second")
        if calls.count("second") == 1:
            raise RuntimeError("interrupted")
        return df

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_stage), ("second", fail_once_stage)],
    )
    with pytest.raises(RuntimeError, match="interrupted"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    assert rows(corpus_pipeline.run(spark, input_dir, output_dir), "text") == [("b",)]
    assert calls == ["first", "second", "second"]
    make_docs_df(spark, ["c"]).write.parquet(
        f"{input_dir}/documents.parquet", mode="append"
    )
    with pytest.raises(InputError, match="other input"):
        corpus_pipeline.run(spark, input_dir, output_dir)


def test_stages_handle_null_empty_and_duplicate_rows(spark, tiny_tables):
    text = random_text(1, 300)
    texts = [None, "", text, text, text.upper(), apply_random_edits(text, 1, 1), "w1"]
    ids = [1, 2, 3, 3, 4, 5, None]
    df, ids_per_stage = with_clashing_columns(make_docs_df(spark, texts, ids)), []
    columns = df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = stage(spark, df, tiny_tables).checkpoint()
        ids_per_stage.append({doc_id for (doc_id,) in rows(df, "doc_id")})
    assert ids_per_stage == [
        set(ids),
        {None, 2, 4, 5},
        {None, 2, 4},
        {None, 4},
        {None, 4},
    ]
