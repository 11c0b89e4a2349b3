"""Tests for recovering row positions when a sorted table is read back from storage."""

from millwright.llm.stored_order import with_stored_position
from tests.helpers import rows, settings
from tests.llm.corpora import make_docs_df, random_text, with_clashing_columns


def test_positions_follow_write_order_regardless_of_read_partitioning(
    spark, tmp_path, at_any_size
):
    path = str(tmp_path / "sorted")
    docs_df = make_docs_df(spark, [random_text(seed, seed) for seed in range(900)])
    sorted_df = (
        with_clashing_columns(docs_df)
        .repartitionByRange(3, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    sorted_df.selectExpr("*", "0 AS _metadata").write.option(
        "parquet.block.size", 1024
    ).parquet(path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        stored_df = spark.read.parquet(path)
        assert [row.doc_id for row in stored_df.select("doc_id").collect()] != list(
            range(900)
        )
        assert rows(with_stored_position(stored_df, "doc_id")) == [
            (position, position) for position in range(900)
        ]


def test_part_files_are_ordered_numerically(spark, tmp_path):
    for doc_id, part_no in enumerate([20_000, 99_999, 100_000]):
        make_docs_df(spark, ["a"], ids=[doc_id]).select("doc_id").toPandas().to_parquet(
            tmp_path / f"part-{part_no}.parquet"
        )
    assert rows(with_stored_position(spark.read.parquet(str(tmp_path)), "doc_id")) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_handles_in_memory_rows_nulls_duplicates_and_empty_input(spark):
    docs_df = make_docs_df(spark, ["b", None, "b"], ids=[7, None, 7])
    assert rows(with_stored_position(docs_df, "doc_id", "text")) == [
        (None, None, 1),
        (7, "b", 0),
        (7, "b", 2),
    ]
    assert rows(with_stored_position(make_docs_df(spark, []), "doc_id")) == []
