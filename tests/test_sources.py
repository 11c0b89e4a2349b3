"""Tests for stored tables, file formats and the shared directory."""

import hashlib
import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, timestamp_seconds, when

from millwright.errors import ConcurrentWriteError, InputError
from millwright.jobs.manifests import build_manifest
from millwright.session import materialize, get_shared_dir, new_work_dir
from millwright.sources import stored
from millwright.sources.deliveries import (
    read_csv_lines,
    read_deliveries,
    read_new_csv_lines,
)
from millwright.sources.readings import load_readings, save_readings
from millwright.sources.stored import Request, StoredTable, last_write_wins
from millwright.sources.streams import from_kafka
from tests.helpers import (
    assert_rows_equal,
    make_df,
    make_reading,
    rows,
    settings,
    table,
)


def make_key_value_df(spark, *values):
    return make_df(spark, "key int, value string", *values)


@pytest.fixture
def keyed(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table", last_write_wins("key"))


def test_upsert_replaces_by_key_and_keeps_earlier_versions_readable(spark, keyed):
    keyed.append(make_key_value_df(spark, (1, "a"), (2, "b")))
    snapshot_df = keyed.read()
    keyed.append(make_key_value_df(spark, (2, None), (3, "c")))
    assert rows(keyed.read()) == [(1, "a"), (2, None), (3, "c")]
    assert rows(snapshot_df) == rows(keyed.read(1)) == [(1, "a"), (2, "b")]


def test_failed_write_leaves_table_unchanged(spark, keyed):
    keyed.append(make_key_value_df(spark, (1, "a")))
    failing_col = when(col("id") < 99, "fine").otherwise(
        raise_error(lit("made-up failure"))
    )
    with pytest.raises(Exception, match="made-up failure"):
        keyed.append(
            spark.range(100).select(
                col("id").cast("int").alias("key"), failing_col.alias("value")
            )
        )
    assert (keyed.version, rows(keyed.read())) == (1, [(1, "a")])


def test_write_requests_are_idempotent(spark, tmp_path):
    log = StoredTable(spark, tmp_path / "log")
    for sequence in (0, 0, 1, 0):
        log.append(
            make_key_value_df(spark, (sequence, "x")), Request("batches", sequence)
        )
    assert rows(log.read()) == [(0, "x"), (1, "x")]


def test_concurrent_write_to_same_version_is_rejected(spark, keyed):
    keyed.append(make_key_value_df(spark, (1, "first")), onto=0)
    with pytest.raises(ConcurrentWriteError):
        keyed.append(make_key_value_df(spark, (1, "second")), onto=0)
    assert rows(keyed.read()) == [(1, "first")]
    assert [entry.name for entry in Path(keyed.path).iterdir()] == ["commit=000000001"]


def test_upserts_are_compacted_into_one_commit(spark, keyed, monkeypatch):
    monkeypatch.setattr(stored, "FOLD_AFTER", 3)
    for step in range(4):
        keyed.append(
            make_key_value_df(spark, (0, str(step)), (step + 1, "x")),
            Request("steps", step),
        )
    assert len({Path(path).parent for path in keyed.read().inputFiles()}) == 1
    assert rows(keyed.read()) == [(0, "3"), (1, "x"), (2, "x"), (3, "x"), (4, "x")]
    assert keyed.has_applied(Request("steps", 3))


def test_append_only_table_reads_compacted_files_but_hides_them_from_streams(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "FOLD_AFTER", 3)
    log = StoredTable(spark, tmp_path / "log")
    for step in range(13):
        log.append(make_key_value_df(spark, (step, "x")))
    assert len(log.read().inputFiles()) == 3
    assert (
        rows(log.read(), "key")
        == rows(spark.read.parquet(log.path), "key")
        == [(step,) for step in range(13)]
    )
    assert rows(log.read(8), "key") == [(step,) for step in range(8)]


def test_large_csv_is_read_in_multiple_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "UDI,Type\n" + "".join(f"{udi},L\n" for udi in range(5000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        loaded_df = load_readings(spark, tmp_path / "large.csv")
        assert loaded_df.rdd.getNumPartitions() > 5 and rows(loaded_df) == [
            (udi, "L") for udi in range(5000)
        ]


def test_manifest_hashes_multi_block_files_and_handles_special_file_names(
    spark, tmp_path
):
    contents = {"a b%20.csv.gz": bytes(range(256)) * 10_000, "small#1.csv": b"x"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected = sorted(
        (len(content), hashlib.md5(content).hexdigest())
        for content in contents.values()
    )
    assert rows(build_manifest(spark, tmp_path), "size_bytes", "file_md5") == expected


def test_all_new_csv_files_are_read_in_batches(spark, tmp_path):
    for i in range(6):
        (tmp_path / f"{i}.csv").write_text(f"{i}\n")
    ingested_df = (
        read_csv_lines(spark, tmp_path).filter("line_text = '0'").select("file_id")
    )
    batches = [
        rows(df, "line_text")
        for df in read_new_csv_lines(spark, tmp_path, ingested_df, files_at_once=2)
    ]
    assert list(map(len, batches)) == [2, 2, 1] and sorted(sum(batches, [])) == [
        (str(i),) for i in range(1, 6)
    ]


def test_reading_unwritten_table_raises_input_error(keyed):
    with pytest.raises(InputError, match="Nothing has been stored"):
        keyed.read()


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_readings_round_trip(spark, tmp_path, suffix):
    grades = [
        " L ",
        "Ｍ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        '\\"',
        "#1",
        "null",
        "\t",
        '""',
        None,
    ]
    torques = [math.nan, math.inf, -math.inf, 1e-9, 1.2345678901234567e20, None]
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    edge_cases = [
        make_reading(i, product_type=grade, recorded_at=timestamp)
        for i, grade in enumerate(grades)
    ]
    edge_cases += [
        make_reading(100 + i, torque_nm=torque, recorded_at=None)
        for i, torque in enumerate(torques)
    ]
    readings_df = table(spark, "sensor_readings", edge_cases)
    path = tmp_path / f"readings.{suffix}"
    save_readings(readings_df, path)
    assert load_readings(spark, path).dtypes == readings_df.dtypes
    assert_rows_equal(rows(load_readings(spark, path)), rows(readings_df), tolerance=0)


def test_standard_and_cleaned_headers_map_to_schema_column_names(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "UDI,Torque_Nm,Machine failure,Machine_failure,v1.note\n7,1.5,1,0,x\nshort\n"
    )
    loaded_df = load_readings(spark, tmp_path / "one.csv")
    assert loaded_df.first().asDict() == {
        "udi": 7,
        "torque_nm": 1.5,
        "machine_failure": 1,
        "v1.note": "x",
    }
    delivery_rows = rows(
        read_deliveries(spark, tmp_path), "line_no", "udi", "reject_reason", "line_text"
    )
    assert delivery_rows == [
        (2, 7, None, "7,1.5,1,0,x"),
        (3, None, "field_count", "short"),
    ]


def test_unsupported_extensions_and_missing_files_raise_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="must end in .csv or .parquet"):
        load_readings(spark, tmp_path / "readings.json")
    with pytest.raises(InputError, match="not found"):
        load_readings(spark, tmp_path / "readings.csv")
    with pytest.raises(InputError, match="No CSV files"):
        read_csv_lines(spark, tmp_path)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, at_any_size):
    files = {
        "long.csv": [f"line {i}" if i % 50 else "" for i in range(1, 3001)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
    (tmp_path / "notes.txt").write_text("not a delivery")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        actual = rows(
            read_csv_lines(spark, tmp_path), "file_name", "line_no", "line_text"
        )
    assert actual == [
        (name, i, line)
        for name, lines in files.items()
        for i, line in enumerate(lines, 1)
    ]


def test_kafka_messages_are_converted_to_stream_records(spark):
    schema = "partition int, offset bigint, key binary, value binary"
    messages_df = make_df(spark, schema, (0, 5, b"7", b"{}"), (1, 5, None, None))
    records_df = from_kafka(
        messages_df.withColumn("timestamp", timestamp_seconds(lit(60)))
    )
    arrived_at = datetime(1970, 1, 1, 0, 1)
    assert rows(records_df) == [
        (5, "7", arrived_at, "e30="),
        (2**48 + 5, "", arrived_at, ""),
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    assert get_shared_dir(spark) == checkpoint_dir
    assert new_work_dir(spark, "job").startswith(f"{checkpoint_dir}/job-")
    assert materialized_df.count() == 3 and any(
        Path(checkpoint_dir).glob("*/rdd-*/part-*")
    )
