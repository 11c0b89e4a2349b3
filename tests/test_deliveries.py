"""Tests for CSV ingestion, lake layers, splits, manifests and publishing. All malformed lines are synthetic."""

import base64
import hashlib
import json
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor

from millwright.errors import InputError, ValidationError
from millwright.jobs.ingest import DataLake
from millwright.jobs.manifests import has_manifest_changed, update_manifest
from millwright.jobs.partition import split_folder
from millwright.jobs.publish import Outbox
from millwright.jobs.validation import validate_files
from millwright.operators import splits
from millwright.operators.deliveries import describe_columns, infer_types, parse_lines
from millwright.operators.manifests import digest_lines, with_dataset_version
from millwright.schemas import CSV_NAMES, FEATURE_KEYS
from millwright.sources.stored import Request, StoredTable
from tests.helpers import CSV_HEADER, at, make_csv_file_rows, csv_line, rows, table


def make_csv_lines_df(spark, *files):
    return table(spark, "csv_lines", [line for file in files for line in file])


def write_delivery(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n")
    return folder


def test_parses_each_file_with_its_own_header(spark):
    lines_df = make_csv_lines_df(
        spark,
        make_csv_file_rows(
            1,
            'Note,"Torque [Nm]",UDI,UDI',
            '"a,b",1.5,7.9,x',
            "too,few",
            "",
            ',"",8,',
            "x,n/a,9,",
        ),
        make_csv_file_rows(2, "UDI,torque [Nm]", "10,oops", "UDI,torque [Nm]"),
        make_csv_file_rows(3, "11", first_line_no=2),
    )
    assert rows(
        parse_lines(lines_df),
        "file_id",
        "line_no",
        "reject_reason",
        "udi",
        "torque_nm",
        "line_text",
    ) == [
        (1, 2, None, 7, 1.5, '"a,b",1.5,7.9,x'),
        (1, 3, "field_count", None, None, "too,few"),
        (1, 4, "field_count", None, None, ""),
        (1, 5, None, 8, None, ',"",8,'),
        (1, 6, "bad_number", None, None, "x,n/a,9,"),
        (2, 2, None, 10, None, "10,oops"),
        (2, 3, "bad_number", None, None, "UDI,torque [Nm]"),
        (3, 2, "field_count", None, None, "11"),
    ]


def test_column_roles_and_name_collisions(spark):
    lines_df = make_csv_lines_df(
        spark,
        make_csv_file_rows(
            1, "Type,UDI,Machine_failure,Machine failure,Air temperature [K],a<b>"
        ),
    )
    assert rows(
        describe_columns(lines_df), "column_no", "clean_name", "column_role", "collides"
    ) == [
        (1, "Type", "encoded", False),
        (2, "UDI", "dropped", False),
        (3, "Machine_failure", "label", True),
        (4, "Machine_failure", "dropped", True),
        (5, "Air_temperature_K", "feature", False),
        (6, "ab>", "feature", False),
    ]


def test_single_value_widens_inferred_type(spark):
    lines_df = make_csv_lines_df(
        spark,
        make_csv_file_rows(
            1, "a,b,c,d,e", "1,1,1,,1", "a,b,c,d,e", f'"2",2.5,n/a,"",{"9" * 19}', "x"
        ),
    )
    actual = rows(infer_types(lines_df), "column_name", "inferred_type")
    assert actual == [
        ("a", "bigint"),
        ("b", "double"),
        ("c", "string"),
        ("d", None),
        ("e", "double"),
    ]


def test_fail_fast_lists_invalid_files_and_still_writes_report(spark, tmp_path):
    lines_df = make_csv_lines_df(
        spark,
        make_csv_file_rows(1, CSV_HEADER),
        make_csv_file_rows(2, "UDI,Type"),
        make_csv_file_rows(3, CSV_HEADER, "short"),
    )
    with pytest.raises(
        ValidationError, match="2 files did not pass: file-2.csv, file-3.csv"
    ):
        validate_files(lines_df, tmp_path, fail_fast=True)
    report_df = StoredTable(spark, tmp_path / "file_report").read()
    assert rows(report_df, "file_id", "passed") == [(1, True), (2, False), (3, False)]


@pytest.mark.parametrize("total", [*range(25), 10_000, 10**15 + 7])
def test_compute_split_sizes(total):
    train_size = 7 * total // 10
    stream_size = -(-(total - 7 * total // 10) // 2)
    assert splits.compute_split_sizes(total) == [
        train_size,
        total - train_size - stream_size,
        stream_size,
    ]


@pytest.mark.parametrize("total", [0, 1, 2, 5_003])
def test_exact_split_has_exact_sizes_regardless_of_partitioning(
    spark, monkeypatch, total
):
    assignments = rows(splits.exact_split(spark.range(total), ["id"]))
    monkeypatch.setattr(splits, "SORTABLE_ROWS", 1)
    assert (
        rows(splits.exact_split(spark.range(total).repartition(5), ["id"]))
        == assignments
    )
    sizes = Counter(name for _, name in assignments)
    assert [sizes[name] for name in splits.SHARES] == splits.compute_split_sizes(total)


def test_stable_split_preserves_fractions_in_every_id_range(spark):
    counts = rows(
        spark.range(60_000)
        .groupBy(floor(col("id") / 10_000), splits.stable_split(["id"]))
        .count()
    )
    assert len(counts) == 18
    for _, name, count in counts:
        fraction = splits.SHARES[name]
        assert abs(count - 10_000 * fraction) < 4 * math.sqrt(
            10_000 * fraction * (1 - fraction)
        )


def test_stable_split_seed_and_fractions_are_configurable(spark):
    fractions = {"a": 0.5, "b": 0.5}
    first_split, second_split = (
        splits.stable_split(["id"], fractions, seed) for seed in (1, 2)
    )
    assert (
        1_850 < spark.range(4_000).filter(first_split == second_split).count() < 2_150
    )
    with pytest.raises(InputError, match="sum to 1"):
        splits.stable_split(["id"], {"a": 0.5, "b": 0.4})


def test_split_folder_writes_three_splits_and_overwrites_on_rerun(spark, tmp_path):
    source_dir = write_delivery(
        tmp_path / "in",
        "a.csv",
        CSV_HEADER,
        *map(csv_line, range(100)),
        csv_line(1),
        "broken",
    )
    first_run = split_folder(spark, source_dir, tmp_path / "out")
    assert Counter(rows(first_run.read(), "split_name")) == {
        ("train",): 70,
        ("test",): 15,
        ("stream",): 16,
    }
    assert rows(first_run.malformed(), "line_no", "reject_reason", "line_text") == [
        (103, "field_count", "broken")
    ]
    assert set(CSV_NAMES.values()) < set(
        spark.read.parquet(first_run.path("train")).columns
    )
    assert (
        next(Path(first_run.path("stream")).glob("*.csv"))
        .read_text()
        .startswith(CSV_HEADER)
    )

    contents = [path.read_bytes() for path in Path(first_run.folder).glob("*.*/part-*")]
    totals = len(contents), sum(map(len, contents))
    expected = sorted(
        (hashlib.md5(content).hexdigest(), *totals) for content in contents
    )
    assert (
        rows(first_run.manifest(), "file_md5", "file_count", "total_bytes") == expected
    )

    assert rows(split_folder(spark, source_dir, tmp_path / "out").read()) == rows(
        first_run.read()
    )
    reseeded = rows(split_folder(spark, source_dir, tmp_path / "out", seed=21).read())
    assert len(reseeded) == 101 and reseeded != rows(first_run.read())


def test_large_file_digest_matches_content_md5(spark):
    texts = [f"zeile {i} ü" if i % 9 else "" for i in range(5_000)]
    content = "".join(f"{text}\n" for text in texts).encode()
    digests_df = digest_lines(
        make_csv_lines_df(spark, make_csv_file_rows(1, *texts)[::-1])
    )
    assert rows(digests_df) == [
        (1, 5_000, len(content), hashlib.md5(content).hexdigest())
    ]


def test_any_file_change_updates_dataset_version(spark, tmp_path):
    def build_manifest(*files):
        return with_dataset_version(digest_lines(make_csv_lines_df(spark, *files)))

    file_1 = make_csv_file_rows(1, "a", "b")
    file_2 = make_csv_file_rows(2, "c")
    manifest_table = StoredTable(spark, tmp_path / "manifest")
    assert update_manifest(build_manifest(file_1, file_2), manifest_table)
    assert not update_manifest(build_manifest(file_2, file_1[::-1]), manifest_table)
    for changed_files in (
        [file_1],
        [file_1, make_csv_file_rows(2, "d")],
        [file_1, file_2, make_csv_file_rows(3, "c"), make_csv_file_rows(4, "c")],
    ):
        assert has_manifest_changed(build_manifest(*changed_files), manifest_table)


DELIVERIES = [
    make_csv_file_rows(
        1,
        CSV_HEADER,
        csv_line(1, torque="1"),
        csv_line(2, torque="2"),
        csv_line(3, "l"),
        csv_line(4, torque=""),
    ),
    make_csv_file_rows(
        2,
        CSV_HEADER,
        csv_line(1, "H", "8"),
        csv_line(1, "M", "9"),
        csv_line(2, "L", "n/a"),
        delivered_at=at(days=1),
    ),
    make_csv_file_rows(3, "UDI,Type", "2,H", delivered_at=at(days=2)),
]


def assert_all_ingested(lake):
    assert lake.raw.read().count() == 11
    assert rows(
        lake.features.read(), "udi", "file_id", "torque_nm", "type_encoded"
    ) == [(1, 2, 9.0, 1), (2, 1, 2.0, 0)]
    assert rows(lake.processed.read(), "udi", "product_type") == [(1, "M"), (2, "L")]
    expected_rejects = [
        (1, 4, "unknown_type"),
        (1, 5, "empty_field"),
        (2, 4, "bad_number"),
        (3, 2, "file_refused"),
    ]
    assert (
        rows(lake.quarantine.read(), "file_id", "line_no", "reject_reason")
        == expected_rejects
    )


def test_layers_are_independent_of_load_order(spark, tmp_path):
    lake = DataLake(spark, tmp_path)
    for files in (DELIVERIES[1:2], DELIVERIES, DELIVERIES):
        lake.load_lines(make_csv_lines_df(spark, *files))
    assert_all_ingested(lake)
    assert lake.features.version == 2
    assert rows(lake.features.read(1), "udi") == [(1,)]


def test_resumes_load_interrupted_after_raw_layer(spark, tmp_path):
    lake = DataLake(spark, tmp_path)
    lake.raw.append(make_csv_lines_df(spark, *DELIVERIES[:2]))
    lake.load_lines(make_csv_lines_df(spark, *DELIVERIES))
    assert_all_ingested(lake)


def test_load_folder_ingests_only_new_files(spark, tmp_path):
    lake = DataLake(spark, tmp_path / "lake")
    lake.load_folder(
        write_delivery(tmp_path / "in", "first day.csv", CSV_HEADER, csv_line(1))
    )
    lake.load_folder(
        write_delivery(
            tmp_path / "in", "second [day] 100%.csv", CSV_HEADER, csv_line(2)
        )
    )
    lake.load_folder(tmp_path / "in")
    assert (lake.raw.read().count(), rows(lake.features.read(), "udi")) == (
        4,
        [(1,), (2,)],
    )


def test_published_records_contain_only_id_and_six_features(spark, tmp_path):
    lines_df = make_csv_lines_df(
        spark,
        make_csv_file_rows(
            1,
            CSV_HEADER,
            csv_line(7, "H", torque="", speed="12.9"),
            csv_line(8, speed=""),
            "short",
        ),
        make_csv_file_rows(2, "Torque [Nm]", "3.5"),
    )
    outbox = Outbox(spark, tmp_path)
    for _ in range(2):
        outbox.publish_lines(lines_df, Request("monday"))
    (_, key, payload), (_, fallback_key, sparse_payload) = rows(
        outbox.records.read(), "file_id", "record_key", "payload"
    )

    record = json.loads(base64.b64decode(payload))
    assert list(record) == ["UDI", *FEATURE_KEYS.values()] and math.isnan(
        record["Torque_Nm"]
    )
    assert (
        key,
        record["UDI"],
        record["Rotational_speed_rpm"],
        record["Type_encoded"],
    ) == ("7", 7, 12, 2)
    expected_sparse = dict.fromkeys(FEATURE_KEYS.values(), 0) | {
        "UDI": int(fallback_key),
        "Torque_Nm": 3.5,
    }
    assert (
        json.loads(base64.b64decode(sparse_payload)) == expected_sparse
        and 10_000 <= int(fallback_key) <= 99_999
    )
    assert rows(outbox.rejected.read(), "line_no", "reject_reason") == [
        (3, "empty_integer"),
        (4, "field_count"),
    ]
    with pytest.raises(InputError, match="not found"):
        outbox.publish_folder(tmp_path / "missing")
