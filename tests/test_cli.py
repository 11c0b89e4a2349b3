"""End-to-end tests for running jobs through the CLI."""

import pytest

from millwright.cli import main
from millwright.sources.archive import read_archive
from millwright.sources.tables import read_table
from tests.helpers import rows


def run(*args):
    assert main(list(map(str, args))) == 0


def test_runs_query_by_name(spark, tiny_tables, tmp_path):
    run("query", "profile_columns", tiny_tables, "--output", tmp_path / "profile")
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 17


def test_handled_error_exits_nonzero_and_prints_reason(spark, tmp_path, capsys):
    assert main(["publish", str(tmp_path / "missing"), str(tmp_path / "outbox")]) == 1
    assert "Input not found" in capsys.readouterr().err


def test_manifest_detects_folder_changes(spark, tmp_path, capsys):
    (tmp_path / "data").mkdir()
    for content in ("one", "one", "two"):
        (tmp_path / "data" / "file.csv").write_text(content)
        run("manifest", tmp_path / "data", tmp_path / "manifest")
    assert capsys.readouterr().out.split() == ["changed", "unchanged", "changed"]
