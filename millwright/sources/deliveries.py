"""Read folders of delivered CSV files as numbered lines.

Spark's CSV reader applies one header to all files and does not track each line's origin. Headers vary
between deliveries and rejected lines must be traceable, so the files are read as text here and
parsed by ``millwright.operators.deliveries``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from millwright.errors import InputError
from millwright.functions.times import to_utc
from millwright.operators.deliveries import parse_lines
from millwright.operators.joins import lookup_join
from millwright.session import materialize
from millwright.sources.folders import Folder


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the folder's CSV data lines into the declared schema, keeping the raw text and any reject reason."""
    return parse_lines(read_csv_lines(spark, folder)).drop("layout")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the folder's ``*.csv`` files into the ``csv_lines`` schema.

    ``file_id`` is a hash of the file name, and ``delivered_at`` is the file's modification time.
    """
    _list_csv_files(spark, folder)
    return _add_line_numbers(spark.read.text(str(folder), pathGlobFilter="*.csv"))


def read_new_csv_lines(
    spark: SparkSession, folder: str, ingested: DataFrame | None, files_at_once: int
) -> Iterator[DataFrame]:
    """Yield CSV lines one batch of files at a time. Files whose ``file_id`` is in ``ingested`` are not opened."""
    files = _list_csv_files(spark, folder)
    new_files = materialize(
        (
            files if ingested is None else files.join(ingested, "file_id", "left_anti")
        ).hint("rebalance")
    )
    paths = (_escape_glob(row.path) for row in new_files.toLocalIterator())
    while batch_paths := list(islice(paths, files_at_once)):
        yield _add_line_numbers(spark.read.text(batch_paths))


def _list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(Folder(spark, folder).require())
    )
    if listing.select("path").isEmpty():
        raise InputError(f"No CSV files in {folder}")
    return listing.select("path", _file_id().alias("file_id"))


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _file_id() -> Column:
    return xxhash64("_metadata.file_name")


def _add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number each file's lines using per-split row counts, which avoids shuffling the lines themselves."""
    lines = materialize(
        text_df.select(
            _file_id().alias("file_id"),
            col("_metadata.file_name").alias("file_name"),
            to_utc("_metadata.file_modification_time").alias("delivered_at"),
            struct(
                _file_id().alias("file_id"),
                col("_metadata.file_block_start").alias("start"),
            ).alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy("split").agg(
        count("*").alias("size"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("split.file_id").orderBy("split.start")
    )
    split_offsets = splits.select(
        "split", (last_line_no - col("last_position")).alias("shift")
    )
    return lookup_join(lines, split_offsets, ["split"], "inner").select(
        "file_id",
        (col("position") + col("shift")).alias("line_no"),
        "file_name",
        "delivered_at",
        "line_text",
    )
