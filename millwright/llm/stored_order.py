"""Recover the row order of a sorted table from its files.

Spark reads the largest files first and bin-packs them into tasks, so a table written in training order is
not read back in that order. The order is preserved only by the file names and the row index within each file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, struct

from millwright.operators.joins import lookup_join
from millwright.operators.ordered import RunningAggregate, with_running_aggregates
from millwright.session import materialize, new_work_dir


def with_stored_position(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and add a zero-based ``position``, ordered by Parquet part number and row index.

    Only one count per file is shuffled, and positions do not depend on how the scan is split. Input that is
    not read directly from Parquet is first written to shared storage in partition order.
    """
    try:
        indexed = _with_file_metadata(df, columns)
    except AnalysisException:
        path = new_work_dir(df.sparkSession, "ordered")
        df.select(*columns).write.parquet(path)
        indexed = _with_file_metadata(df.sparkSession.read.parquet(path), columns)
    files = indexed.groupBy("file").agg((F.max("row_no") + 1).alias("size"))
    # Part numbers can exceed five digits, so sort by path length first.
    files = files.withColumns({"table": lit(0), "digits": length("file")})
    file_offsets = with_running_aggregates(
        files,
        ["table"],
        ["digits", "file"],
        start=RunningAggregate("sum", "size", "before"),
    )
    joined = lookup_join(
        indexed, materialize(file_offsets.select("file", "start")), ["file"], "inner"
    )
    return joined.select("row.*", (col("start") + col("row_no")).alias("position"))


def _with_file_metadata(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    meta = df.metadataColumn("_metadata")
    return df.select(
        struct(*columns).alias("row"),
        meta.file_path.alias("file"),
        meta.row_index.alias("row_no"),
    )
