"""Checksums that identify a dataset version, so that a model can be traced to its training data."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    floor,
    isnull,
    lit,
    md5,
    sort_array,
    split,
    struct,
    xxhash64,
)

from millwright.session import materialize

LINES_PER_CHUNK = 1024
_BYTES_PER_READ = 1 << 20
_FILE_SCHEMA = "file_id bigint, line_count bigint, size_bytes bigint, file_md5 string"


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate all rows into a 32-digit hex checksum that is order-independent but sensitive to duplicates."""
    # xxhash64 skips nulls, so add null flags to detect a value moving to an adjacent column.
    hash_inputs = [*columns, *map(isnull, columns)]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    return md5(concat_ws(":", count("*"), *hash_sums))


def digest_lines(lines: DataFrame) -> DataFrame:
    """Compute the line count, byte size and MD5 of each file in a table of lines.

    Lines are sorted and concatenated into bounded chunks in parallel. MD5 cannot be parallelized, so
    each file's chunks are then streamed through a single hash, in order and in constant memory.
    """
    chunk_no = floor(col("line_no") / LINES_PER_CHUNK).alias("chunk_no")
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    chunks = lines.groupBy("file_id", chunk_no).agg(
        count("*").alias("line_count"),
        concat(array_join(sorted_lines, "\n"), lit("\n"))
        .cast("binary")
        .alias("content"),
    )

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_id, file_chunks in groupby(rows, itemgetter("file_id")):
            checksum = hashlib.md5(usedforsecurity=False)
            stats = {"file_id": file_id, "line_count": 0, "size_bytes": 0}
            for chunk in file_chunks:
                checksum.update(chunk["content"])
                stats["line_count"] += chunk["line_count"]
                stats["size_bytes"] += len(chunk["content"])
            yield pa.RecordBatch.from_pylist(
                [{**stats, "file_md5": checksum.hexdigest()}]
            )

    return (
        chunks.repartition("file_id")
        .sortWithinPartitions("file_id", "chunk_no")
        .mapInArrow(hash_chunks, _FILE_SCHEMA)
    )


def digest_files(files: DataFrame) -> DataFrame:
    """Return the parent folder name, byte size and MD5 of each file in a ``binaryFile`` source.

    Tasks read files one block at a time, so file size is not limited by memory.
    """

    def compute_md5(uris: pa.Array) -> pa.Array:
        return pa.array(map(_md5_of_file, uris.to_pylist()), pa.string())

    return files.select(
        element_at(split("path", "/"), -2).alias("folder"),
        col("length").alias("size_bytes"),
        arrow_udf(compute_md5, "string")("_metadata.file_path").alias("file_md5"),
    )


def with_dataset_version(digests: DataFrame) -> DataFrame:
    """Add the file count, total size and a dataset version derived from all file digests."""
    digests = materialize(digests)
    file_count, total_bytes, version = digests.agg(
        count("*"), F.sum("size_bytes"), fingerprint(digests.columns)
    ).first()
    return digests.withColumns(
        {
            "file_count": lit(file_count).cast("bigint"),
            "total_bytes": lit(total_bytes).cast("bigint"),
            "dataset_version": lit(version),
        }
    )


def _md5_of_file(uri: str) -> str:
    file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    checksum = hashlib.md5(usedforsecurity=False)
    with file_system.open_input_stream(path, compression=None) as stream:
        while block := stream.read(_BYTES_PER_READ):
            checksum.update(block)
    return checksum.hexdigest()
