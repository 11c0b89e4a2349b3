"""Remove long repeated byte strings by merging per-shard Burrows-Wheeler transforms."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, struct, xxhash64

from millwright.llm.batches import offsets, iter_run_bounds
from millwright.llm.corpus import ROW_KEY, row_key, select_texts
from millwright.llm.passages import (
    BYTES,
    WindowMatches,
    RepeatedWindowFinder,
    whole_text_columns,
    explode_copies,
)
from millwright.llm.scratch import scratch_tables
from millwright.llm.suffixes import merge_transforms, suffix_array
from millwright.operators.joins import salted_join
from millwright.session import ensure_min_partitions

# Sort suffixes in shards of about this size so that each sort fits in the CPU cache.
_BYTES_PER_TRANSFORM = 30_000
_BYTES_PER_MERGE = 2 * _BYTES_PER_TRANSFORM


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    shard_rows: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove all occurrences of any ``length``-byte substring that appears more than once, even within one text.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    (zero-based, end-exclusive), and ``kept_bytes``, which may contain partial UTF-8 characters. Matches may
    overlap, never cross document boundaries, and are computed on the original input. A null text is treated
    as empty. Ids are ignored when matching, so a duplicate row counts as a second occurrence. ``shard_rows``
    is the passage count above which an anchor is split. It does not affect the result.
    """
    index_rows = max(2, _BYTES_PER_MERGE * 2 // (3 * length + 1))
    finder = RepeatedWindowFinder(
        BYTES,
        length,
        (length + 3) // 4,
        partial(_find_repeated_windows, length),
        index_rows,
        shard_rows,
    )
    texts = ensure_min_partitions(select_texts(docs, id_col, text_col)).select(
        "*", *row_key()
    )
    with scratch_tables(docs.sparkSession) as write_scratch:
        # Index identical passages only once, using a 128-bit content hash in place of the row key.
        content_hash = struct(
            *(xxhash64(lit(key_col), "content").alias(key_col) for key_col in ROW_KEY)
        )
        passages = finder.cut(
            texts.select(*ROW_KEY, *whole_text_columns(), "content"), write_scratch
        )
        passages = write_scratch(
            explode_copies(passages.withColumn("name", content_hash), "start")
        )
        distinct = write_scratch(
            passages.groupBy("name", "anchor", "content").count()
        ).select("name.*", *whole_text_columns(), "*")
        full_matches = distinct.filter("count > 1").select(
            *ROW_KEY, "start", octet_length("content").alias("end")
        )
        matches = (
            finder.spans(distinct.drop("name", "count"), write_scratch)
            .union(full_matches)
            .distinct()
        )
        matches = matches.select(
            struct(*ROW_KEY).alias("name"), col("start").alias("first"), "end"
        )
        spans = salted_join(
            passages.select(*ROW_KEY, "start", "name"), matches, ["name"], "inner"
        )
        cleaned = finder.remove(
            texts,
            spans.selectExpr(*ROW_KEY, "start + first AS start", "start + end AS end"),
        )
    return cleaned.withColumnsRenamed({"size": "n_bytes", "kept": "kept_bytes"})


def _find_repeated_windows(length: int, passages: pa.RecordBatch) -> WindowMatches:
    """Find windows whose suffix shares a ``length``-byte prefix with an adjacent suffix in the merged order."""
    texts = passages["content"].to_pylist()
    byte_offsets = offsets([len(text) for text in texts])
    symbols = np.insert(
        np.frombuffer(b"".join(texts), np.uint8) + np.uint16(1), byte_offsets[1:], 0
    )
    starts = byte_offsets + np.arange(len(byte_offsets))
    transforms, suffix_positions = [], []
    for shard_start, shard_end in iter_run_bounds(starts[:-1] // _BYTES_PER_TRANSFORM):
        shard = symbols[starts[shard_start] : starts[shard_end]]
        order = suffix_array(shard)
        transforms.append(shard[order - 1])
        suffix_positions.append(starts[shard_start] + order)
    interleave, prefix_lengths = merge_transforms(transforms, length)
    merged_order = np.concatenate(suffix_positions)[interleave]
    match_idx = np.flatnonzero(prefix_lengths == length)
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[merged_order[match_idx]] = is_repeated[merged_order[match_idx + 1]] = (
        True
    )
    is_first = np.repeat(starts[1:] - length, np.diff(starts)) > np.arange(len(symbols))
    is_first[merged_order[match_idx + 1]] = False
    return WindowMatches(starts, is_repeated, is_first)
