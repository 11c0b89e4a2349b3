"""Exact deduplication in two passes.

The first pass builds a Bloom filter of the text hashes that may occur more than once. In the second,
rows that miss the filter are guaranteed unique and skip the shuffle. Only the remaining candidates are
shuffled and compared by their full SHA-256 digest.

Texts are duplicates if they are identical after lower-casing A-Z, and a null text is treated as empty.
The row with the largest id in each duplicate group is kept; null ids rank lowest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    lower,
    max_by,
    sequence,
    struct,
    xxhash64,
)

from millwright.llm.batches import Batches
from millwright.llm.bloom import BloomFilter, build_filter
from millwright.llm.corpus import (
    id_as_long,
    select_texts,
    use_small_batches,
    to_utf8_bytes,
)
from millwright.llm.hashing import hash_each
from millwright.operators.joins import lookup_join
from millwright.session import materialize


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Rows with the same id and text all count towards ``group_size``, and at most one of them is ``kept``.
    """
    digest = arrow_udf(_compute_digests, "binary")("content").alias("digest")
    hashed = materialize(select_texts(docs, id_col, text_col).select("doc_id", digest))
    duplicate_filter = _build_duplicate_filter(hashed.select("digest"))

    def may_be_duplicate(digests: pa.Array) -> pa.Array:
        return pa.array(duplicate_filter.contains(_to_bloom_keys(digests)))

    is_candidate = arrow_udf(may_be_duplicate, "boolean")("digest")
    unique = hashed.filter(~is_candidate)
    candidates = materialize(
        hashed.filter(is_candidate).groupBy("digest", "doc_id").count()
    )
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.sum("count").alias("group_size")
    )
    resolved = lookup_join(candidates, materialize(groups), ["digest"], "inner")
    resolved = resolved.withColumn("repeat", explode(sequence(lit(1), "count")))
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (col("repeat") == 1)
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    columns = [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    ]
    return singletons.select(columns).union(
        resolved.withColumn("kept", is_kept).select(columns)
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per distinct text. Duplicates are partially aggregated in each task before the shuffle."""
    use_small_batches(docs.sparkSession)
    content = to_utf8_bytes(text_col)
    duplicate_filter = _build_duplicate_filter(docs.select(content), _compute_digests)

    def digest_if_candidate(texts: pa.Array) -> pa.Array:
        digests = _compute_digests(texts)
        return pc.if_else(
            duplicate_filter.contains(_to_bloom_keys(digests)), digests, None
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it once for the filter and again for the grouping.
    digest = arrow_udf(digest_if_candidate, "binary").asNondeterministic()(content)
    rank = struct(id_as_long(docs, id_col), xxhash64(content))
    hashed = docs.select(
        struct("*").alias("row"), digest.alias("digest"), rank.alias("rank")
    )
    deduplicated = (
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(max_by("row", "rank").alias("row"))
    )
    return (
        hashed.filter("digest IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _build_duplicate_filter(
    df: DataFrame, to_digests: Callable[[pa.Array], pa.Array] = lambda digests: digests
) -> BloomFilter:
    def extract_keys(batches: Batches) -> Iterator[np.ndarray]:
        return (_to_bloom_keys(to_digests(batch.column(0))) for batch in batches)

    return build_filter(df, extract_keys, repeated_only=True)


def _compute_digests(texts: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each text after ASCII lower-casing.

    ``bytes.lower`` changes only A-Z, whereas Spark's ``lower`` covers all of Unicode and its ``translate`` is slow.
    """
    return pa.array(
        [hashlib.sha256(text.as_py().lower()).digest() for text in texts], pa.binary()
    )


def _to_bloom_keys(digests: pa.Array) -> np.ndarray:
    return hash_each(digests.to_pylist())
