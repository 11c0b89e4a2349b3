"""Helpers for selecting ids and texts from a corpus and joining results back with minimal text shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64
from pyspark.sql.types import IntegralType, NullType

from millwright.errors import InputError
from millwright.llm.bloom import build_filter
from millwright.operators.joins import fits_broadcast

# Composite key that tolerates null or duplicate ids: the id (null maps to the max long) and a hash of the text.
ROW_KEY = ["owner", "tag"]
_MAX_ID = 2**63 - 1
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def require(condition: bool, message: str) -> None:
    """Raise ``InputError`` if the condition is false."""
    if not condition:
        raise InputError(message)


def id_as_long(df: DataFrame, id_col: str) -> Column:
    """Validate that the id column is integral and cast it to long."""
    dtype = df.select(id_col).schema[0].dataType
    require(
        isinstance(dtype, (IntegralType, NullType)),
        f"{id_col} must hold integers, not {dtype.simpleString()}.",
    )
    return col(id_col).cast("long")


def to_utf8_bytes(text_col: str) -> Column:
    """Cast the text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MiB unless already configured, since the JVM and Python each buffer several."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def select_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, the text bytes as ``content``, and any extra columns as input for a Python UDF."""
    use_small_batches(docs.sparkSession)
    return docs.select(
        id_as_long(docs, id_col).alias("doc_id"),
        to_utf8_bytes(text_col).alias("content"),
        *extra_cols,
    )


def row_key(
    doc_id: Column | str = "doc_id", content: Column | str = "content"
) -> list[Column]:
    """Return the column expressions for ``ROW_KEY``."""
    return [
        coalesce(doc_id, lit(_MAX_ID)).alias("owner"),
        xxhash64(content).alias("tag"),
    ]


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join wide rows to a sparse, materialized lookup table, shuffling only the rows that may match.

    The lookup table is broadcast if it is small enough; otherwise only a Bloom filter of its keys is.
    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    key_hash = xxhash64(*on)
    may_match = build_filter(lookup_df.select(key_hash), repeated_only=False).may_hold(
        key_hash
    )
    joined = df.filter(may_match).join(lookup_df, list(on), how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(df.filter(~may_match), allowMissingColumns=True)
