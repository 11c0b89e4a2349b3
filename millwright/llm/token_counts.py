"""Incremental token counting with a cache, so only new texts are tokenized as the corpus grows."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
)

from millwright.llm.batches import Batches, slice_by_bytes
from millwright.llm.corpus import ROW_KEY, require, row_key, sparse_join, select_texts
from millwright.llm.scratch import Materializer, scratch_tables
from millwright.operators.joins import salted_join
from millwright.session import materialize, ensure_min_partitions
from millwright.sources.stored import StoredTable

TokenCounter = Callable[[list[str]], list[int]]

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
_BYTES_PER_CALL = 1 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per input row, without added special tokens or truncation.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file. The cache is keyed
    by the SHA-256 of the normalised text and by a digest of the tokenizer file and its library version.
    Normalisation never changes a count: null becomes empty, and invalid UTF-8 becomes U+FFFD. Each distinct
    uncached text is encoded once, and the new counts are appended to the cache in one atomic write.
    The cache is scanned once and only matching entries are shuffled, so a small batch stays cheap even
    with a large cache. Ids do not affect the counts, so they may be null or duplicated.
    """
    spark = docs.sparkSession
    version, counter = load_counter(spark, tokenizer_path)
    cache = StoredTable(spark, cache_path, schema=CACHE_SCHEMA)
    normalised = make_valid_utf8(col("content").cast("string")).cast("binary")
    texts = select_texts(docs, id_col, text_col).select(
        "doc_id", *row_key(), normalised.alias("content")
    )
    digest = unhex(sha2("content", 256)).alias("digest")
    with scratch_tables(spark) as write_scratch:
        hashed = write_scratch(
            texts.select(
                "doc_id",
                *ROW_KEY,
                digest,
                octet_length("content").cast("long").alias("n_bytes"),
            )
        )
        key_counts = hashed.groupBy("digest", *ROW_KEY).count()
        representatives = key_counts.groupBy("digest").agg(
            F.min(struct("count", *ROW_KEY)).alias("holder")
        )
        counts = write_scratch(
            _get_cache_hits(
                cache.read().filter(col("tokenizer") == version),
                hashed.select("digest").distinct(),
            )
        )
        cache_misses = write_scratch(
            representatives.join(counts, "digest", "left_anti").select("holder.*")
        )
        if not cache_misses.isEmpty():
            uncached = ensure_min_partitions(
                _select_representative_rows(texts, hashed, cache_misses, write_scratch)
            ).select(digest, "content")
            new_counts = write_scratch(
                uncached.mapInArrow(
                    lambda batches: _count_batch_tokens(batches, counter),
                    "digest binary, n_tokens long",
                )
            )
            cache.append(new_counts.select(lit(version).alias("tokenizer"), "*"))
            counts = counts.unionByName(new_counts)
        return materialize(
            salted_join(hashed, counts, ["digest"]).select(
                "doc_id", "n_bytes", "n_tokens"
            )
        )


def load_counter(spark: SparkSession, tokenizer_path: str) -> tuple[str, TokenCounter]:
    """Broadcast the tokenizer, and return its version digest and a function that counts tokens on the executors."""
    path = Path(tokenizer_path)
    require(
        path.suffix in (".model", ".json"),
        f"A tokenizer must be a .model or .json file: {path}",
    )
    content = path.read_bytes()
    if path.suffix == ".model":
        library = sentencepiece
        broadcast_tokenizer = spark.sparkContext.broadcast(
            sentencepiece.SentencePieceProcessor(model_proto=content)
        )

        def counter(texts: list[str]) -> list[int]:
            return [len(broadcast_tokenizer.value.encode(text)) for text in texts]

    else:
        library = tokenizers
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

        def counter(texts: list[str]) -> list[int]:
            return [
                len(broadcast_tokenizer.value.encode(text, add_special_tokens=False))
                for text in texts
            ]

    return (
        hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + content
        ).hexdigest(),
        counter,
    )


def _get_cache_hits(entries: DataFrame, digests: DataFrame) -> DataFrame:
    """Return one cached count per matching digest. Concurrent jobs may have written duplicate entries."""
    if not entries.isEmpty():
        entries = sparse_join(entries, digests, ["digest"], "left_semi")
    return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _select_representative_rows(
    texts: DataFrame,
    all_keys: DataFrame,
    representatives: DataFrame,
    write_scratch: Materializer,
) -> DataFrame:
    """Return one row of ``texts`` per representative key.

    Uses a semi join on those keys, or an anti join on the remaining keys when there are fewer of them, as with
    a cold cache. Only fully duplicated input rows (same id and text) need a shuffle to deduplicate.
    """
    unique_keys, duplicate_keys = (
        representatives.filter(condition).select(ROW_KEY)
        for condition in ("count = 1", "count > 1")
    )
    if 2 * unique_keys.count() <= all_keys.count():
        unique_rows = sparse_join(texts, unique_keys, ROW_KEY, "left_semi")
    else:
        excluded_keys = (
            all_keys.select(ROW_KEY).distinct().join(unique_keys, ROW_KEY, "left_anti")
        )
        unique_rows = sparse_join(
            texts, write_scratch(excluded_keys), ROW_KEY, "left_anti"
        )
    if duplicate_keys.isEmpty():
        return unique_rows
    return unique_rows.unionByName(
        sparse_join(texts, duplicate_keys, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
    )


def _count_batch_tokens(
    batches: Batches, counter: TokenCounter
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_bytes(batches, "content", _BYTES_PER_CALL):
        counts = counter(batch["content"].cast(pa.string()).to_pylist())
        yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})
