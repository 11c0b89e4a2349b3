"""Distributed construction of Bloom filters over 64-bit keys.

The key space is range-partitioned into segments. Each map task shuffles its keys in sparse form,
eight bytes per key and at most two copies of a key per batch. Each segment's reduce task checks them
against a filter of keys already seen and inserts the hits into a second filter. Only the second is
collected and broadcast, so its size scales with the number of duplicate keys rather than the corpus,
and it is folded to fit ``spark.millwright.broadcastBytes``. A saturated filter has more false
positives, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length

from millwright.llm.batches import Batches, offsets, iter_run_bounds
from millwright.llm.hashing import mix_bits
from millwright.session import get_broadcast_bytes, get_shuffle_partitions

KeyExtractor = Callable[[Batches], Iterable[np.ndarray]]

# Each key sets four bits in one 64-bit word. Four keys per word give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_SEGMENTS_PER_TASK = 4
_KEYS_PER_SHUFFLE_BATCH = 1 << 21
_SEGMENT_SCHEMA = "segment long, entered long, words binary"


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter. ``crowded`` means the size limit left it with a high false positive rate."""

    segments: Broadcast
    crowded: bool

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        starts, words = self.segments.value
        segment = _segment_index(keys, len(starts) - 1)
        word_idx, bitmask = _probe(keys, starts[segment + 1] - starts[segment])
        return words[starts[segment] + word_idx] & bitmask == bitmask

    def may_hold(self, key: Column) -> Column:
        """Apply ``contains`` to a column of longs, which must not contain nulls."""

        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(self.contains(keys.to_numpy().view(np.uint64)))

        return arrow_udf(might_contain, "boolean")(key)


def first_column(batches: Batches) -> Iterator[np.ndarray]:
    """Extract precomputed keys from each batch's first column, which must contain longs."""
    return (batch.column(0).to_numpy().view(np.uint64) for batch in batches)


def build_filter(
    df: DataFrame, extract_keys: KeyExtractor = first_column, *, repeated_only: bool
) -> BloomFilter:
    """Build a Bloom filter of the keys extracted from ``df``, or only the duplicates if ``repeated_only``."""
    spark = df.sparkSession
    num_segments = _SEGMENTS_PER_TASK * get_shuffle_partitions(spark)
    max_words = max(1, get_broadcast_bytes(spark) // 8 // num_segments)
    keys_df = df.mapInArrow(
        lambda batches: _partition_keys(extract_keys(batches), num_segments),
        "segment long, keys binary",
    )
    sized_df = keys_df.withColumn(
        "size", F.sum(octet_length("keys")).over(Window.partitionBy("segment"))
    )
    segment_rows = sized_df.mapInArrow(
        lambda batches: _build_segments(batches, repeated_only, max_words),
        _SEGMENT_SCHEMA,
    ).collect()
    segments = [np.zeros(1, np.uint64)] * num_segments
    for row in segment_rows:
        segments[row.segment] = np.frombuffer(row.words, np.uint64)
    broadcast = spark.sparkContext.broadcast(
        (offsets(list(map(len, segments))), np.concatenate(segments))
    )
    return BloomFilter(
        broadcast,
        crowded=sum(row.entered for row in segment_rows)
        > 2 * _KEYS_PER_WORD * max_words * num_segments,
    )


def _segment_index(keys: np.ndarray, num_segments: int) -> np.ndarray:
    return ((keys >> 32) * num_segments >> 32).view(np.int64)


def _probe(
    keys: np.ndarray, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bitmask. ``num_words`` must be a power of two."""
    hashes, one = mix_bits(keys), np.uint64(1)
    bitmask = one << (hashes >> 58)
    for shift in (52, 46, 40):
        bitmask |= one << (hashes >> shift & 63)
    return hashes.view(np.int64) & (num_words - 1), bitmask


def _partition_keys(
    key_arrays: Iterable[np.ndarray], num_segments: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_keys = [], 0
    for keys in key_arrays:
        buffer.append(keys)
        num_keys += len(keys)
        if num_keys >= _KEYS_PER_SHUFFLE_BATCH:
            yield _build_shuffle_batch(buffer, num_segments)
            buffer, num_keys = [], 0
    if num_keys:
        yield _build_shuffle_batch(buffer, num_segments)


def _build_shuffle_batch(
    key_arrays: list[np.ndarray], num_segments: int
) -> pa.RecordBatch:
    keys = np.sort(np.concatenate(key_arrays))
    keys = np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])
    segment = _segment_index(keys, num_segments)
    rows = [
        {"segment": segment[start], "keys": keys[start:end].tobytes()}
        for start, end in iter_run_bounds(segment)
    ]
    return pa.RecordBatch.from_pylist(rows)


def _iter_segment_keys(batches: Batches) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        segment = batch["segment"].to_numpy()
        size = batch["size"].to_numpy()
        for start, end in iter_run_bounds(segment):
            keys = np.frombuffer(
                b"".join(batch["keys"][start:end].to_pylist()), np.uint64
            )
            yield int(segment[start]), int(size[start]) // 8, np.sort(keys)


def _build_segments(
    batches: Batches, repeated_only: bool, max_words: int
) -> Iterator[pa.RecordBatch]:
    for (segment, num_keys), chunks in groupby(
        _iter_segment_keys(batches), itemgetter(0, 1)
    ):
        seen_filter = np.zeros(
            1 << (num_keys // _KEYS_PER_WORD).bit_length(), np.uint64
        )
        output_filter = np.zeros_like(seen_filter)
        num_inserted = 0
        for _, _, keys in chunks:
            num_inserted += np.count_nonzero(
                ~_insert_keys(
                    output_filter,
                    keys[_insert_keys(seen_filter, keys)] if repeated_only else keys,
                )
            )
        while len(output_filter) > max(
            1, min(max_words, 2 * num_inserted // _KEYS_PER_WORD)
        ):
            output_filter = np.bitwise_or(*np.split(output_filter, 2))
        yield pa.record_batch(
            {
                "segment": [segment],
                "entered": [num_inserted],
                "words": [output_filter.tobytes()],
            }
        )


def _insert_keys(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Insert sorted keys and return a mask of those possibly seen before, including earlier in ``keys``."""
    word_idx, bitmask = _probe(keys, len(words))
    already_seen = words[word_idx] & bitmask == bitmask
    already_seen[1:] |= keys[1:] == keys[:-1]
    np.bitwise_or.at(words, word_idx, bitmask)
    return already_seen
