"""Shard a corpus by content so that small per-shard indexes can find every repeated window.

A window is a fixed number of consecutive words or bytes. Its anchor (minimizer) is the shorter n-gram
inside it with the smallest hash, so equal windows have equal anchors. Texts are split into passages of
consecutive windows that share an anchor, and passages are partitioned by anchor, so no text has to be
compared against every shard. A first pass builds a Bloom filter of repeated anchors, and passages with any
other anchor are skipped before the shuffle. If the filter outgrows the broadcast limit, a join attaches each
text's repeated anchors instead. Hashes are only used for routing; each shard's index compares the actual text.

A skewed anchor with too many passages for one shard is salted across several. Each shard resolves its local
duplicates and forwards the first occurrence of each window to another round, partitioned by the full window.

A passage that occurs several times in one text is shuffled only once. Its ``echoes`` hold the offset of every
copy relative to its start, so a highly repetitive text cannot overload a shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode_outer,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from millwright.llm.batches import (
    Batches,
    batch_by_key,
    slice_by_bytes,
    find_run_starts,
    to_arrays,
)
from millwright.llm.bloom import BloomFilter, build_filter
from millwright.llm.corpus import ROW_KEY, require, sparse_join
from millwright.llm.hashing import hash_each, mix_bits, sliding_reduce, window_hashes
from millwright.llm.scratch import Materializer
from millwright.operators.joins import lookup_join, salted_join
from millwright.session import materialize, get_shuffle_partitions

_TEXT_BATCH_BYTES = 1 << 21
_WINDOWS_PER_BATCH = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)
# Maximum passage length, in window lengths. Needed because text like 'aaaa' has the same anchor throughout.
_MAX_PASSAGE_WINDOWS = 4
_RESULT_SCHEMA = "owner long, tag long, start long, end long, echoes array<long>, parts long, content binary"
_CLEANED_SCHEMA = "doc_id long, size long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


class TextUnit(NamedTuple):
    """Tokenization scheme: how to split a text into tokens, join them back, and encode them as integers."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    codes: Callable[[Sequence], np.ndarray]
    separator: bytes


WORDS = TextUnit(bytes.split, b" ".join, hash_each, b" ")
BYTES = TextUnit(
    bytes, bytes, lambda text: np.frombuffer(text, np.uint8).astype(np.uint64), b""
)


class WindowMatches(NamedTuple):
    """Per-window match flags for a batch of passages, concatenated with a gap after each passage."""

    starts: np.ndarray
    repeated: np.ndarray
    first: np.ndarray


def whole_text_columns() -> list[Column]:
    """Return the default ``start`` and ``echoes`` columns for a complete, unsplit text."""
    return [
        lit(0).cast("long").alias("start"),
        lit(None).cast("array<long>").alias("echoes"),
    ]


def explode_copies(df: DataFrame, *position_cols: str) -> DataFrame:
    """Explode ``echoes`` into one row per copy, shifting ``position_cols`` by each copy's offset."""
    copies = df.withColumn("echo", explode_outer("echoes")).fillna({"echo": 0})
    return copies.withColumns(
        {name: col(name) + col("echo") for name in position_cols}
    ).drop("echo", "echoes")


@dataclass(frozen=True)
class RepeatedWindowFinder:
    """Finds repeated windows by calling ``judge`` on batches of whole shards, ``index_rows`` passages or more each."""

    unit: TextUnit
    window: int
    anchor: int
    judge: Callable[[pa.RecordBatch], WindowMatches]
    index_rows: int
    shard_rows: int

    def __post_init__(self):
        require(
            self.window >= 1 and self.shard_rows >= 2,
            "A window needs a length, and a shard room for two rows.",
        )

    def cut(self, texts: DataFrame, persist: Materializer) -> DataFrame:
        """Extract the passages of ``content`` whose ``anchor`` may be repeated, offset by the text's ``start``."""
        bloom_filter = build_filter(
            texts.select("content"), self._all_anchors, repeated_only=True
        )
        schema = texts.withColumn("anchor", lit(0).cast("long")).schema.toNullable()
        if bloom_filter.crowded:
            texts = self._with_own_repeats(texts, bloom_filter, persist)
        return texts.mapInArrow(
            lambda batches: self._cut(batches, bloom_filter), schema
        )

    def spans(self, passages: DataFrame, persist: Materializer) -> DataFrame:
        """Return row keys and possibly overlapping spans that cover the repeated windows of materialized passages."""
        shard_counts = passages.groupBy("anchor").agg(
            ceil(count("*") / self.shard_rows).alias("parts")
        )
        passages = lookup_join(
            passages, persist(shard_counts.filter("parts > 1")), ["anchor"]
        ).fillna({"parts": 1})
        span_dfs = []
        while True:
            shard = xxhash64("anchor", pmod(xxhash64(*ROW_KEY, "start"), "parts"))
            sharded = passages.withColumn("shard", shard).drop("anchor")
            sharded = sharded.repartition(
                get_shuffle_partitions(sharded.sparkSession), "shard"
            ).sortWithinPartitions("shard")
            results = persist(sharded.mapInArrow(self._search, _RESULT_SCHEMA))
            span_dfs.append(
                results.filter("content IS NULL").select(
                    *ROW_KEY, "start", "end", "echoes"
                )
            )
            unresolved = results.filter("content IS NOT NULL").drop("end")
            if unresolved.isEmpty():
                return explode_copies(reduce(DataFrame.union, span_dfs), "start", "end")
            next_shard_count = ceil(col("parts") / self.shard_rows)
            passages = replace(self, anchor=self.window).cut(
                unresolved.withColumn("parts", next_shard_count), persist
            )

    def remove(self, texts: DataFrame, spans: DataFrame) -> DataFrame:
        """Remove spans from each text, returning its ``size``, merged ``spans``, ``n_removed`` and ``kept`` text."""
        span_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
        prev_max_end = F.max("end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        numbered = spans.withColumn("gap", col("start") > prev_max_end).withColumn(
            "run", count_if("gap").over(span_window)
        )
        merged = numbered.groupBy(*ROW_KEY, "run").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        merged = merged.groupBy(ROW_KEY).agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans")
        )
        return sparse_join(texts, materialize(merged), ROW_KEY, "left").mapInArrow(
            self._remove, _CLEANED_SCHEMA
        )

    def _anchors(self, tokens: Sequence) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a text's anchors and the boundaries of their window ranges, one chunk at a time."""
        for offset in range(0, len(tokens) - self.window + 1, _WINDOWS_PER_BATCH):
            codes = self.unit.codes(
                tokens[offset : offset + _WINDOWS_PER_BATCH + self.window - 1]
            )
            hashes = window_hashes(codes, self.anchor)
            packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
            minimizers = sliding_reduce(
                packed, self.window - self.anchor + 1, np.minimum
            )
            starts = find_run_starts(minimizers)
            yield mix_bits(
                hashes[minimizers[starts] & _POSITION_MASK]
            ), offset + np.append(starts, len(minimizers))

    def _all_anchors(self, batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_by_bytes(batches, "content", _TEXT_BATCH_BYTES):
            for text in batch["content"].to_pylist():
                yield from (
                    anchors for anchors, _ in self._anchors(self.unit.split(text))
                )

    def _with_own_repeats(
        self, texts: DataFrame, bloom_filter: BloomFilter, persist: Materializer
    ) -> DataFrame:
        """Return the texts that have repeated anchors, listed in ``repeats``. Not limited by broadcast size."""

        def find_candidate_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in slice_by_bytes(batches, "content", _TEXT_BATCH_BYTES):
                tokenized = zip(
                    batch["name"].to_pylist(),
                    map(self.unit.split, batch["content"].to_pylist()),
                )
                if chunks := [
                    (key, hashes)
                    for key, tokens in tokenized
                    for hashes, _ in self._anchors(tokens)
                ]:
                    keys, anchors = zip(*chunks)
                    keys = np.repeat(keys, list(map(len, anchors)))
                    anchors = np.concatenate(anchors)
                    rows = pa.record_batch(
                        {"name": keys, "anchor": anchors.view(np.int64)}
                    )
                    yield rows.filter(bloom_filter.contains(anchors))

        texts = texts.withColumn("name", xxhash64(*texts.columns))
        anchors = persist(
            texts.select("name", "content").mapInArrow(
                find_candidate_anchors, "name long, anchor long"
            )
        )
        repeated_anchors = persist(
            anchors.groupBy("anchor").count().filter("count > 1").drop("count")
        )
        repeats = salted_join(
            anchors, repeated_anchors, ["anchor"], "left_semi"
        ).groupBy("name")
        repeats = persist(repeats.agg(collect_set("anchor").alias("repeats")))
        return sparse_join(texts, repeats, ["name"], "inner").drop("name")

    def _cut(
        self, batches: Batches, bloom_filter: BloomFilter
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(
            batches,
            "content",
            _TEXT_BATCH_BYTES * (self.window - self.anchor + 1) // self.window,
        ):
            predicates = [bloom_filter.contains] * len(batch)
            if "repeats" in batch.column_names:
                predicates = [
                    partial(np.isin, test_elements=repeats.view(np.uint64))
                    for repeats in to_arrays(batch["repeats"])
                ]
                batch = batch.drop_columns("repeats")
            passages_by_row = map(
                self._passages, batch["content"].to_pylist(), predicates
            )
            passages_by_row = enumerate(
                map(_deduplicate_passages, passages_by_row, batch["echoes"].to_pylist())
            )
            if passages := [
                (row, *passage)
                for row, row_passages in passages_by_row
                for passage in row_passages
            ]:
                rows, starts, anchors, contents, copy_offsets = zip(*passages)
                parent_rows = batch.drop_columns(["content", "echoes"]).take(
                    pa.array(rows)
                )
                columns = dict(zip(parent_rows.column_names, parent_rows.columns))
                columns["echoes"] = pa.array(copy_offsets, batch["echoes"].type)
                start = columns["start"].to_numpy() + starts
                columns |= {
                    "start": start,
                    "content": pa.array(contents, pa.binary()),
                    "anchor": pa.array(anchors),
                }
                yield pa.record_batch(columns).select([*batch.column_names, "anchor"])

    def _passages(
        self, text: bytes, is_repeated: Callable
    ) -> Iterator[tuple[int, int, bytes]]:
        tokens = self.unit.split(text)
        join = self.unit.join
        overlap = self.window - 1
        for anchors, bounds in self._anchors(tokens):
            if not (hits := is_repeated(anchors)).any():
                continue
            is_start = np.ones(len(bounds), bool)
            is_start[1:-1] = anchors[1:] != anchors[:-1]
            is_start[
                find_run_starts(bounds // (_MAX_PASSAGE_WINDOWS * self.window))
            ] = True
            anchors, hits, bounds = (
                anchors[is_start[:-1]].view(np.int64),
                hits[is_start[:-1]],
                bounds[is_start],
            )
            for start, end, anchor in zip(
                *(
                    values[hits].tolist()
                    for values in (bounds[:-1], bounds[1:], anchors)
                )
            ):
                yield start, anchor, join(tokens[start : end + overlap])

    def _search(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for passages in batch_by_key(batches, "shard", self.index_rows):
            matches = self.judge(passages)
            yield self._outcomes(
                passages, matches.starts, matches.repeated, with_content=False
            )
            if (is_salted := passages["parts"].to_numpy() > 1).any():
                unresolved = matches.first & np.repeat(
                    is_salted, np.diff(matches.starts)
                )
                yield self._outcomes(
                    passages, matches.starts, unresolved, with_content=True
                )

    def _outcomes(
        self,
        passages: pa.RecordBatch,
        starts: np.ndarray,
        mask: np.ndarray,
        with_content: bool,
    ) -> pa.RecordBatch:
        """Return one row for each run of consecutive windows selected by ``mask``."""
        run_starts, run_ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        )
        row = starts.searchsorted(run_starts, "right") - 1
        start = run_starts - starts[row]
        end = run_ends - starts[row] + self.window - 1
        owner, tag, offset, parts = (
            passages[name].to_numpy()[row] for name in (*ROW_KEY, "start", "parts")
        )
        content = pa.nulls(len(row), pa.binary())
        if with_content:
            segments = zip(
                passages["content"].take(row).to_pylist(), start.tolist(), end.tolist()
            )
            content = pa.array(
                [self.unit.join(self.unit.split(text)[a:b]) for text, a, b in segments],
                pa.binary(),
            )
        columns = [
            owner,
            tag,
            offset + start,
            offset + end,
            passages["echoes"].take(row),
            parts,
            content,
        ]
        return pa.record_batch(
            columns, names=[*ROW_KEY, "start", "end", "echoes", "parts", "content"]
        )

    def _remove(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, "content", _TEXT_BATCH_BYTES):
            all_spans = [spans or [] for spans in batch["spans"].to_pylist()]
            sizes, cleaned_texts = [], []
            for text, spans in zip(batch["content"].to_pylist(), all_spans):
                tokens = self.unit.split(text)
                bounds = [
                    0,
                    *(
                        bound
                        for span in spans
                        for bound in (span["start"], span["end"])
                    ),
                    len(tokens),
                ]
                segments = (
                    self.unit.join(tokens[a:b])
                    for a, b in zip(bounds[::2], bounds[1::2])
                    if a < b
                )
                sizes.append(len(tokens))
                cleaned_texts.append(self.unit.separator.join(segments))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "n_removed": [
                        sum(span["end"] - span["start"] for span in spans)
                        for spans in all_spans
                    ],
                    "spans": pa.array(all_spans, batch["spans"].type),
                    "kept": cleaned_texts,
                }
            )


def _deduplicate_passages(
    passages: Iterable[tuple[int, int, bytes]], echoes: list[int] | None
) -> Iterable[tuple]:
    """Return each distinct passage's start, anchor, content and copy offsets, combined with the text's ``echoes``."""
    distinct, offsets_by_content = {}, {}
    for start, anchor, content in passages:
        if content in distinct:
            offsets_by_content.setdefault(content, [0]).append(
                start - distinct[content][0]
            )
        else:
            distinct[content] = start, anchor, content, echoes
    for content, offsets in offsets_by_content.items():
        distinct[content] = *distinct[content][:3], [
            offset + base for offset in offsets for base in echoes or [0]
        ]
    return distinct.values()
