"""Remove passages that already appear in an earlier document, using one FM-index per shard."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millwright.llm.batches import offsets
from millwright.llm.corpus import ROW_KEY, row_key, select_texts
from millwright.llm.fm_index import FmIndex
from millwright.llm.passages import (
    WORDS,
    WindowMatches,
    RepeatedWindowFinder,
    whole_text_columns,
)
from millwright.llm.scratch import scratch_tables
from millwright.session import ensure_min_partitions

_PASSAGES_PER_INDEX = 8192


def remove_earlier_passages(
    docs: DataFrame,
    window: int = 13,
    shard_rows: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also appears in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets
    (zero-based, end-exclusive), and ``kept_text``, the remaining words joined by single spaces. Words are split
    on ASCII whitespace and compared verbatim, and windows are matched against the original input. A null text
    has no words. Rows with the same id are not deduplicated against each other, and null ids sort last.
    ``shard_rows`` is the passage count above which an anchor is split. It does not affect the result.
    """
    finder = RepeatedWindowFinder(
        WORDS,
        window,
        (window + 1) // 2,
        partial(_find_repeated_windows, window),
        _PASSAGES_PER_INDEX,
        shard_rows,
    )
    texts = ensure_min_partitions(select_texts(docs, id_col, text_col)).select(
        "*", *row_key()
    )
    with scratch_tables(docs.sparkSession) as write_scratch:
        passages = finder.cut(
            texts.select(*ROW_KEY, *whole_text_columns(), "content"), write_scratch
        )
        cleaned = finder.remove(
            texts, finder.spans(write_scratch(passages), write_scratch)
        )
    kept_text = col("kept").cast("string").alias("kept_text")
    return cleaned.select(
        "doc_id", col("size").alias("n_words"), "n_removed", "spans", kept_text
    )


def _find_repeated_windows(window: int, passages: pa.RecordBatch) -> WindowMatches:
    """Index each distinct passage under its earliest document, then query the FM-index for windows seen earlier."""
    encoded = passages["content"].dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    doc_rank = np.unique(passages["owner"].to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )
    min_doc_rank = np.full(len(encoded.dictionary), len(doc_rank), np.int32)
    np.minimum.at(min_doc_rank, passage_ids, doc_rank)

    words = pc.split_pattern(encoded.dictionary, b" ")
    word_offsets = words.offsets.to_numpy()
    symbols = np.insert(
        words.values.dictionary_encode().indices.to_numpy() + 1, word_offsets[1:], 0
    )
    match_lengths = FmIndex(symbols, min_doc_rank).matching_statistics(
        symbols, min_doc_rank
    )

    sizes = np.diff(word_offsets)[passage_ids] + 1
    starts = offsets(sizes)
    words_remaining = np.repeat(starts[1:] - 1, sizes) - np.arange(starts[-1])
    is_match = (
        match_lengths[
            np.repeat(np.flatnonzero(symbols == 0)[passage_ids], sizes)
            - words_remaining
        ]
        >= window
    )
    is_match |= np.repeat(doc_rank > min_doc_rank[passage_ids], sizes)
    is_full_window = words_remaining >= window
    return WindowMatches(
        starts, repeated=is_full_window & is_match, first=is_full_window & ~is_match
    )
