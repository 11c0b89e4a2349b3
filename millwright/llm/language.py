"""Language identification by cross-parsing (Ziv and Merhav).

A suffix automaton is built from labelled reference text for each language. A document is greedily parsed
into the longest phrases each automaton accepts, and the language with the lowest cost is predicted. Phrase
counts are converted to bits, since a phrase costs more to encode against a longer reference.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from millwright.llm.batches import Batches, slice_by_bytes, offsets
from millwright.llm.corpus import require, select_texts
from millwright.session import materialize, ensure_min_partitions

UNDETERMINED = "und"
_PASSAGE_CHARACTERS = 256
# Texts are split into lanes of this size and parsed in lockstep. A lane boundary adds at most one phrase per language.
_LANE_BYTES = 256
_TEXT_BATCH_BYTES = 1 << 22
_PADDING = b"\x00"
_LETTER_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_TRANSITION_DTYPE = np.dtype([("state", "<i4"), ("byte", "u1"), ("target", "<i4")])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: each language's phrase cost and prior cost in bits, and its suffix automaton."""

    languages: list[str]
    phrase_bits: np.ndarray
    prior_bits: np.ndarray
    automata: Broadcast

    def predict(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each input row.

        The score is the fraction of bits the predicted language saves relative to eight bits per byte. Texts
        that are null or contain no letters get 'und' with score 0, as do all texts if the model has no languages.
        Predictions depend only on the text, so ids may be null or duplicated. Ties go to the language with
        more training documents, and then to the first by name.
        """
        texts = ensure_min_partitions(select_texts(docs, id_col, text_col))
        texts = texts.withColumn(
            "content", make_valid_utf8(col("content").cast("string"))
        )
        return texts.mapInArrow(
            self._predict, "doc_id long, lang_pred string, score double"
        )

    def _predict(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, "content", _TEXT_BATCH_BYTES):
            predictions = np.full(len(batch), UNDETERMINED, object)
            scores = np.zeros(len(batch))
            valid_indices = np.flatnonzero(
                pc.match_substring_regex(batch["content"], r"\pL")
            )
            if len(valid_indices) and self.languages:
                texts = _normalise(batch["content"].take(valid_indices))
                bits = (
                    count_phrases(self.automata.value, texts) * self.phrase_bits
                    + self.prior_bits
                )
                predictions[valid_indices] = np.array(self.languages, object)[
                    bits.argmin(axis=1)
                ]
                scores[valid_indices] = np.maximum(
                    0, 1 - bits.min(axis=1) / [8 * len(text) for text in texts]
                )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )


def fit_languages(
    docs: DataFrame,
    passages_per_language: int = 400,
    most_passages: int = 16_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on a bounded sample of the rows that have a language label and at least one letter.

    Each language's reference is up to ``passages_per_language`` distinct 256-character passages, sampled by
    hash from anywhere in the texts. With many languages, the ``most_passages`` budget is split evenly
    between them. This bounds the model size at about 6 kB per passage.
    """
    text = make_valid_utf8(col(text_col).cast("string")).alias("text")
    has_letter = col("text").rlike(r"\p{L}")
    labelled = docs.select(col(lang_col).cast("string").alias("lang"), text).filter(
        isnotnull("lang") & has_letter
    )
    lang_stats = materialize(_count_by_language(labelled))
    counts = dict(lang_stats.select("lang", "rows").take(most_passages + 1))
    require(
        len(counts) <= most_passages,
        f"{lang_col} has more values than most_passages can give a passage to.",
    )
    sample_size = min(passages_per_language, most_passages // max(len(counts), 1))
    sampled = materialize(
        _sample_by_language(labelled, lang_stats, sample_size, seed=1)
    )
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARACTERS}}}"), 0)
    passages = sampled.select("lang", explode(chunks).alias("text")).filter(has_letter)
    passages = _sample_by_language(
        passages, _count_by_language(passages), sample_size, seed=2
    )
    sorted_by_hash = sort_array(collect_list(struct(xxhash64("text"), "text")))["text"]
    references = passages.groupBy("lang").agg(
        F.slice(sorted_by_hash, 1, sample_size).alias("texts")
    )
    model_rows = sorted(
        references.mapInArrow(
            _build_automata, "lang string, size long, automaton binary"
        ).collect()
    )
    doc_counts = np.array([counts[row.lang] for row in model_rows], float)
    return LanguageModel(
        languages=[row.lang for row in model_rows],
        # A phrase is encoded as its start offset in the reference plus one byte for its length.
        phrase_bits=np.log2([row.size for row in model_rows]) + 8,
        prior_bits=-np.log2(doc_counts / doc_counts.sum()),
        automata=docs.sparkSession.sparkContext.broadcast(
            [np.frombuffer(row.automaton, _TRANSITION_DTYPE) for row in model_rows]
        ),
    )


def suffix_automaton(text: bytes) -> np.ndarray:
    """Return the transitions of the text's suffix automaton, whose paths from state 0 are exactly its substrings."""
    transitions = [{}]
    link = [-1]
    length = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte], state = last, link[state]
        if state < 0:
            continue
        target = link[last] = transitions[state][byte]
        if length[target] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            link.append(link[target])
            length.append(length[state] + 1)
            link[target] = link[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte], state = clone, link[state]
    return np.array(
        [
            (state, *edge)
            for state, edges in enumerate(transitions)
            for edge in edges.items()
        ],
        _TRANSITION_DTYPE,
    )


def count_phrases(automata: list[np.ndarray], texts: list[bytes]) -> np.ndarray:
    """Count the phrases in the greedy parse of each text by each automaton. Texts must not contain zero bytes."""
    lane_counts = [len(text) // _LANE_BYTES + 1 for text in texts]
    padded = b"".join(
        text.ljust(count * _LANE_BYTES, _PADDING)
        for text, count in zip(texts, lane_counts)
    )
    transposed = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.tobytes()
    phrase_counts = np.zeros((len(automata), sum(lane_counts)), np.int32)
    for automaton, count in zip(automata, phrase_counts):
        columns, table = _build_transition_table(automaton)
        entry = np.zeros_like(count)
        for column in np.frombuffer(transposed.translate(columns), np.uint8).reshape(
            _LANE_BYTES, -1
        ):
            entry = table.take((entry >> 1) + column)
            count += entry & 1
    return np.add.reduceat(phrase_counts, offsets(lane_counts)[:-1], axis=1).T


def _build_transition_table(automaton: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Return a byte-to-column mapping and a flattened transition table.

    Each entry packs the next state's row offset with a low bit that flags the start of a phrase. Missing
    transitions fall back to those of state 0. Column 0 is for bytes not in the reference, and column 1 for padding.
    """
    alphabet = np.sort(automaton["byte"][automaton["state"] == 0])
    columns = np.zeros(256, np.uint8)
    width = len(alphabet) + 2
    columns[ord(_PADDING)], columns[alphabet] = 1, np.arange(2, width)
    slots = automaton["state"] * width + columns[automaton["byte"]]
    entries = automaton["target"] * (2 * width)
    entries[slots < width] |= 1
    fallback = np.zeros(width, np.int32)
    fallback[0], fallback[slots[slots < width]] = 1, entries[slots < width]
    table = np.tile(fallback, automaton["target"].max() + 1)
    table[slots] = entries
    return columns.tobytes(), table


def _normalise(texts: pa.StringArray) -> list[bytes]:
    """Lower-case the texts and surround each word with single spaces.

    ASCII digits and punctuation are treated as separators because they carry no language signal.
    """
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        b" ".join([b"", *text.translate(_LETTER_TABLE).split(), b""])
        for text in lowered
    ]


def _count_by_language(texts: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct text count for each language."""
    return texts.groupBy("lang").agg(
        F.count("*").alias("rows"), approx_count_distinct("text").alias("distinct")
    )


def _sample_by_language(
    texts: DataFrame, lang_stats: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample slightly more than ``sample_size`` distinct texts per language, or all if there are fewer.

    Only the sampled rows are shuffled.
    """
    expected_size = sample_size + 4 * math.sqrt(sample_size) + 16
    is_sampled = pmod(xxhash64(lit(seed), "text"), "distinct") < expected_size
    return (
        texts.join(broadcast(lang_stats), "lang")
        .filter(is_sampled)
        .select("lang", "text")
        .distinct()
    )


def _build_automata(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, passages in zip(batch["lang"].to_pylist(), batch["texts"]):
            reference = b"".join(_normalise(passages.values))
            automaton = suffix_automaton(reference).tobytes()
            yield pa.record_batch(
                {"lang": [lang], "size": [len(reference)], "automaton": [automaton]}
            )
