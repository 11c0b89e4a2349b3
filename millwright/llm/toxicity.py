"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its lowercased words and their prefixes, which approximate stems. Each term has a linear
weight and a latent factor vector, so the model can learn interactions: for example, that an insult and a
group's name are toxic together even though neither is toxic alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
)

from millwright.llm.batches import (
    Batches,
    slice_by_bytes,
    offsets,
    find_run_starts,
    to_arrays,
)
from millwright.llm.corpus import id_as_long, require, select_texts, to_utf8_bytes
from millwright.llm.factorization import Machine, fit_factorization_machine
from millwright.llm.hashing import hash_each
from millwright.llm.scratch import scratch_tables
from millwright.session import ensure_min_partitions

_STEM_LENGTHS = (4, 5, 6, 7, 8)
_HASH_BITS = 36
_TEXT_BATCH_BYTES = 1 << 20
_WORD_BYTE_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)
# G-test critical values for the association between a term and the label, at p = 0.005 and p = 0.0001.
_TELLING, _CERTAIN = 8.0, 15.0
# Weight decay bounds. Highly significant terms get the minimum, and decay increases as significance drops.
_LEAST_DECAY, _MOST_DECAY = 0.03, 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and its vocabulary of sorted term hashes."""

    vocabulary: np.ndarray
    machine: Machine

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that a whole text is toxic. Null, empty and unknown texts score as having no terms."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            chunks = slice_by_bytes(
                [pa.record_batch({"text": texts})], "text", _TEXT_BATCH_BYTES
            )
            scores = [
                self.machine.probabilities(
                    *_extract_terms(chunk["text"], self.vocabulary), len(chunk)
                )
                for chunk in chunks
            ]
            return pa.array(np.concatenate([[], *scores]))

        return arrow_udf(predict_batch, "double")(
            _to_valid_utf8(to_utf8_bytes(text_col))
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below the threshold. Rows are scored independently, without a shuffle."""
        return docs.filter(self.score(text_col) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 15_000,
    max_predictive_terms: int = 8192,
    max_context_terms: int = 128,
    rank: int = 8,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1. If an id has several labels, the maximum is used.

    Training uses a seeded sample of at most ``rows_per_label`` documents per label, reweighted to the true
    class proportions. Identical texts are deduplicated. The vocabulary holds the ``max_predictive_terms`` terms most
    associated with the label and the ``max_context_terms`` most frequent, which may matter only in interactions.
    If either class is missing, every text gets the same score: the smoothed positive rate, or 1/3 with no labels.
    """
    require(
        rows_per_label >= 1 and rank >= 0,
        "rows_per_label must be positive, and rank cannot be negative.",
    )
    texts = select_texts(docs, id_col, text_col)
    doc_labels = labels.select(
        id_as_long(labels, id_col).alias("doc_id"),
        col(label_col).cast("int").alias("label"),
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    with scratch_tables(docs.sparkSession) as materialize:
        doc_labels = materialize(
            doc_labels.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        num_clean, num_toxic = _count_labels(doc_labels)
        prior = (num_toxic + 1) / (num_clean + num_toxic + 3)
        strata = (
            doc_labels.filter(col("label") == label).orderBy(
                xxhash64(lit(seed), "doc_id")
            )
            for label in (0, 1)
        )
        sampled_labels = reduce(
            DataFrame.union, (stratum.limit(rows_per_label) for stratum in strata)
        )
        sample = texts.join(broadcast(sampled_labels), "doc_id").select(
            _to_valid_utf8(col("content")).alias("text"), "label"
        )
        sample = ensure_min_partitions(
            materialize(sample.distinct().filter(lit(bool(num_clean and num_toxic))))
        )
        counts = sample.mapInArrow(
            _count_terms, "term long, clean long, toxic long"
        ).groupBy("term")
        counts = materialize(
            counts.agg(
                *(F.sum(name).alias(name) for name in ("clean", "toxic"))
            ).filter("clean + toxic > 1")
        )
        counts = counts.withColumn("evidence", _g_statistic(*_count_labels(sample)))
        g_stats = _get_top_terms(
            counts.filter(col("evidence") >= _TELLING),
            col("evidence"),
            max_predictive_terms,
        )
        g_stats |= _get_top_terms(
            counts, col("clean") + col("toxic"), max_context_terms
        )
        vocabulary = np.array(sorted(g_stats), np.int64)
        examples = sample.withColumn("draw", xxhash64("text"))
        examples = examples.mapInArrow(
            partial(_build_examples, vocabulary),
            "label int, draw long, terms array<int>",
        )
        examples = examples.toArrow().sort_by("draw")
    terms_by_label = [
        to_arrays(examples.filter(pc.field("label") == label)["terms"].combine_chunks())
        for label in (0, 1)
    ]
    decay_scale = np.exp([(_CERTAIN - g_stats[term]) / 2 for term in vocabulary])
    penalties = np.clip(_LEAST_DECAY * decay_scale, _LEAST_DECAY, _MOST_DECAY) / max(
        len(examples), 1
    )
    return ToxicityModel(
        vocabulary,
        fit_factorization_machine(terms_by_label, prior, penalties, rank, seed),
    )


def _to_valid_utf8(content: Column) -> Column:
    return make_valid_utf8(content.cast("string"))


def _count_labels(labelled_df: DataFrame) -> tuple[int, int]:
    return tuple(
        labelled_df.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    )


def _get_top_terms(counts: DataFrame, sort_col: Column, limit: int) -> dict[int, float]:
    return dict(
        counts.orderBy(sort_col.desc(), "term").select("term", "evidence").take(limit)
    )


def _g_statistic(total_clean: int, total_toxic: int) -> Column:
    """Return the likelihood-ratio (G-test) statistic for the 2x2 contingency table of term and label."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    clean = col("clean")
    toxic = col("toxic")
    total = lit(total_clean + total_toxic)
    joint_sum = sum_xlogx(clean, toxic, total_clean - clean, total_toxic - toxic, total)
    return 2 * (
        joint_sum
        - sum_xlogx(
            clean + toxic, total - clean - toxic, lit(total_clean), lit(total_toxic)
        )
    )


def _extract_terms(
    texts: pa.StringArray, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, term) pairs. Terms are hashes, or indices into ``vocabulary`` if given."""
    normalized = [
        text.translate(_WORD_BYTE_TABLE)
        for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]
    tokens = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    encoded = tokens.values.dictionary_encode()
    word_idx = encoded.indices.to_numpy()
    row_idx = tokens.value_parent_indices().to_numpy().astype(np.int64)
    words = pc.replace_substring_regex(encoded.dictionary, r"[^\pL\pM\pN]", "")
    word_lengths = pc.utf8_length(words).to_numpy()
    pairs = []
    for stem_length in (0, *_STEM_LENGTHS):
        eligible_idx = np.flatnonzero(word_lengths >= max(stem_length, 1))
        stems = (
            pc.utf8_slice_codeunits(words.take(eligible_idx), 0, stem_length)
            if stem_length
            else words.take(eligible_idx)
        )
        stems = stems.cast(pa.binary()).dictionary_encode()
        hashes = (
            hash_each(stems.dictionary.to_numpy(False)) >> (64 - _HASH_BITS)
        ).view(np.int64) ^ stem_length
        if vocabulary is not None:
            vocab_idx = vocabulary.searchsorted(hashes)
            hashes = np.where(
                np.append(vocabulary, -1)[vocab_idx] == hashes, vocab_idx, -1
            )
        term_ids = np.full(len(words), -1)
        term_ids[eligible_idx] = hashes[stems.indices.to_numpy()]
        term_ids = term_ids.take(word_idx)
        pairs.append((row_idx << _HASH_BITS | term_ids).compress(term_ids >= 0))
    pairs = np.sort(np.concatenate(pairs))
    return np.divmod(pairs[find_run_starts(pairs)], 1 << _HASH_BITS)


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_bytes(batches, "text", _TEXT_BATCH_BYTES):
        row_idx, terms = _extract_terms(batch["text"])
        term_label_keys = np.sort(2 * terms + batch["label"].to_numpy()[row_idx])
        run_bounds = np.append(
            find_run_starts(term_label_keys >> 1), len(term_label_keys)
        )
        toxic_counts = np.diff(offsets(term_label_keys & 1)[run_bounds])
        yield pa.record_batch(
            {
                "term": term_label_keys[run_bounds[:-1]] >> 1,
                "clean": np.diff(run_bounds) - toxic_counts,
                "toxic": toxic_counts,
            }
        )


def _build_examples(
    vocabulary: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_bytes(batches, "text", _TEXT_BATCH_BYTES):
        row_idx, terms = _extract_terms(batch["text"], vocabulary)
        term_lists = pa.ListArray.from_arrays(
            row_idx.searchsorted(np.arange(len(batch) + 1)), terms.astype(np.int32)
        )
        yield pa.record_batch(
            {"label": batch["label"], "draw": batch["draw"], "terms": term_lists}
        )
