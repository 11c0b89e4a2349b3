"""SentencePiece encoding with subword regularisation, and decoding.

Each text gets several distinct segmentations, sampled without replacement from all valid segmentations
of the whole text. A segmentation's probability is proportional to the product of its piece probabilities
raised to the power ``alpha``. A unigram model provides these probabilities directly. A BPE model only
ranks its pieces, so their probabilities are derived from Zipf's law.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from millwright.llm.batches import Batches, slice_by_bytes, to_list_array
from millwright.llm.corpus import id_as_long, require, select_texts
from millwright.llm.lattice import Lattice, PieceTrie
from millwright.session import ensure_min_partitions

_SAMPLE_SCHEMA = "sample_no int, piece_ids array<int>, log_probability double, log_inclusion double, lossless boolean"
_SPACE_MARKER = "▁"
_FALLBACK_PENALTY = 10.0
_BYTES_PER_LATTICE = 1 << 18


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, broadcast to the executors."""

    _processor: Broadcast
    _tables: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> PieceModel:
        """Load a ``.model`` file on the driver and broadcast it."""
        processor = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        return cls(
            *map(
                spark.sparkContext.broadcast,
                (processor, _build_vocab_tables(processor)),
            )
        )

    def sample(
        self,
        docs: DataFrame,
        samples: int = 2,
        alpha: float = 0.5,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        position_col: str | None = None,
    ) -> DataFrame:
        """Return ``samples`` segmentations per input row, one row each, or all of them if the text has fewer.

        ``log_inclusion`` is the segmentation's log inclusion probability for a sample of this size. Weighted
        by ``exp(log_probability - log_inclusion)``, the rows give unbiased estimates over all segmentations.
        ``lossless`` is true if ``piece_ids`` decode to the original text. A null or empty text has a single
        empty segmentation. Sampling depends only on the seed and the row's key (null is a valid key), so it
        is deterministic across reruns, task retries and duplicate rows.

        The key is the id. If a mix repeats a document, set ``position_col`` to the integer column that identifies
        each copy. It is added to the key, so copies are sampled independently, and is returned as ``position``.
        """
        require(
            samples >= 1 and alpha >= 0,
            "Sampling needs at least one sample, and an alpha of 0 or more.",
        )
        extra_cols = (
            [id_as_long(docs, position_col).alias("position")] if position_col else []
        )
        texts = ensure_min_partitions(select_texts(docs, id_col, text_col, *extra_cols))
        key_cols = texts.drop("content").columns
        schema = ", ".join([*(f"{name} long" for name in key_cols), _SAMPLE_SCHEMA])
        seeded = texts.withColumn("seed", xxhash64(lit(seed), *key_cols))
        return seeded.mapInArrow(
            lambda batches: self._sample(batches, key_cols, samples, alpha), schema
        )

    def decode(self, piece_ids: Column | str) -> Column:
        """Decode an array of piece ids to text. Nulls are preserved, and control pieces produce no output."""

        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return pa.array(self._spell(id_lists), pa.string())

        return arrow_udf(decode_pieces, "string")(piece_ids)

    def _sample(
        self, batches: Batches, key_cols: list[str], n_samples: int, alpha: float
    ) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in slice_by_bytes(batches, "content", _BYTES_PER_LATTICE):
            trie = trie or _build_trie(self._tables.value, alpha)
            texts = [
                content.decode(errors="replace")
                for content in batch["content"].to_pylist()
            ]
            rngs = list(
                map(
                    np.random.default_rng,
                    batch["seed"].to_numpy().view(np.uint64).tolist(),
                )
            )
            sampled = Lattice(trie, list(map(self._normalise, texts))).sample(
                n_samples, rngs
            )
            records = [
                (row, i, *sample)
                for row, samples in enumerate(sampled)
                for i, sample in enumerate(samples)
            ]
            row_indices, sample_numbers, pieces, log_probability, log_inclusion = zip(
                *records
            )
            piece_ids = to_list_array(pieces).cast(pa.list_(pa.int32()))
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(pa.array(row_indices))
                        for name in key_cols
                    },
                    "sample_no": pa.array(sample_numbers, pa.int32()),
                    "piece_ids": piece_ids,
                    "log_probability": np.array(log_probability),
                    "log_inclusion": np.array(log_inclusion),
                    "lossless": [
                        decoded == texts[row]
                        for row, decoded in zip(row_indices, self._spell(piece_ids))
                    ],
                }
            )

    def _normalise(self, text: str) -> bytes:
        """Apply the model's normalisation with plain spaces, keeping literal space markers if nothing else changes."""
        normalised = self._processor.value.normalize(text).replace(_SPACE_MARKER, " ")
        if _SPACE_MARKER in text and normalised.endswith(
            text.replace(_SPACE_MARKER, " ")
        ):
            normalised = normalised[: -len(text)] + text
        return normalised.encode()

    def _spell(self, id_lists: pa.ListArray) -> list[str | None]:
        tables = self._tables.value
        surfaces = pa.ListArray.from_arrays(
            id_lists.offsets, tables["surfaces"].take(id_lists.values)
        )
        joined = pc.if_else(
            id_lists.is_valid(), pc.binary_join(surfaces, b""), None
        ).to_pylist()
        return [
            (
                None
                if raw is None
                else raw.decode(errors="replace").removeprefix(tables["prefix"])
            )
            for raw in joined
        ]


def _build_vocab_tables(processor: SentencePieceProcessor) -> dict:
    """Build the vocabulary lookup arrays, including a sparse representation of the trie."""
    piece_ids = range(processor.get_piece_size())
    surfaces = [
        processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ").encode()
        for piece_id in piece_ids
    ]
    fallback_ids = np.full(256, processor.unk_id())
    normal_ids = []
    for piece_id in piece_ids:
        if processor.is_byte(piece_id):
            surfaces[piece_id] = bytes([int(surfaces[piece_id][1:-1], 16)])
            fallback_ids[ord(surfaces[piece_id])] = piece_id
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces[piece_id] = processor.decode([piece_id]).encode()
        elif not processor.is_unused(piece_id):
            normal_ids.append(piece_id)
    scores = np.array([processor.get_score(piece_id) for piece_id in normal_ids])
    if (scores == scores.round()).all():
        zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(zipf_weights / zipf_weights.sum())
    log_probabilities = np.full(len(piece_ids), scores.min() - _FALLBACK_PENALTY)
    log_probabilities[normal_ids] = scores
    transitions, terminal_nodes = {}, []
    for piece_id in normal_ids:
        node = 0
        for byte in surfaces[piece_id]:
            node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
        terminal_nodes.append(node)
    node_to_piece = np.full(len(transitions) + 1, -1)
    node_to_piece[terminal_nodes] = normal_ids
    return {
        "moves": np.array(list(transitions)),
        "piece_at": node_to_piece,
        "log_probabilities": log_probabilities,
        "fallback": fallback_ids,
        "bytewise": processor.is_byte(int(fallback_ids[0])),
        "within_words": not any(
            b" " in surfaces[piece_id].lstrip(b" ") for piece_id in normal_ids
        ),
        "surfaces": pa.array(surfaces),
        "prefix": " " if processor.normalize("a").startswith(_SPACE_MARKER) else "",
    }


def _build_trie(tables: dict, alpha: float) -> PieceTrie:
    n_nodes = len(tables["piece_at"])
    transitions = np.zeros(256 * n_nodes, np.min_scalar_type(n_nodes))
    transitions[tables["moves"]] = np.arange(1, n_nodes)
    vocab_args = (tables[name] for name in ("fallback", "bytewise", "within_words"))
    return PieceTrie(
        transitions,
        tables["piece_at"],
        alpha * tables["log_probabilities"],
        *vocab_args,
    )
