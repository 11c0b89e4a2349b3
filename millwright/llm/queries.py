"""Predefined corpus queries over ``documents``, ``labels`` and ``embeddings``. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    col,
    crc32,
    sha2,
    size,
)

from millwright.llm.corpus import require
from millwright.llm.embedding_dedup import embedding_duplicates
from millwright.llm.exact_dedup import exact_duplicates
from millwright.llm.language import fit_languages
from millwright.llm.mixing import Curriculum, Mixer
from millwright.llm.near_dedup import near_duplicates
from millwright.llm.segmentation import PieceModel
from millwright.llm.sketches import SimilarityRule
from millwright.llm.substring_dedup import remove_earlier_passages
from millwright.llm.suffix_dedup import remove_repeated_bytes
from millwright.llm.token_counts import count_tokens
from millwright.llm.toxicity import fit_toxicity
from millwright.session import ensure_min_partitions, new_work_dir
from millwright.sources.tables import table_path

CONTEXT_TOKENS = 4096
# The weights average 3, 1 and 2. The first source group dominates early in training and the second at the end.
MIXER = Mixer(
    Curriculum.in_turn([(4, 3, 2), (0.5, 0.75, 2), (1.5, 2.5, 1.5)]),
    budget=1.5,
    max_epochs=2,
    seed=42,
)


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path under ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require(
        bool(model_dir),
        "Set TOKENIZER_DIR to the folder that holds the tokenizer files.",
    )
    return os.path.join(model_dir, "piece_bpe_32k.model")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicates(read(spark, data_dir), SimilarityRule(threshold=0.85))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct segmentations per document, one per epoch, and check that both round-trip."""
    return PieceModel.load(spark, resolve_piece_model_path()).sample(
        read(spark, data_dir), samples=MIXER.max_epochs
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents and keep the latest in each group."""
    return exact_duplicates(read(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read(spark, data_dir)
    held_out = _assign_fold(4) == 2
    predictions = fit_languages(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of at least 13 words that appear in an earlier document, and hash the remaining text."""
    cleaned = remove_earlier_passages(read(spark, data_dir), window=13)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated substring of at least 400 bytes, and hash the remaining bytes."""
    cleaned = remove_repeated_bytes(read(spark, data_dir), length=400)
    n_spans = size("spans").cast("long")
    digest = sha2("kept_bytes", 256)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a training mix of 1.5 times the corpus size, using each document at most twice."""
    position_bounds = {
        "first_position": array_min("positions"),
        "last_position": array_max("positions"),
    }
    plan = (
        MIXER.plan(read(spark, data_dir)).withColumns(position_bounds).drop("positions")
    )
    return plan.orderBy(asc_nulls_last("first_position"), "doc_id")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    return embedding_duplicates(
        read(spark, data_dir, "embeddings"), threshold=0.93, group_col="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = read(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    scored = ensure_min_partitions(docs).select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using a fresh cache, and flag documents that exceed the context length."""
    counts = count_tokens(
        read(spark, data_dir),
        resolve_piece_model_path(),
        new_work_dir(spark, "token-cache"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
