"""Corpus pipeline that turns raw documents into sampled token ids with their training positions.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
processes the full output of the previous stage. All stages except the last preserve their input columns,
including any extra ones. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from millwright.llm.corpus import require
from millwright.llm.exact_dedup import drop_exact_duplicates
from millwright.llm.near_dedup import drop_near_duplicates
from millwright.llm.queries import MIXER, resolve_piece_model_path, read
from millwright.llm.segmentation import PieceModel
from millwright.llm.sketches import SimilarityRule
from millwright.llm.stored_order import with_stored_position
from millwright.llm.toxicity import fit_toxicity
from millwright.session import build_session, new_work_dir
from millwright.sources.folders import Folder

_INPUTS = "_inputs.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fitted to the labelled corpus. Null text is scored as empty."""
    return fit_toxicity(read(spark, sf_dir), read(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. Rows with no words or a null id are all kept."""
    return drop_near_duplicates(docs, SimilarityRule(threshold=0.8, shingle_words=5))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice by source weight, in curriculum order. Rows with no words are excluded."""
    return MIXER.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row its ``position`` in the mix and sample two distinct segmentations.

    Null or empty text gets an empty segmentation. Each copy of a document is sampled independently.
    The rows with ``sample_no`` 0, ordered by position, form a complete training run.
    """
    positioned_df = with_stored_position(docs, "doc_id", "text")
    return PieceModel.load(spark, resolve_piece_model_path()).sample(
        positioned_df, samples=2, position_col="position"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet under ``output_dir`` (default: a new subdirectory of the shared directory),
    which the next stage reads. The mixed documents' files are in training order when sorted by name.

    A stage's directory appears only once it is complete, so a rerun with the same ``output_dir`` resumes
    after the last completed stage. Resuming fails if the input files have changed since then.
    """
    output = Folder(spark, output_dir or new_work_dir(spark, "corpus-pipeline"))
    docs = read(spark, sf_dir)
    fingerprints = {
        table: _files_fingerprint(read(spark, sf_dir, table))
        for table in ("documents", "labels")
    }
    for name, stage in STAGES:
        path = f"{output.path}/{name}"
        if output.exists(name):
            unchanged = (
                output.exists(f"{name}/{_INPUTS}")
                and output.read_json(f"{name}/{_INPUTS}") == fingerprints
            )
            require(
                unchanged,
                f"{path} was made from other input. Choose a new output folder.",
            )
        else:
            with output.new_folder(path) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
                staging_dir.write_json(_INPUTS, fingerprints)
        docs = spark.read.parquet(path)
    return docs


def _files_fingerprint(table: DataFrame) -> int | None:
    """Hash the path, size and modification time of every file that has rows, without reading data columns."""
    metadata = table.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata.file_path, metadata.file_size, metadata.file_modification_time
    )
    return (
        table.select(file_hash.alias("file")).distinct().agg(bit_xor("file")).first()[0]
    )


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the stages; an interrupted run in it is resumed"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    run(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()
