"""Split incoming readings into train, test and stream sets."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from millwright.errors import InputError
from millwright.jobs.manifests import build_manifest
from millwright.operators.deliveries import parse_lines
from millwright.operators.splits import SPLIT_SEED, exact_split
from millwright.schemas import CSV_NAMES
from millwright.session import cached, run_concurrently
from millwright.sources.deliveries import read_csv_lines
from millwright.sources.folders import Folder
from millwright.sources.readings import load_readings, save_readings

SPLIT_FILES = {"train": "train.parquet", "test": "test.parquet", "stream": "stream.csv"}
_LINE_KEY = ("file_id", "line_no")


class DatasetSplit:
    """The train, test and stream splits from the latest commit in an output folder."""

    def __init__(self, spark: SparkSession, output_folder: str):
        folder = Folder(spark, output_folder)
        commit_no = folder.last_commit()
        if commit_no == 0:
            raise InputError(f"No partition has been written to {output_folder} yet.")
        self._spark = spark
        self.folder = folder.commit_path(commit_no)

    def path(self, name: str) -> str:
        """Return the path of the 'train', 'test' or 'stream' split."""
        return f"{self.folder}/{SPLIT_FILES[name]}"

    def load(self, name: str) -> DataFrame:
        """Load the readings of one split."""
        return load_readings(self._spark, self.path(name))

    def read(self) -> DataFrame:
        """Return the union of all three splits, with a ``split_name`` column."""
        split_dfs = [
            self.load(name).withColumn("split_name", lit(name)) for name in SPLIT_FILES
        ]
        return reduce(DataFrame.unionByName, split_dfs)

    def malformed(self) -> DataFrame:
        """Read the malformed lines excluded from the splits, with their text and reject reason."""
        return self._spark.read.parquet(f"{self.folder}/malformed")

    def manifest(self) -> DataFrame:
        """Read the manifest of the split files: MD5, size and file count."""
        return self._spark.read.parquet(f"{self.folder}/manifest")


def split_folder(
    spark: SparkSession, input_folder: str, output_folder: str, seed: int = SPLIT_SEED
) -> DatasetSplit:
    """Split the CSV files in a folder; see ``split_dataset``."""
    return split_dataset(read_csv_lines(spark, input_folder), output_folder, seed)


def split_dataset(
    lines: DataFrame, output_folder: str, seed: int = SPLIT_SEED
) -> DatasetSplit:
    """Split well-formed lines exactly 70/15/15 and write them with standard column names and lineage columns.

    A rerun replaces all three splits atomically. Earlier splits are retained for the models trained on them.
    """
    spark = lines.sparkSession
    output = Folder(spark, output_folder)
    is_rejected = col("reject_reason").isNotNull()
    rejected_text = when(is_rejected, col("line_text")).alias("line_text")
    parsed_df = parse_lines(lines).select(
        *CSV_NAMES, *_LINE_KEY, "reject_reason", rejected_text
    )
    with cached(parsed_df), output.new_commit(output.last_commit() + 1) as commit:
        split_df = exact_split(
            parsed_df.filter(~is_rejected).select(*CSV_NAMES, *_LINE_KEY),
            _LINE_KEY,
            seed=seed,
        )
        paths = {
            name: f"{commit.path}/{file_name}"
            for name, file_name in SPLIT_FILES.items()
        }

        def write_split(name: str) -> None:
            df = split_df.filter(col("split_name") == name).drop("split_name")
            save_readings(df.withColumnsRenamed(CSV_NAMES), paths[name])

        malformed_df = parsed_df.filter(is_rejected).select(
            *_LINE_KEY, "reject_reason", "line_text"
        )
        write_malformed = partial(
            malformed_df.write.parquet, f"{commit.path}/malformed"
        )
        run_concurrently(
            spark,
            [write_malformed, *(partial(write_split, name) for name in SPLIT_FILES)],
        )
        build_manifest(spark, *paths.values()).write.parquet(f"{commit.path}/manifest")
    return DatasetSplit(spark, output_folder)
