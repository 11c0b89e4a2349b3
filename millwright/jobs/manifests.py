"""Build and store manifests that record a dataset's contents at the time it was used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.operators.manifests import digest_files, with_dataset_version
from millwright.sources.folders import Folder
from millwright.sources.stored import StoredTable


def build_manifest(spark: SparkSession, *folders: str) -> DataFrame:
    """Build a manifest of all data files under the given folders."""
    paths = [Folder(spark, folder).require() for folder in folders]
    return with_dataset_version(
        digest_files(spark.read.load(paths, "binaryFile", recursiveFileLookup=True))
    )


def has_manifest_changed(manifest: DataFrame, table: StoredTable) -> bool:
    """Return True if the dataset version differs from the stored one, or no manifest is stored."""
    return table.version == 0 or _get_dataset_version(
        table.read()
    ) != _get_dataset_version(manifest)


def update_manifest(manifest: DataFrame, table: StoredTable) -> bool:
    """Overwrite the stored manifest if the dataset has changed, and return whether it was written."""
    changed = has_manifest_changed(manifest, table)
    if changed:
        table.replace(manifest)
    return changed


def _get_dataset_version(manifest: DataFrame) -> str | None:
    first_row = manifest.select("dataset_version").first()
    return first_row.dataset_version if first_row else None
