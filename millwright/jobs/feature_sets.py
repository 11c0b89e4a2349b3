"""Feature set storage. Each set is saved with its build parameters and a version that models can reference."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from millwright.errors import InputError
from millwright.operators.manifests import fingerprint
from millwright.sources.folders import Folder

_METADATA_FILE = "_feature_set.json"


@dataclass(frozen=True)
class FeatureSet:
    """A stored feature set. Its ``version`` is a deterministic hash of the feature names, parameters and data."""

    rows: DataFrame
    version: str
    features: list[str]
    params: dict[str, Any]


def write_feature_set(
    df: DataFrame, path: str, features: Sequence[str], **params: Any
) -> FeatureSet:
    """Write ``df`` as the latest version of the feature set at ``path``. Earlier versions remain readable."""
    spark = df.sparkSession
    folder = Folder(spark, path)
    metadata = {"features": list(features), "params": params}
    with folder.new_commit(folder.last_commit() + 1) as staging_dir:
        df.write.parquet(f"{staging_dir.path}/rows")
        written_df = spark.read.schema(df.schema).parquet(f"{staging_dir.path}/rows")
        hash_input = json.dumps(
            [metadata, written_df.agg(fingerprint(df.columns)).first()[0]],
            sort_keys=True,
        )
        version = hashlib.md5(hash_input.encode(), usedforsecurity=False).hexdigest()
        staging_dir.write_json(_METADATA_FILE, {"version": version, **metadata})
    return read_feature_set(spark, path, version)


def read_feature_set(
    spark: SparkSession, path: str, version: str | None = None
) -> FeatureSet:
    """Read the given version of a feature set (default: latest)."""
    folder = Folder(spark, path)
    for commit_number in range(folder.last_commit(), 0, -1):
        metadata = Folder(spark, folder.commit_path(commit_number)).read_json(
            _METADATA_FILE
        )
        if version in (None, metadata["version"]):
            return FeatureSet(
                spark.read.parquet(f"{folder.commit_path(commit_number)}/rows"),
                **metadata,
            )
    raise InputError(
        f"{path} holds no feature set" + (f" of version {version}." if version else ".")
    )
