"""Spark session configuration and the shared directory for intermediate results."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from millwright.errors import InputError

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Trials and micro-batches reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BROADCAST_BYTES = "spark.millwright.broadcastBytes"
HOT_GROUP_ROWS = "spark.millwright.hotGroupRows"
SMALL_FIT_ROWS = "spark.millwright.smallFitRows"
TREE_ROWS = "spark.millwright.treeRows"


def build_session(
    app_name: str = "millwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. The master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_hot_group_rows(spark: SparkSession) -> int:
    """Return the row count a skewed key or group must exceed before it may be split across tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "100000"))


def get_small_fit_rows(spark: SparkSession) -> int:
    """Return the maximum labelled row count for training with Spark ML's built-in, row-by-row estimators."""
    return int(spark.conf.get(SMALL_FIT_ROWS, "50000"))


def get_tree_rows(spark: SparkSession) -> int:
    """Return the maximum labelled row count for training trees without sampling. Unlimited by default."""
    return int(spark.conf.get(TREE_ROWS, str(sys.maxsize)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach and that outlives them: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] not in ("local", "local-cluster"):
            raise InputError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="millwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files before expensive parsing. Inputs with enough partitions are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], max_workers: int = 10
) -> list[Result]:
    """Submit independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
