"""Intermediate tables that survive executor loss and are deleted when their operator finishes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from millwright.session import new_work_dir

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as Parquet in a new scratch directory on shared storage.

    Unlike a checkpoint, a scratch table is compressed and supports column pruning. The directory is deleted
    on exit, so any result used outside the ``with`` block must be checkpointed first.
    """
    scratch_dir = new_work_dir(spark, "corpus")
    table_ids = count()

    def write_scratch(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield write_scratch
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
