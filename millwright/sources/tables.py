"""Read the plant tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.operators.reshape import require_columns
from millwright.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a plant table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a plant table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named plant tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def get_column_names(table: str) -> list[str]:
    """Return the column names of a plant table."""
    return StructType.fromDDL(TABLE_SCHEMAS[table]).names


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select a plant table's columns, cast to their declared types, followed by any extra columns."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    require_columns(df, schema.names)
    cast_columns = [
        df[field.name].try_cast(field.dataType).alias(field.name) for field in schema
    ]
    return df.select(
        *cast_columns, *(name for name in df.columns if name not in schema.names)
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of run parameters, that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
