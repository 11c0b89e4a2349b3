"""Helpers for unpivoting columns and selecting one row per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    max_by,
    stack,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import NumericType

from millwright.errors import InputError
from millwright.functions.numbers import finite_or_null


def explode_records(records: Sequence[Mapping[str, Column | str]]) -> Column:
    """Return a generator column that emits one row per record. Records must share field names and types."""
    values = [record[name] for record in records for name in records[0]]
    return stack(lit(len(records)), *values).alias(*records[0])


def require_columns(rows: DataFrame, columns: Sequence[str]) -> None:
    """Raise a descriptive ``InputError`` if any of the columns are missing from the DataFrame."""
    if missing := [name for name in columns if name not in rows.columns]:
        raise InputError(
            f"Unknown columns: {', '.join(missing)}. The data has {', '.join(rows.columns)}."
        )


def get_numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the DataFrame's numeric columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``column_name`` and either ``number`` or ``text``, dropping null, NaN and infinite values."""
    require_columns(rows, columns)
    numeric_cols = get_numeric_columns(rows)
    null_double = lit(None).cast("double")
    null_string = lit(None).cast("string")
    records = [
        {
            "column_name": lit(name),
            "number": (
                finite_or_null(col(name).cast("double"))
                if name in numeric_cols
                else null_double
            ),
            "text": null_string if name in numeric_cols else col(name).cast("string"),
        }
        for name in columns
    ]
    return rows.select(*id_cols, explode_records(records)).filter(
        col("number").isNotNull() | col("text").isNotNull()
    )


def fill_missing_labels(
    rows: DataFrame, group_cols: Sequence[str], label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Return one row per group for each of ``labels``, filling missing combinations with nulls.

    ``rows`` must be unique per group and label. With no ``group_cols``, even empty input yields every label.
    """
    value_cols = [name for name in rows.columns if name not in (*group_cols, label_col)]
    entry = when(col(label_col).isNotNull(), struct(label_col, struct(*value_cols)))
    grouped = rows.groupBy(*group_cols).agg(
        map_from_entries(collect_list(entry)).alias("_found")
    )
    exploded = grouped.withColumn(
        label_col, explode(lit(list(labels)).cast("array<string>"))
    )
    label_values = try_element_at("_found", col(label_col))
    return exploded.select(
        *group_cols, label_col, *(label_values[name].alias(name) for name in value_cols)
    )


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, plus aggregates over all rows for that key.

    Unlike a ranking window, this uses partial aggregation, so a hot key shuffles only one row per task.
    An aggregate replaces any column with the same name.
    """
    value_cols = [name for name in rows.columns if name not in (*key, *aggregates)]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    grouped = rows.groupBy(*key).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*key, "_latest.*", *aggregates).select(
        *dict.fromkeys([*rows.columns, *aggregates])
    )
