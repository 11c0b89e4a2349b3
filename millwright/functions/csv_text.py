"""Column expressions for splitting CSV lines and converting their fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from millwright.functions.numbers import as_column, finite_or_null

DECIMAL_PATTERN = r"\A-?[0-9]++(\.[0-9]++)?\z"
SHORT_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
STRIPPED_NAME_CHARS = "[]<"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into any number of fields, unquoting but not trimming them.

    ``from_csv`` needs the field count in advance, but it varies between deliveries. Quotes that do
    not enclose a whole field are treated as literal characters.
    """
    line = as_column(line)
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(
        field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"),
        replace(content, lit('""'), lit('"')),
    ).otherwise(field)


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or invalid.

    Numeric types require a plain decimal within the type's range. Integer types truncate toward zero.
    """
    if data_type == "string":
        return when(field != "", field)
    if data_type == "double":
        return when(
            field.rlike(DECIMAL_PATTERN), finite_or_null(field.try_cast("double"))
        )
    return when(
        field.rlike(DECIMAL_PATTERN), substring_index(field, ".", 1).try_cast(data_type)
    )


def format_plain_decimal(number: Column | str) -> Column:
    """Format a double without scientific notation so it round-trips through ``cast_field``."""
    number = as_column(number)
    text = number.cast("string")
    # No double needs more than 340 decimal places.
    fixed_point = regexp_replace(
        format_string("%.340f", number), r"(\.[0-9]+?)0*\z", "$1"
    )
    return when(text.contains("E"), fixed_point).otherwise(text)


def clean_name(name: Column | str) -> Column:
    """Sanitize a column name for ML estimators: strip square brackets and '<', and replace spaces with underscores."""
    return translate(name, " " + STRIPPED_NAME_CHARS, "_")
