"""Strict JSON record parsing. Only top-level keys are read, and duplicate keys resolve to the last value.

Nearly all records are flat objects of numbers and short strings. A fast path matches these with one regex
and extracts their values as substrings. All others fall back to ``from_json``, which on its own ignores
trailing text, parses ``5`` and ``"5"`` to the same string and cannot distinguish a missing key from a null.
The text is rewritten in three ways to work around this:

* every string, key or value, is wrapped in markers, so quoted values can be identified;
* an unmarked sentinel key is inserted before the last brace, and is parsed only if that brace ends the object;
* defaults are prepended, so any later occurrence of the same key overrides them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    coalesce,
    concat,
    concat_ws,
    from_json,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    try_validate_utf8,
    unbase64,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from millwright.functions.costly import evaluate_once
from millwright.functions.numbers import as_column, finite_or_null

_MARKER = "~"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_SIMPLE_MEMBER_PATTERN = r'"\w{1,99}+": ?(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+|"[\w .-]*+")'
_SIMPLE_OBJECT_PATTERN = rf"\A\{{{_SIMPLE_MEMBER_PATTERN}(?:, ?{_SIMPLE_MEMBER_PATTERN})*+\}}{_WHITESPACE_PATTERN}\z"
_OBJECT_BODY_PATTERN = rf"(?s)\A{_WHITESPACE_PATTERN}\{{(.*)\}}{_WHITESPACE_PATTERN}\z"
_STRING_CONTENT_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
# Spark's parser rejects very long keys. No requested key is that long, so their content is not captured.
_STRING_PATTERN = rf'"(?:(?:[^"\\]|\\.){{1000,}}+(?="{_WHITESPACE_PATTERN}:)|({_STRING_CONTENT_PATTERN}))"'
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "malformed"}


def base64_text(payload: Column | str) -> Column:
    """Decode a payload to text, returning null unless it is padded base64 of valid UTF-8."""
    payload = as_column(payload)
    is_base64 = (octet_length(payload) % 4 == 0) & payload.rlike(
        r"\A[\p{Alnum}+/]*+={0,2}\z"
    )
    return when(is_base64, try_validate_utf8(unbase64(payload).cast("string")))


def to_base64(content: Column | str) -> Column:
    """Encode text or bytes as base64, removing the line breaks that Spark inserts."""
    return replace(base64(as_column(content).cast("binary")), lit("\r\n"))


def is_empty_object(text: Column) -> Column:
    """Return true if the text is an empty JSON object."""
    return text.rlike(
        rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}\}}{_WHITESPACE_PATTERN}\z"
    )


def parse_object(
    text: Column, keys: Sequence[str], defaults: Mapping[str, float] | None = None
) -> Column:
    """Parse ``keys`` (word characters only) into a struct for ``ParsedObject``. Select it as a top-level column."""
    defaults = {key: str(value) for key, value in (defaults or {}).items()}
    fast_path = when(
        text.rlike(_SIMPLE_OBJECT_PATTERN), _extract_simple_fields(text, keys, defaults)
    )
    return evaluate_once(fast_path.otherwise(_rewrite_and_parse(text, keys, defaults)))


class ParsedObject:
    """Typed accessors for a column produced by ``parse_object``. Type mismatches return null."""

    def __init__(self, parsed: Column | str):
        self._parsed = as_column(parsed)

    def is_complete(self) -> Column:
        """Return true if the text was exactly one complete JSON object, ignoring whitespace. Never null."""
        return self._parsed["closed"].isNotNull() & self._parsed["malformed"].isNull()

    def string(self, key: str) -> Column:
        """Return the content of a quoted value."""
        token = self._token(key)
        return when(token.startswith(_MARKER), token.substr(lit(2), length(token) - 2))

    def number(self, key: str) -> Column:
        """Return a finite, unquoted number as a double."""
        return finite_or_null(self._token(key).try_cast("double"))

    def integer(self, key: str) -> Column:
        """Return an unquoted 32-bit integer. Decimals such as ``1.0`` return null."""
        return self._digits(key).try_cast("int")

    def identifier(self, key: str) -> Column:
        """Return a string or integer value as a string."""
        return coalesce(self.string(key), self._digits(key))

    def as_text(self, key: str) -> Column:
        """Return a string's content, or the text of any other non-null value."""
        return coalesce(self.string(key), replace(self._token(key), lit(_MARKER)))

    def _digits(self, key: str) -> Column:
        token = self._token(key)
        return when(token.rlike(_INTEGER_PATTERN), token)

    def _token(self, key: str) -> Column:
        return self._parsed[_mark_key(key)]


def numbers_to_json(numbers: Mapping[str, Column]) -> Column:
    """Serialize numeric columns to a JSON object. Unlike ``to_json``, this leaves NaN unquoted."""
    members = [
        concat(lit(f'"{key}": '), number.cast("string"))
        for key, number in numbers.items()
    ]
    return concat(lit("{"), concat_ws(", ", *members), lit("}"))


def _mark_key(key: str) -> str:
    return _MARKER + key + _MARKER


def _extract_simple_fields(
    text: Column, keys: Sequence[str], defaults: Mapping[str, str]
) -> Column:
    def extract_token(key: str) -> Column:
        after_key = substring_index(text, f'"{key}":', -1)
        value = ltrim(substring_index(substring_index(after_key, ",", 1), "}", 1))
        token = when(text.contains(f'"{key}":'), replace(value, lit('"'), lit(_MARKER)))
        return token.otherwise(defaults.get(key)).alias(_mark_key(key))

    return struct(
        *map(extract_token, keys),
        lit("").alias("closed"),
        lit(None).cast("string").alias("malformed"),
    )


def _rewrite_and_parse(
    text: Column, keys: Sequence[str], defaults: Mapping[str, str]
) -> Column:
    members = regexp_replace(
        regexp_extract(text, _OBJECT_BODY_PATTERN, 1),
        _STRING_PATTERN,
        f'"{_MARKER}$1{_MARKER}"',
    )
    prefix = "{" + "".join(
        f'"{_mark_key(key)}":{value},' for key, value in defaults.items()
    )
    # Spark also accepts +Infinity, +INF and -INF, which no JSON writer produces.
    infinity_pattern = r"\+Inf|INF"
    has_invalid_infinity = text.rlike(infinity_pattern) & regexp_replace(
        text, _STRING_PATTERN, ""
    ).rlike(infinity_pattern)
    rewritten = when(is_empty_object(text), lit(prefix + '"closed":""}')).when(
        ~has_invalid_infinity, concat(lit(prefix), members, lit(',"closed":""}'))
    )
    field_names = [*map(_mark_key, keys), "closed", "malformed"]
    return from_json(
        rewritten,
        StructType([StructField(name, StringType()) for name in field_names]),
        _JSON_OPTIONS,
    )
