"""Tests for column expressions using handwritten cases and Python reference results. All malformed text is synthetic."""

import csv
import json
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, md5, struct

from millwright.functions import csv_text, risk
from millwright.functions.costly import isolate_codegen, evaluate_once
from millwright.functions.json_text import (
    ParsedObject,
    base64_text,
    parse_object,
    to_base64,
)
from millwright.functions.times import bin_start
from tests.helpers import make_df


def evaluate_expression(spark, data_type, values, expression):
    df = make_df(spark, f"no int, x {data_type}", *enumerate(values))
    return [
        row.y
        for row in sorted(df.select("no", expression(col("x")).alias("y")).collect())
    ]


def parse_with_spark(spark, texts):
    df = make_df(spark, "no int, x string", *enumerate(texts)).withColumn(
        "doc", parse_object(col("x"), ["a"])
    )
    doc = ParsedObject("doc")
    parsed_df = df.select("no", doc.is_complete(), doc.number("a"), doc.string("a"))
    return [row[1:] for row in sorted(parsed_df.collect())]


def parse_with_python(text):
    try:
        document = json.loads(text)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    value = document.get("a")
    is_number = type(value) in (int, float) and math.isfinite(value)
    return float(value) if is_number else None, (
        value if isinstance(value, str) else None
    )


def assert_parsed_like_python(spark, texts):
    for text, (is_complete, *values) in zip(
        texts, parse_with_spark(spark, texts), strict=True
    ):
        assert (tuple(values) if is_complete else None) == parse_with_python(
            text
        ), text[:200]


def test_json_objects_are_parsed_strictly(spark):
    texts = [
        *(
            '{"a": 1}',
            '{"a": "1"}',
            '{"a": 1, "a": 2.5}',
            '{"a": 1, "a": null}',
            '{"a": "x", "a": -1e3}',
            '{"A": 1}',
        ),
        *(
            '{"a": NaN}',
            '{"a": -Infinity}',
            '{"a": 1e999}',
            '{"a": true}',
            '{"a": [1]}',
            '{"b": {"a": 1}}',
            " {\n} ",
        ),
        *(
            '{"a": 1} x',
            '{"a": 1}}',
            '{"a": 1}{"a": 2}',
            '{"a": 1,}',
            "{'a': 1}",
            '{"a": 01}',
            '{"a": +INF}',
            "{,}",
        ),
        *(
            '{"a": {"b": 1}',
            '{"a": "}',
            '[{"a": 1}]',
            "5",
            "null",
            "",
            "{",
            "}",
            '{"a": "tab\there"}',
            '{"a": .5}',
        ),
        *(
            '{"\\u0061": 3}',
            '{"a": "q\\"\\\\"}',
            '{"a": "~$1 INF ⚠"}',
            '{"closed": 1, "malformed": 2, "a": 3}',
        ),
        *(
            '{"a":1,"ba":2}',
            '{"b": "a","a":"b c"}\n',
            '{"a": ""}',
            '{"a": 1.}',
            '{"a": -}',
            '{"a": 2E+1, "b": "a"}',
        ),
        json.dumps({"k" * 70_000: 1, "a": 2}),
        json.dumps({"note": 'x\\"' * 50_000, "a": 2}),
        json.dumps(
            {"note": "é" * 9_000, "a": 12.5, "b": [1] * 5_000}, ensure_ascii=False
        ),
    ]
    assert_parsed_like_python(spark, texts)


JSON_VALUE_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**30), 10**30)
    | st.floats()
    | st.text(max_size=6),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from("ab"), children),
    max_leaves=4,
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.sampled_from(["a", "b", '"', "}"]), JSON_VALUE_STRATEGY),
        min_size=3,
        max_size=6,
    )
)
def test_json_parsing_matches_python_after_any_single_character_deletion(
    spark, documents
):
    json_texts = [json.dumps(document, ensure_ascii=False) for document in documents]
    assert_parsed_like_python(
        spark,
        [text[:i] + text[i + 1 :] for text in json_texts for i in range(len(text) + 1)],
    )


def test_payloads_must_be_padded_base64_of_utf8(spark):
    payloads = ["e30=", "e30", "e3 0=", "/w==", "{}", "", None]
    assert evaluate_expression(spark, "string", payloads, base64_text) == [
        "{}",
        None,
        None,
        None,
        None,
        "",
        None,
    ]
    assert evaluate_expression(
        spark, "string", ["ü" * 500], lambda text: base64_text(to_base64(text))
    ) == ["ü" * 500]


def test_split_fields_matches_csv_module(spark):
    lines = [
        "a,b",
        " a , b ",
        ",",
        '"a,b",c',
        '"a""b",""',
        'a"b,c',
        '"",",",',
        '"' + 'x""' * 30_000 + '",y',
    ]
    assert evaluate_expression(spark, "string", lines, csv_text.split_fields) == list(
        csv.reader(lines)
    )
    assert evaluate_expression(spark, "string", [""], csv_text.split_fields) == [[""]]


def test_cast_field_accepts_only_plain_decimals_in_range(spark):
    fields = ["7", "-7.9", "007", "2147483647", "2147483648"]
    fields += ["1e3", "+1", " 1", "1.", ".5", "1,5", "٣", "NaN", "1\n", ""]
    integers = evaluate_expression(
        spark, "string", fields, lambda field: csv_text.cast_field(field, "int")
    )
    doubles = evaluate_expression(
        spark, "string", fields, lambda field: csv_text.cast_field(field, "double")
    )
    assert integers == [7, -7, 7, 2147483647] + [None] * 11
    assert doubles == [7.0, -7.9, 7.0, 2147483647.0, 2147483648.0] + [None] * 10


def test_doubles_round_trip_through_plain_decimal_format(spark):
    numbers = [
        0.1,
        1e-7,
        -2.5e-300,
        5e-324,
        1e7,
        123456789012345678.0,
        1.7976931348623157e308,
    ]
    round_tripped = evaluate_expression(
        spark,
        "double",
        numbers,
        lambda x: csv_text.cast_field(csv_text.format_plain_decimal(x), "double"),
    )
    assert round_tripped == numbers


def test_grade_code_requires_exact_match(spark):
    grades = ["L", "M", "H", "l", " L", "Ｍ", "", None]
    assert (
        evaluate_expression(spark, "string", grades, risk.grade_code)
        == [0, 1, 2] + [None] * 5
    )
    assert (
        evaluate_expression(
            spark, "string", grades, lambda grade: risk.grade_code(grade, 0)
        )
        == [0, 1, 2] + [0] * 5
    )


def test_class_threshold_is_applied_before_rounding(spark):
    predictions = evaluate_expression(
        spark,
        "double",
        [0.5, 0.50004, 0.12345],
        lambda p: struct(*risk.prediction_columns(p).values()),
    )
    assert list(map(tuple, predictions)) == [
        (0, 0.5, "Normal"),
        (1, 0.5, "Danger"),
        (0, 0.1235, "Normal"),
    ]


def test_risk_bands_include_lower_bound(spark):
    bands = evaluate_expression(
        spark,
        "double",
        [0.4999, 0.5, 0.7499, 0.75, math.nan, math.inf, None],
        risk.risk_band,
    )
    assert bands == ["green", "yellow", "yellow", "red", None, None, None]


def test_bin_start_floors_timestamps_before_and_after_epoch(spark):
    timestamps = [
        datetime(2025, 1, 1, 0, 4, 59, 999_999),
        datetime(2025, 1, 1, 0, 5),
        datetime(1969, 12, 31, 23, 59, 1),
    ]
    bin_starts = evaluate_expression(
        spark, "timestamp_ntz", timestamps, lambda ts: bin_start(ts, 300)
    )
    assert bin_starts == [
        datetime(2025, 1, 1),
        datetime(2025, 1, 1, 0, 5),
        datetime(1969, 12, 31, 23, 55),
    ]


def test_expression_wrappers_prevent_whole_stage_codegen_and_reevaluation(spark):
    def get_physical_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    digest = md5(col("id").cast("string"))
    assert get_physical_plan(spark.range(9).select(digest)).startswith("*(1) Project")
    assert get_physical_plan(spark.range(9).select(isolate_codegen(digest))).startswith(
        "Project"
    )
    filtered_df = (
        spark.range(9)
        .select(evaluate_once(digest).alias("digest"))
        .filter("digest > 'a' OR digest < '3'")
    )
    assert get_physical_plan(filtered_df).count("md5") == 1
