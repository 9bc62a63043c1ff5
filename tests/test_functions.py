"""Tests for tokenization, number and date parsing, and timestamp keys."""

import datetime as dt
import itertools

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillwatch.functions import dates, tokens
from tillwatch.functions.shop import platform

SHORT_TEXTS = [
    "".join(chars)
    for length in range(7)
    for chars in itertools.product("a, :", repeat=length)
]


def evaluate_column_function(spark, values, function) -> dict:
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return dict(df.select("value", function(F.col("value"))).collect())


def reference_split(text: str, separator: str) -> list[str]:
    fields = text.split(separator)
    while text and fields and not fields[-1]:
        fields.pop()
    return fields


def test_comma_fields_matches_reference_for_all_short_strings(spark):
    assert evaluate_column_function(spark, SHORT_TEXTS, tokens.comma_fields) == {
        text: reference_split(text, ",") for text in SHORT_TEXTS
    }


def test_log_tokens_matches_reference_for_all_short_strings(spark):
    def reference_tokenize(text):
        fields = [text]
        for separator in ", :":
            fields = [
                token for field in fields for token in reference_split(field, separator)
            ]
        return fields

    assert evaluate_column_function(spark, SHORT_TEXTS, tokens.log_tokens) == {
        text: reference_tokenize(text) for text in SHORT_TEXTS
    }


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            tokens.comma_fields,
            {None: None, "a,\n": ["a", "\n"], "a" + "," * 50_000: ["a"]},
        ),
        (tokens.log_tokens, {None: None, "a: b": ["a", "b"], "a, b": ["a", "", "b"]}),
        (tokens.host_tokens, {None: None, "": [], "  a  b\tc ": ["a", "b\tc"]}),
        (
            tokens.finite_number,
            {"1": 1.0, "-1.5": -1.5, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01},
        ),
        (
            tokens.finite_number,
            dict.fromkeys(
                [
                    "",
                    ".",
                    "NaN",
                    "inf",
                    "1e999",
                    "1,5",
                    "1d",
                    "0x1p3",
                    "1\n",
                    "1\t",
                    "１",
                ]
            ),
        ),
        (
            tokens.small_integer,
            {
                "007": 7,
                "999999999": 999_999_999,
                "1000000000": None,
                "+1": None,
                "1\n": None,
            },
        ),
        (
            dates.parse_day,
            {"20240229": dt.date(2024, 2, 29), "99991231": dt.date(9999, 12, 31)},
        ),
        (
            dates.parse_day,
            dict.fromkeys(
                [
                    "",
                    "20230229",
                    "2024-03-1",
                    "20240301 ",
                    "20240301\n",
                    "2024031T",
                    "00000101",
                ]
            ),
        ),
        (
            dates.parse_dashed_day,
            {"2024-03-01": dt.date(2024, 3, 1), "2024-3-1": None, "0000-00-00": None},
        ),
        (
            lambda _: platform("value"),
            {
                "pc": "pc",
                "iOS": "iOS",
                "ios": "android",
                "pc ": "android",
                None: "android",
            },
        ),
    ],
)
def test_string_parsing(spark, function, expected):
    assert evaluate_column_function(spark, expected, function) == expected


def test_timestamp_keys_use_utc_regardless_of_session_timezone(spark):
    expected = {
        0: 19700101000000,
        -1: 19691231235959,
        1710374399999999: 20240313235959,
        1710374400000000: 20240314000000,
    }
    assert (
        evaluate_column_function(
            spark,
            expected,
            lambda micros: dates.timestamp_key(F.timestamp_micros(micros)),
        )
        == expected
    )
