"""Tests for casting string columns. The invalid values are synthetic test data."""

from datetime import datetime

import pytest

from tests.support import assert_rows_equal
from tripdock.operators.columns import cast_columns, nullify_missing_tokens
from tripdock.schema import CsvSchema


@pytest.fixture
def texts(spark):
    return lambda *values: spark.createDataFrame(
        list(enumerate(values)), "place bigint, `a.b` string"
    )


def test_nullifies_only_exact_missing_tokens(texts):
    assert_rows_equal(
        nullify_missing_tokens(texts("N/A", "", "none", " ", None)),
        enumerate([None, None, "none", " ", None]),
    )


def test_bigint_cast_preserves_precision(texts):
    cast_df = cast_columns(
        texts("1.0", " 9007199254740993 ", "NaN", None), CsvSchema({"a.b": "bigint"})
    )
    assert_rows_equal(cast_df, enumerate([1, 9007199254740993, None, None]))


@pytest.mark.parametrize(
    ("data_type", "text"),
    [
        ("bigint", "1.5"),
        ("double", "1e999"),
        ("boolean", "Y"),
        ("timestamp_ntz", "2021-02-30 00:00:00"),
    ],
)
def test_invalid_value_raises_when_strict_and_is_null_otherwise(texts, data_type, text):
    schema = CsvSchema({"a.b": data_type})
    with pytest.raises(Exception, match=f"Invalid {data_type} in column a.b: {text}"):
        cast_columns(texts(text), schema).collect()
    assert_rows_equal(cast_columns(texts(text), schema, strict=False), [(0, None)])


def test_parses_custom_timestamp_format(texts):
    schema = CsvSchema({"a.b": "timestamp_ntz"}, time_format="MM/dd/yyyy hh:mm:ss a")
    cast_df = cast_columns(
        texts("03/14/2021 02:30:00 AM", "soon", "NA"), schema, strict=False
    )
    assert_rows_equal(cast_df, enumerate([datetime(2021, 3, 14, 2, 30), None, None]))


def test_custom_format_rejects_invalid_timestamps_and_accepts_default_format(texts):
    schema = CsvSchema({"a.b": "timestamp_ntz"}, time_format="MM/dd/yyyy HH:mm:ss")
    invalid_timestamps = [
        "3/4/2021 10:00:00",
        "02/30/2021 10:00:00",
        "03/04/2021 10:00:00 or so",
    ]
    cast_df = cast_columns(
        texts("2021-03-04 10:00:00", *invalid_timestamps), schema, strict=False
    )
    assert_rows_equal(cast_df, enumerate([datetime(2021, 3, 4, 10), None, None, None]))


def test_rejects_unsupported_type(texts):
    with pytest.raises(ValueError, match="Unsupported type"):
        cast_columns(texts("1"), CsvSchema({"a.b": "money"}))
