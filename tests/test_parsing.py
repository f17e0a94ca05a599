"""Test CSV splitting and type conversion against pure Python on all short strings of edge-case characters."""

import math
import re
from itertools import product

from pyspark.sql.functions import expr

from tests.support import assert_rows_equal
from tripdock.functions.csv import split_fields
from tripdock.functions.values import infer_type, is_cast_safe, parse_as
from tripdock.session import create_local_dataframe

LONG_NUMBERS = [
    "9" * 18,
    "9" * 19,
    "9223372036854775807",
    "9223372036854775807.0",
    "-9223372036854775809",
    "9" * 400,
]


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def make_text_df(spark, texts: list[str]):
    return create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(8)


def parse_bigint(text: str) -> int | None:
    match = re.fullmatch(r" *([+-]?[0-9]+)(\.0*)? *", text)
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def parse_double(text: str) -> float | None:
    match = re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text)
    return float(text) if match and math.isfinite(float(text)) else None


def parse_fields(line: str) -> list[str] | None:
    fields, rest = [], line + ","
    while rest:
        match = re.match(r'"((?:[^"]|"")*+)",|(?!")([^,]*),', rest)
        if not match:
            return None
        fields.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        rest = rest[match.end() :]
    return fields


def test_cast_fast_path_matches_reference_parsers(spark):
    texts = [
        *generate_all_strings("01 .-", 5),
        *generate_all_strings('1.+,:"NTYde\t', 3),
        *LONG_NUMBERS,
    ]
    conversions = [
        f"{parse_as('text', dtype, plain=is_cast_safe('text'))} AS as_{dtype}"
        for dtype in ("bigint", "double")
    ]
    expected = [(text, parse_bigint(text), parse_double(text)) for text in texts]
    assert_rows_equal(
        make_text_df(spark, texts).selectExpr("text", *conversions), expected
    )


def test_inferred_types_match_reference_parsers(spark):
    def infer_expected_type(text: str) -> str:
        if parse_bigint(text) is not None and "." not in text:
            return "bigint"
        return "string" if parse_double(text) is None else "double"

    texts = [*generate_all_strings("09 .-:e", 4), *LONG_NUMBERS]
    inferred_df = (
        make_text_df(spark, texts).groupBy("text").agg(expr(infer_type("text")))
    )
    assert_rows_equal(
        inferred_df, [(text, infer_expected_type(text)) for text in texts]
    )


def test_split_fields_parses_or_rejects_all_quote_and_comma_combinations(spark):
    lines = generate_all_strings('a",', 8)
    fields = make_text_df(spark, lines).selectExpr("text", split_fields("text"))
    assert_rows_equal(fields, [(line, parse_fields(line)) for line in lines])
