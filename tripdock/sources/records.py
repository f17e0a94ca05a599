"""Shared steps for parsing CSV lines into typed columns, used by all CSV sources.

Each file's header is resolved once to a *layout*, which holds the position of each declared column. Every record
carries its file's layout, so a single plan can read files with different headers, accessing fields by position.

Don't filter on the columns added by :func:`with_parsed_values` until they are materialized or shuffled: predicate
pushdown would make Spark split each line once per field.

Functions with a ``_sql`` suffix return Spark SQL expressions.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tripdock.functions.codegen import without_codegen
from tripdock.functions.csv import split_fields
from tripdock.functions.names import backquoted, sql_map, sql_text, sql_string_array
from tripdock.functions.values import is_missing, is_cast_safe, parse_as
from tripdock.schema import CsvSchema

MALFORMED = "broken"
INVALID_VALUE = "invalid_value"

CORRUPT = "damaged"
NO_HEADER = "no_header"
BAD_HEADER = "bad_header"
BAD_RECORDS = "bad_records"
VALID = "sound"


def header_names_sql(header_expr: str, schema: CsvSchema) -> str:
    """Return SQL for a header's column names with aliases resolved; empty if it is malformed, not UTF-8 or null."""
    names_expr = f"coalesce(if(is_valid_utf8({header_expr}), {split_fields(header_expr)}, NULL), array())"
    if not schema.aliases:
        return names_expr
    return f"transform({names_expr}, spelled -> coalesce({sql_map(schema.aliases)}[spelled], spelled))"


def header_layout_sql(names_expr: str, schema: CsvSchema) -> list[str]:
    """Return SQL for ``width`` (the column count) and ``slots`` (:func:`column_positions_sql` of declared columns)."""
    return [
        f"size({names_expr}) AS width",
        f"{column_positions_sql(names_expr, sql_string_array(schema.types))} AS slots",
    ]


def column_positions_sql(names_expr: str, expected_expr: str) -> str:
    """Return SQL for the first zero-based index of each expected column in ``names_expr``, or -1 if it is absent."""
    return f"transform({expected_expr}, wanted_name -> int(array_position({names_expr}, wanted_name)) - 1)"


def missing_column_count_sql(names_expr: str, expected_columns: Iterable[str]) -> str:
    """Return SQL that counts the expected columns missing from a header."""
    return f"bigint(size(array_except({sql_string_array(expected_columns)}, {names_expr})))"


def with_header_names(files_df: DataFrame, schema: CsvSchema) -> DataFrame:
    """Parse each ``header`` into ``names`` and add ``header_fault``: ``no_header``, ``bad_header`` or null."""
    error_expr = f"""
        CASE WHEN header IS NULL THEN '{NO_HEADER}'
             WHEN {missing_column_count_sql("names", schema.required)} > 0 THEN '{BAD_HEADER}'
        END"""
    headers_df = files_df.selectExpr(
        "*", f"{header_names_sql('header', schema)} AS names"
    )
    return headers_df.selectExpr("*", f"{error_expr} AS header_fault")


def file_verdict_sql(bad_count_expr: str) -> str:
    """Return SQL for a file's validation status: its ``header_fault`` if set, else ``bad_records`` or ``sound``."""
    return (
        f"coalesce(header_fault, if({bad_count_expr} > 0, '{BAD_RECORDS}', '{VALID}'))"
    )


def with_fields(records_df: DataFrame) -> DataFrame:
    """Split ``line`` into ``fields``; null if the line is malformed, isn't UTF-8 or has more than ``width`` fields."""
    split_df = records_df.selectExpr(
        "*", f"if(is_valid_utf8(line), {split_fields('line')}, NULL) AS parts"
    )
    return split_df.selectExpr(
        "* EXCEPT (parts)", "if(size(parts) <= width, parts, NULL) AS fields"
    )


def with_parsed_values(
    records_df: DataFrame, schema: CsvSchema, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Parse records with ``line``, ``width`` and ``slots`` columns into typed values.

    Adds the declared columns (null where a field is absent, missing or invalid) and ``fault``: ``broken``,
    ``invalid_value`` or null. ``column_names`` defaults to :func:`positional_column_names`. Set the names here
    instead of renaming later: each renamed input of ``fault`` doubles the constraints that the optimizer infers.
    """
    column_names = column_names or positional_column_names(schema)
    raw_exprs = [
        f"{_field_sql(index)} AS text_{index}" for index in range(len(column_names))
    ]
    parse_exprs = [
        parse_as(
            f"text_{index}",
            data_type,
            schema.missing_tokens,
            schema.time_format,
            plain="is_plain",
        )
        for index, data_type in enumerate(schema.types.values())
    ]
    value_exprs = [
        f"{without_codegen(expr)} AS {backquoted(name)}"
        for expr, name in zip(parse_exprs, column_names, strict=True)
    ]
    invalid_cases = " ".join(
        f"WHEN {condition} THEN '{INVALID_VALUE}'"
        for condition in _invalid_conditions(schema, column_names)
    )
    error_expr = (
        without_codegen(
            f"CASE WHEN fields IS NULL THEN '{MALFORMED}' {invalid_cases} END"
        )
        + " AS fault"
    )
    split_df = with_fields(
        records_df.selectExpr("*", f"{is_cast_safe('line')} AS is_plain")
    )
    return (
        split_df.selectExpr("*", *raw_exprs)
        .selectExpr("*", *value_exprs)
        .selectExpr("*", error_expr)
    )


def positional_column_names(schema: CsvSchema) -> list[str]:
    """Return positional names for the declared columns, which can't collide with internal columns or each other."""
    return [f"value_{index}" for index in range(len(schema.types))]


def invalid_fields_sql(schema: CsvSchema) -> str:
    """Return SQL for an array of a parsed record's invalid fields: ``column_name``, ``declared_type``, ``raw_value``."""
    conditions = _invalid_conditions(schema, positional_column_names(schema))
    error_exprs = [
        f"if({conditions[index]}, struct("
        f"{sql_text(name)} AS column_name, '{data_type}' AS declared_type, {_field_sql(index)} AS raw_value), NULL)"
        for index, (name, data_type) in enumerate(schema.types.items())
    ]
    return f"array_compact(array({', '.join(error_exprs)}))"


def _field_sql(index: int) -> str:
    return f"get(fields, slots[{index}])"


def _invalid_conditions(schema: CsvSchema, column_names: Sequence[str]) -> list[str]:
    return [
        f"{backquoted(name)} IS NULL AND NOT {is_missing(_field_sql(index), schema.missing_tokens)}"
        for index, name in enumerate(column_names)
    ]
