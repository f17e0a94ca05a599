"""Column conversions for any DataFrame, regardless of source format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tripdock.functions.codegen import without_codegen
from tripdock.functions.names import backquoted, sql_text
from tripdock.functions.values import is_missing, null_if_missing, parse_as
from tripdock.schema import MISSING_TOKENS, CsvSchema


def with_constant(df: DataFrame, name: str, value: int) -> DataFrame:
    """Add a run parameter as a constant bigint column."""
    return df.withColumn(name, lit(value).cast("bigint"))


def nullify_missing_tokens(
    df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in all string columns."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: expr(null_if_missing(backquoted(name), tokens)) for name in string_cols}
    )


def cast_columns(df: DataFrame, schema: CsvSchema, *, strict: bool = True) -> DataFrame:
    """Cast the string columns declared in ``schema``, leaving other columns unchanged.

    With ``strict``, an invalid value fails any job that reads its column. Otherwise, it becomes null.
    """
    cast_exprs = {}
    for name, data_type in schema.types.items():
        column = backquoted(name)
        value = parse_as(column, data_type, schema.missing_tokens, schema.time_format)
        if strict:
            error_expr = f"raise_error(concat({sql_text(f'Invalid {data_type} in column {name}: ')}, {column}))"
            value = f"coalesce({value}, if(NOT {is_missing(column, schema.missing_tokens)}, {error_expr}, NULL))"
        cast_exprs[name] = expr(without_codegen(value))
    return df.withColumns(cast_exprs)
