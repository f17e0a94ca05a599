"""Profile and validate delivered files before they are loaded.

The audits take a DataFrame of lines (see :mod:`tripdock.sources.lines`) and scan every record of every file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    array_union,
    col,
    count,
    explode,
    expr,
    first,
    inline,
    lag,
    nullifzero,
    posexplode_outer,
    row_number,
    size,
    when,
    zeroifnull,
)

from tripdock.functions.csv import is_non_blank, strip_bom
from tripdock.functions.names import backquoted, sql_map
from tripdock.functions.periods import file_fleet, file_period
from tripdock.functions.values import infer_type, is_missing, null_if_missing
from tripdock.operators.joins import Lookup
from tripdock.schema import POSITION_COLUMNS, TRIP_CSV_SCHEMA, CsvSchema
from tripdock.sources import records as parsing
from tripdock.sources.lines import (
    LineTable,
    extract_file_headers,
    index_findings,
    record_counts,
)


def compute_file_stats(lines: DataFrame) -> DataFrame:
    """Return each file's ``row_count``, ``column_count`` (header fields), ``blank_lines`` and ``short_records``."""
    table = LineTable(lines, CsvSchema())
    is_short = array_size("fields") < col("width")
    short_counts = (
        table.split()
        .groupBy("file_path")
        .agg(F.sum(is_short.cast("int")).alias("short_records"))
    )
    return table.files.join(short_counts, "file_path", "left").select(
        "file_path",
        col("records").alias("row_count"),
        size("names").cast("bigint").alias("column_count"),
        "blank_lines",
        zeroifnull("short_records").alias("short_records"),
    )


def get_first_records(
    lines: DataFrame, limit: int = 5, schema: CsvSchema = TRIP_CSV_SCHEMA
) -> DataFrame:
    """Return the first ``limit`` records of each file, with ``is_good`` and the declared columns (names lowercased).

    The declared columns are null for invalid records. Spark keeps only the leading lines of a file in each task, so
    large files are not shuffled or parsed in full.
    """
    file_window = Window.partitionBy("file_path").orderBy("line_id")
    # Keep the first blank lines too, to identify the file's first line, which may start with a byte-order mark.
    rank_by_line_type = row_number().over(
        Window.partitionBy("file_path", "is_filled").orderBy("line_id")
    )
    first_records = (
        lines.withColumn("is_filled", expr(is_non_blank("line")))
        .withColumn("place", rank_by_line_type)
        .filter(col("place") <= limit + 2)
        .withColumn("place", row_number().over(file_window))
        .withColumn("line", expr(f"if(place = 1, {strip_bom('line')}, line)"))
        .filter(is_non_blank("line"))
        .withColumn("place", row_number().over(file_window))
        .filter(col("place") <= limit + 1)
        .withColumn("header", first("line").over(file_window))
        .filter(col("place") > 1)
        .selectExpr("*", f"{parsing.header_names_sql('header', schema)} AS names")
        .selectExpr(
            "file_path",
            "bigint(place - 2) AS row_index",
            "line",
            *parsing.header_layout_sql("names", schema),
        )
    )
    value_exprs = [
        f"if(fault IS NULL, {value}, NULL) AS {backquoted(name.lower())}"
        for value, name in zip(
            parsing.positional_column_names(schema), schema.types, strict=True
        )
    ]
    return parsing.with_parsed_values(first_records, schema).selectExpr(
        *POSITION_COLUMNS, "fault IS NULL AS is_good", *value_exprs
    )


def profile_column_types(
    lines: DataFrame, schema: CsvSchema = TRIP_CSV_SCHEMA
) -> DataFrame:
    """Return the ``ordinal``, ``null_count``, ``value_count``, and declared and inferred types per file and column."""
    table = LineTable(lines, schema)
    fields = _explode_fields(table).withColumn(
        "value", expr(null_if_missing("field", schema.missing_tokens))
    )
    column_stats = fields.groupBy("file", "ordinal").agg(
        count("field").alias("fields"),
        count("value").alias("value_count"),
        expr(infer_type("value")).alias("inferred_type"),
    )
    # Every well-formed record has a first field, so the highest per-column field count is the number of such records.
    record_count = F.max("fields").over(Window.partitionBy("file_path"))
    declared_type = expr(f"{sql_map(schema.types)}[column_name]")
    return (
        table.columns()
        .filter("is_first")
        .join(column_stats, ["file", "ordinal"], "left")
        .fillna({"fields": 0, "value_count": 0, "inferred_type": "string"})
        .select(
            "file_path",
            "column_name",
            col("ordinal").cast("bigint"),
            (record_count - col("value_count")).alias("null_count"),
            "value_count",
            declared_type.alias("declared_type"),
            "inferred_type",
        )
    )


def count_null_tokens(
    lines: DataFrame, schema: CsvSchema = TRIP_CSV_SCHEMA
) -> DataFrame:
    """Count the ``fields`` and ``files`` that contain each null ``token``, per fleet and column."""
    table = LineTable(lines, schema)
    null_fields = _explode_fields(table).filter(
        is_missing("field", schema.missing_tokens)
    )
    token_counts = null_fields.groupBy(
        "file", "ordinal", col("field").alias("token")
    ).count()
    return (
        token_counts.join(table.columns().filter("is_first"), ["file", "ordinal"])
        .groupBy(file_fleet(col("file_path")).alias("fleet"), "column_name", "token")
        .agg(F.sum("count").alias("fields"), count("*").alias("files"))
        .filter(col("fleet").isNotNull())
    )


def find_cast_failures(
    lines: DataFrame, schema: CsvSchema = TRIP_CSV_SCHEMA
) -> DataFrame:
    """Return one row per field that can't be cast to its declared type, with its position and raw text."""
    failures = when(
        col("fault") == parsing.INVALID_VALUE, expr(parsing.invalid_fields_sql(schema))
    )
    records = (
        LineTable(lines, schema)
        .parsed()
        .select("file_path", "line_id", failures.alias("finding"))
    )
    return index_findings(records).select(*POSITION_COLUMNS, inline("finding"))


def validate_files(lines: DataFrame, schema: CsvSchema = TRIP_CSV_SCHEMA) -> DataFrame:
    """Return each file's period, record and error counts, first bad record index, and ``verdict``."""
    table = LineTable(lines, schema)
    counts_by_error = (
        table.parsed()
        .groupBy("file_path", "fault")
        .agg(count("*").alias("count"), F.min("line_id").alias("first_id"))
    )
    error_stats = Lookup.computed(
        counts_by_error.groupBy("file_path").agg(
            F.sum(when(col("fault") == parsing.MALFORMED, col("count"))).alias(
                "broken_records"
            ),
            F.sum(when(col("fault") == parsing.INVALID_VALUE, col("count"))).alias(
                "invalid_records"
            ),
            F.min(when(col("fault").isNotNull(), col("first_id"))).alias(
                "first_bad_id"
            ),
        ),
        ["file_path"],
    )
    files = (
        table.files.join(error_stats.rows, "file_path", "left")
        .join(_find_first_invalid_indexes(lines, error_stats), "file_path", "left")
        .fillna({"broken_records": 0, "invalid_records": 0})
    )
    return files.select(
        "file_path",
        file_period(col("file_path")).alias("period"),
        "records",
        "broken_records",
        "invalid_records",
        "first_bad_index",
        expr(parsing.missing_column_count_sql("names", schema.types)).alias(
            "absent_columns"
        ),
        expr(parsing.file_verdict_sql("broken_records + invalid_records")).alias(
            "verdict"
        ),
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Return the columns added, removed or moved in each monthly file, compared with its fleet's previous file."""
    fleet_window = Window.partitionBy("fleet").orderBy(file_period(col("file_path")))
    header_pairs = (
        extract_file_headers(lines, CsvSchema())
        .withColumn("fleet", file_fleet(col("file_path")))
        .filter(col("fleet").isNotNull())
        .withColumns(
            {
                "previous_path": lag("file_path").over(fleet_window),
                "old_names": lag("names").over(fleet_window),
            }
        )
    )
    old = col("old_position")
    new = col("new_position")
    return (
        header_pairs.withColumn(
            "column_name", explode(array_union("old_names", "names"))
        )
        .withColumns(
            {
                "old_position": _column_ordinal("old_names"),
                "new_position": _column_ordinal("names"),
            }
        )
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "change_kind",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("moved"),
        )
        .select("file_path", "column_name", "previous_path", "change_kind", old, new)
    )


def _explode_fields(table: LineTable) -> DataFrame:
    # With an inner explode, Spark would add a filter that splits every line two more times.
    return table.split().select(
        "file", posexplode_outer("fields").alias("ordinal", "field")
    )


def _find_first_invalid_indexes(lines: DataFrame, error_stats: Lookup) -> DataFrame:
    """Count the records before each file's first invalid record, which is much cheaper than numbering all lines."""
    first_invalid = error_stats.part("first_bad_id", where="first_bad_id IS NOT NULL")
    preceding_lines = first_invalid.join(lines).filter(
        col("line_id") < col("first_bad_id")
    )
    return record_counts(preceding_lines).withColumnRenamed(
        "records", "first_bad_index"
    )


def _column_ordinal(names_column: str) -> Column:
    return nullifzero(array_position(names_column, col("column_name"))) - 1
