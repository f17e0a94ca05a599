"""Parse CSV files stored as a table with one row per line: ``file_path``, ``line_id`` and ``line``.

``line_id`` increases within a file and may have gaps. Physical row order is irrelevant. A byte-order mark (BOM) at
the very start of a file is stripped, as it is when reading the file directly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    inline,
    min_by,
    monotonically_increasing_id,
    shiftright,
)

from tripdock.functions.csv import is_non_blank, is_bom_only, strip_bom
from tripdock.operators.joins import Lookup
from tripdock.operators.partitions import repartition_small_scan
from tripdock.operators.windows import BandedWindow
from tripdock.schema import CsvSchema
from tripdock.sources.records import (
    header_layout_sql,
    with_fields,
    with_header_names,
    with_parsed_values,
)

# Line IDs are unique within a file, so a window band has at most 2**18 lines regardless of file size.
_BAND_BITS = 18

# Aggregate over a file's leading lines that counts the non-blank lines before the first record: the header, plus the
# first line if it contains only a BOM.
_LINES_BEFORE_RECORDS = (
    f"(1 + int(min(line_id) <=> min(if({is_bom_only('line')}, line_id, NULL))))"
)


def extract_file_headers(lines: DataFrame, schema: CsvSchema) -> DataFrame:
    """Return each file's ``header_id``, ``header``, ``names``, ``header_fault``, ``records`` and ``blank_lines``.

    The header is the first non-blank line; every later non-blank line is a record.
    """
    # A BOM-only line is blank only if it is the file's first line, which isn't known until after aggregation.
    flagged = lines.selectExpr(
        "*",
        f"if({is_non_blank('line')}, line_id, NULL) AS filled_id",
        f"if({is_bom_only('line')}, line_id, NULL) AS mark_id",
    )
    partial_aggs = flagged.groupBy("file_path", "mark_id").agg(
        F.min("line_id").alias("first_id"),
        F.min("filled_id").alias("filled_id"),
        min_by("line", "filled_id").alias("line"),
        count("filled_id").alias("filled"),
        count("*").alias("lines"),
    )
    partial_aggs = partial_aggs.withColumn(
        "first_id", F.min("first_id").over(Window.partitionBy("file_path"))
    ).selectExpr(
        "file_path",
        "lines",
        "if(mark_id = first_id, 0, filled) AS filled",
        "if(mark_id = first_id, NULL, filled_id) AS filled_id",
        f"if(filled_id = first_id, {strip_bom('line')}, line) AS line",
    )
    files = partial_aggs.groupBy("file_path").agg(
        F.min("filled_id").alias("header_id"),
        min_by("line", "filled_id").alias("header"),
        expr("greatest(sum(filled) - 1, 0) AS records"),
        expr("sum(lines - filled) AS blank_lines"),
    )
    return with_header_names(files, schema)


def record_counts(lines: DataFrame) -> DataFrame:
    """Return the number of ``records`` in each file."""
    non_blank_count = f"count_if({is_non_blank('line')})"
    return lines.groupBy("file_path").agg(
        expr(f"greatest({non_blank_count} - {_LINES_BEFORE_RECORDS}, 0) AS records")
    )


def with_row_index(records: DataFrame) -> DataFrame:
    """Add ``row_index``, each row's zero-based position among the input rows of its file.

    This shuffles the rows once, so drop wide columns that are no longer needed first.
    """
    return _file_order_window("line_id").with_index(records, "row_index")


def index_records(lines: DataFrame) -> DataFrame:
    """Return the unparsed record lines with their ``row_index``."""
    flagged = lines.selectExpr("*", f"int({is_non_blank('line')}) AS _filled")
    initial_offset = expr(f"-1 - {_LINES_BEFORE_RECORDS}")
    indexed = _file_order_window("line_id").with_running_sum(
        flagged, "row_index", col("_filled"), opening=initial_offset
    )
    return indexed.filter("_filled = 1 AND row_index >= 0").drop("_filled")


def index_findings(records: DataFrame) -> DataFrame:
    """Return ``file_path``, ``row_index`` and ``finding`` for records with a non-null ``finding``.

    Findings are expected to be sparse. The other records only need to be counted, so up to 64 adjacent records are
    shuffled as a single bitmask.
    """
    bitmasks = records.selectExpr(
        "*", "line_id >> 6 AS word", "shiftleft(1L, int(line_id & 63)) AS bit"
    )
    bitmasks = bitmasks.groupBy("file_path", "word").agg(
        bit_or("bit").alias("mask"),
        expr(
            "collect_list(if(finding IS NULL, NULL, struct(int(line_id & 63) AS place, finding))) AS found"
        ),
    )
    findings = (
        _file_order_window("word")
        .with_running_sum(bitmasks, "through", bit_count("mask"))
        .select("*", inline("found"))
    )
    return findings.selectExpr(
        "file_path",
        "through - bit_count(shiftrightunsigned(mask, place)) AS row_index",
        "finding",
    )


class LineTable:
    """Parses the records in a line table using each file's own header.

    Args:
        lines: The line table.
        schema: The declared columns.
        files: The result of :func:`extract_file_headers`, for callers that have joined extra columns to it.

    Attributes:
        headers: ``files`` as a materialized lookup, with each file's header layout and a numeric ``file`` ID, which is
            faster to group by than a path.
    """

    def __init__(
        self, lines: DataFrame, schema: CsvSchema, files: DataFrame | None = None
    ):
        self.schema = schema
        files = extract_file_headers(lines, schema) if files is None else files
        files_with_id = files.withColumn("file", monotonically_increasing_id())
        layouts = files_with_id.selectExpr(
            "* EXCEPT (header)", *header_layout_sql("names", schema)
        )
        self.headers = Lookup.computed(layouts, ["file_path"])
        self._lines = repartition_small_scan(lines)

    @property
    def files(self) -> DataFrame:
        """The rows of :attr:`headers`."""
        return self.headers.rows

    def split(self) -> DataFrame:
        """Every record with its ``fields``; see :func:`~tripdock.sources.records.with_fields`."""
        return with_fields(self._records())

    def parsed(
        self, names: Sequence[str] | None = None, *, where: str | None = None
    ) -> DataFrame:
        """Every record with its values and ``fault``; see :func:`~tripdock.sources.records.with_values`.

        ``where``, a condition on :attr:`files`, leaves the other files out.
        """
        return with_parsed_values(self._records(where), self.schema, names)

    def columns(self) -> DataFrame:
        """Return one row per file and header field: ``ordinal``, ``column_name``, ``is_first`` (false for duplicates)."""
        header_columns = self.files.selectExpr(
            "file", "file_path", "names", "posexplode(names) AS (ordinal, column_name)"
        )
        return header_columns.selectExpr(
            "* EXCEPT (names)",
            "ordinal = array_position(names, column_name) - 1 AS is_first",
        )

    def _records(self, where: str | None = None) -> DataFrame:
        layouts = self.headers.part("file", "header_id", "width", "slots", where=where)
        return layouts.join(self._lines.filter(is_non_blank("line"))).filter(
            "line_id > header_id"
        )


def _file_order_window(order_column: str) -> BandedWindow:
    return BandedWindow(
        ["file_path"], [order_column], shiftright(order_column, _BAND_BITS)
    )
