"""Read plain or compressed CSV files with varying headers into one typed, indexed and validated table.

Files are read exactly once, and each block of records includes its header, so parsing needs no join. Parsed records
are staged as Parquet, and each file's validation status is computed from a few narrow staged columns. Every value is
therefore validated before the caller writes to its target.
"""

from collections.abc import Collection, Iterable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tripdock.functions.names import (
    backquoted,
    deduplicate_names,
    sql_text,
    sql_string_array,
)
from tripdock.functions.values import (
    preferred_type,
    compatible_type_mask,
    null_if_missing,
    parse_as,
)
from tripdock.operators.joins import Lookup, total_bytes_sql
from tripdock.schema import POSITION_COLUMNS, CsvSchema
from tripdock.session import create_local_dataframe
from tripdock.sources import records as parsing
from tripdock.sources.listing import FILE_LISTING_SCHEMA, Listing, list_files_recursive
from tripdock.sources.text_files import read_record_blocks
from tripdock.storage import Folder
from tripdock.workspace import (
    materialize_with_aggregates,
    create_scratch_folder,
    stage_as_parquet,
)

# Maps each inferred type to its value column when undeclared values are returned in long format.
VALUE_COLUMNS = {
    "bigint": "long_value",
    "double": "double_value",
    "boolean": "bool_value",
    "string": "text_value",
}

_IS_VALID = f"verdict = '{parsing.VALID}'"


class CsvScan:
    """The result of reading a set of CSV files. Use it as a context manager to clean up the staged data.

    Args:
        listing: The files to read.
        schema: The declared columns. Defaults to none, in which case all types are inferred.
        multiline: Allow line breaks in quoted fields. Otherwise a line with an unclosed quote is a malformed record.

    Attributes:
        files: One row per file: ``file_path``, ``records``, ``bad_records`` and ``verdict``.
        headers: One row per file: ``file_path`` and its ``header`` line.
        refused_count: The number of files that failed validation.
        first_damaged: The path of a file that can't be decompressed, if any. All records of such files are dropped.
        has_undeclared: Whether any header contains a column that isn't in the schema.
    """

    def __init__(
        self,
        listing: Listing,
        schema: CsvSchema | None = None,
        *,
        multiline: bool = False,
    ):
        self.schema = schema = schema or CsvSchema()
        self._scratch = create_scratch_folder(listing.files.sparkSession, "csv")
        try:
            self._staged = stage_as_parquet(
                _parse_blocks(read_record_blocks(listing, multiline=multiline), schema),
                self._scratch,
            )
            files = _summarize_files(self._staged)
            self._files, aggregates = materialize_with_aggregates(
                files,
                listing.within,
                refused=f"count_if(NOT {_IS_VALID})",
                refused_bytes=total_bytes_sql(
                    files.select("file_path"), where=f"NOT {_IS_VALID}"
                ),
                first_damaged=f"min(if(verdict = '{parsing.CORRUPT}', file_path, NULL))",
                has_undeclared="bool_or(size(undeclared_names) > 0)",
            )
        except Exception:
            self._scratch.discard()
            raise
        self.files = self._files.select(
            "file_path", "records", "bad_records", "verdict"
        )
        self.headers = self._files.select("file_path", "header")
        self.refused_count: int = aggregates["refused"]
        self.first_damaged: str | None = aggregates["first_damaged"]
        self.has_undeclared = bool(aggregates["has_undeclared"])
        self._refused_bytes: int = aggregates["refused_bytes"]
        self._inferred: dict[bool, dict[str, str]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._scratch.discard()

    @property
    def sound(self) -> DataFrame:
        """The rows of :attr:`files` with a valid header and no invalid records."""
        return self.files.filter(_IS_VALID)

    @property
    def refused(self) -> DataFrame:
        """The rows of :attr:`files` that failed validation."""
        return self.files.filter(f"NOT {_IS_VALID}")

    def records(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return all records, valid or not, excluding files that couldn't be decompressed.

        The columns are ``file_path``, ``row_index``, the error code ``fault`` (``bad_header``, ``broken``,
        ``invalid_value`` or null), ``raw_line`` for records with an error, and the declared columns, optionally
        renamed to ``names``.
        """
        return self._records(whole_files=False).selectExpr(
            *POSITION_COLUMNS, "fault", "raw_line", *self._declared(names)
        )

    def rows(
        self,
        names: Sequence[str] | None = None,
        *,
        whole_files: bool = True,
        texts: bool = False,
    ) -> DataFrame:
        """Return ``file_path``, ``row_index`` and the declared columns of the accepted records.

        With ``whole_files``, only records from valid files are accepted; otherwise every valid record is. ``texts``
        adds ``undeclared``, a map from each undeclared column name to its raw string value, or null if missing.
        """
        extra_columns = ["undeclared"] if texts else []
        return self._accepted(whole_files).selectExpr(
            *POSITION_COLUMNS, *self._declared(names), *extra_columns
        )

    def undeclared_profile(self, *, whole_files: bool = True) -> DataFrame:
        """Return one row per undeclared ``column_name`` in the accepted files.

        ``fitting`` is the bitwise AND of :func:`~tripdock.functions.values.compatible_type_mask` over the column's
        accepted values. ``first_seen`` is a sort key that orders columns by file path and header position.
        """
        header_columns = self._files.filter(
            _IS_VALID if whole_files else "header_fault IS NULL"
        )
        header_columns = header_columns.selectExpr(
            "file_path", "posexplode(undeclared_names) AS (place, column_name)"
        )
        names = header_columns.groupBy("column_name").agg(
            F.min(struct("file_path", "place")).alias("first_seen")
        )
        mask_agg = expr(f"bit_and({compatible_type_mask('text')}) AS fitting")
        type_masks = (
            self._undeclared_fields(whole_files).groupBy("column_name").agg(mask_agg)
        )
        return names.join(type_masks, "column_name", "left")

    def undeclared_columns(self, *, whole_files: bool = True) -> dict[str, str]:
        """Map each undeclared column in the accepted files to the type inferred from all its accepted values."""
        if not self.has_undeclared:
            return {}
        if whole_files not in self._inferred:
            profile = self.undeclared_profile(whole_files=whole_files)
            type_rows = profile.selectExpr(
                "first_seen", "column_name", preferred_type("fitting")
            ).collect()
            self._inferred[whole_files] = {
                name: data_type for _, name, data_type in sorted(type_rows)
            }
        return self._inferred[whole_files]

    def undeclared_values(self) -> DataFrame:
        """Return the undeclared fields of valid files in long format, one row per value, for any number of columns.

        Each row has the record's position, ``column_name`` and ``inferred_type``. The value is stored in
        ``long_value``, ``double_value``, ``bool_value`` or ``text_value``, depending on that type.
        """
        types = self.undeclared_profile().selectExpr(
            "column_name", f"{preferred_type('fitting')} AS inferred_type"
        )
        value_exprs = [
            f"if(inferred_type = '{data_type}', {parse_as('text', data_type)}, NULL) AS {name}"
            for data_type, name in VALUE_COLUMNS.items()
        ]
        fields_with_types = Lookup.computed(types, ["column_name"]).join(
            self._undeclared_fields(True)
        )
        return fields_with_types.selectExpr(
            *POSITION_COLUMNS, "column_name", "inferred_type", *value_exprs
        )

    def table(
        self,
        *,
        whole_files: bool = True,
        position: Sequence[str] = POSITION_COLUMNS,
        reserved: Collection[str] = (),
        preferred: Collection[str] = (),
    ) -> DataFrame:
        """Return the columns of :meth:`rows`, followed by the undeclared columns with inferred types.

        Column names are case-insensitive, so an undeclared name that collides with another in any case gets a suffix.

        Args:
            whole_files: See :meth:`rows`.
            position: Output names for the file path and row index columns; pass an empty sequence to omit them.
            reserved: Names reserved for the caller's own columns.
            preferred: Undeclared names that take precedence in a collision with another undeclared name.
        """
        undeclared = self.undeclared_columns(whole_files=whole_files)
        by_precedence = sorted(undeclared, key=lambda name: name not in preferred)
        output_names = deduplicate_names(
            by_precedence, taken=[*position, *reserved, *self.schema.types]
        )
        return self._accepted(whole_files).selectExpr(
            *(
                f"{column} AS {backquoted(name)}"
                for column, name in zip(POSITION_COLUMNS, position, strict=False)
            ),
            *self._declared(),
            *(
                f"{parse_as(f'undeclared[{sql_text(name)}]', data_type)} AS {backquoted(output_names[name])}"
                for name, data_type in undeclared.items()
            ),
        )

    def _records(self, whole_files: bool) -> DataFrame:
        """Return records from valid files if ``whole_files`` is set, otherwise from all files that aren't corrupt."""
        records = self._staged.filter("row_index IS NOT NULL")
        if not (self.refused_count if whole_files else self.first_damaged):
            return records
        excluded_files = (
            self.refused
            if whole_files
            else self.files.filter(col("verdict") == parsing.CORRUPT)
        )
        excluded_lookup = Lookup(
            excluded_files.select("file_path"), ["file_path"], self._refused_bytes
        )
        return excluded_lookup.join(records, "left_anti", salted=False)

    def _accepted(self, whole_files: bool) -> DataFrame:
        records = self._records(whole_files)
        return records if whole_files else records.filter("fault IS NULL")

    def _undeclared_fields(self, whole_files: bool) -> DataFrame:
        fields = self._accepted(whole_files).selectExpr(
            *POSITION_COLUMNS, "explode(undeclared) AS (column_name, text)"
        )
        return fields.filter("text IS NOT NULL")

    def _declared(self, names: Sequence[str] | None = None) -> list[str]:
        name_pairs = zip(
            parsing.positional_column_names(self.schema),
            names or self.schema.types,
            strict=True,
        )
        return [
            f"{staged_name} AS {backquoted(name)}" for staged_name, name in name_pairs
        ]


def scan_csv(
    spark: SparkSession,
    location: str,
    paths: Iterable[str] | None = None,
    schema: CsvSchema | None = None,
    *,
    multiline: bool = False,
) -> CsvScan:
    """Read the files at ``paths`` relative to ``location``, or by default all files under it, regardless of name.

    The compression codec is inferred from the file extension. Raises ``OSError`` if a file can't be decompressed.
    """
    folder = Folder(spark, location)
    if paths is None:
        files = list_files_recursive(spark, folder)
    else:
        files = create_local_dataframe(
            spark,
            [(path, folder.size(path)) for path in set(paths)],
            FILE_LISTING_SCHEMA,
        )
    scan = CsvScan(Listing(folder, files), schema, multiline=multiline)
    if scan.first_damaged:
        with scan:
            raise OSError(f"{folder.locate(scan.first_damaged)} can't be unpacked")
    return scan


def _parse_blocks(blocks: DataFrame, schema: CsvSchema) -> DataFrame:
    """Parse blocks into one row per record, plus a metadata row per file with its record count, header and header error.

    Undeclared fields are kept as strings in a single map, so extra header columns don't change the query plan.
    """
    blocks_with_names = parsing.with_header_names(blocks, schema)
    blocks_with_names = blocks_with_names.selectExpr(
        "*",
        f"array_except(names, {sql_string_array(schema.types)}) AS undeclared_names",
    )
    lines = blocks_with_names.selectExpr(
        "file_path",
        "first_index",
        "lines",
        "undeclared_names",
        "if(lines IS NULL, make_valid_utf8(header), NULL) AS header",
        f"if(is_damaged, '{parsing.CORRUPT}', header_fault) AS header_fault",
        *parsing.header_layout_sql("names", schema),
        f"{parsing.column_positions_sql('names', 'undeclared_names')} AS undeclared_slots",
    ).selectExpr(
        "* EXCEPT (lines)",
        "posexplode_outer(cast(lines AS array<string>)) AS (place, line)",
    )
    undeclared_text = null_if_missing("get(fields, slot)", schema.missing_tokens)
    return parsing.with_parsed_values(lines, schema).selectExpr(
        "file_path",
        "first_index + place AS row_index",
        "place IS NOT NULL AND fault IS NOT NULL AS is_bad",
        "if(place IS NULL, header_fault, coalesce(header_fault, fault)) AS fault",
        "if(place IS NULL OR coalesce(header_fault, fault) IS NULL, header, make_valid_utf8(line)) AS raw_line",
        *parsing.positional_column_names(schema),
        f"map_from_arrays(undeclared_names, transform(undeclared_slots, slot -> {undeclared_text})) AS undeclared",
        "if(place IS NULL, first_index, NULL) AS records",
    )


def _summarize_files(staged: DataFrame) -> DataFrame:
    """Return each file's header, record counts and validation status. Corrupt files report zero records."""
    file_metadata = staged.filter("records IS NOT NULL").selectExpr(
        "file_path",
        "records",
        "raw_line AS header",
        "fault AS header_fault",
        "map_keys(undeclared) AS undeclared_names",
    )
    is_readable = f"NOT header_fault <=> '{parsing.CORRUPT}'"
    return (
        file_metadata.join(
            staged.filter("is_bad").groupBy("file_path").count(), "file_path", "left"
        )
        .selectExpr(
            "* EXCEPT (records, count)",
            f"if({is_readable}, records, 0) AS records",
            f"if({is_readable}, zeroifnull(count), 0) AS bad_records",
        )
        .selectExpr("*", f"{parsing.file_verdict_sql('bad_records')} AS verdict")
    )
