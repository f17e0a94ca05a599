"""Schema evolution for tables of CSV records: add undeclared columns and widen their types as files are loaded."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_and, bool_or
from pyspark.sql.types import StructType

from tripdock.functions.codegen import without_codegen
from tripdock.functions.names import backquoted, deduplicate_names, sql_text
from tripdock.functions.values import preferred_type, parse_as
from tripdock.schema import POSITION_COLUMNS, CsvSchema
from tripdock.session import create_local_dataframe
from tripdock.sinks.database import Database, Partitioning
from tripdock.sources.csv_files import VALUE_COLUMNS, CsvScan

# Raw text of the undeclared fields, as a JSON object. Needed because parsing is lossy: 007 is stored as 7.
RAW_FIELDS_COLUMN = "undeclared_fields"

_COLUMN_METADATA_SCHEMA = (
    "column_name string, stored_as string, fitting int, inferred_type string"
)


class UndeclaredColumn(NamedTuple):
    """Metadata for an undeclared column: its CSV header name, table column name (``stored_as``) and inferred type.

    ``fitting`` is a bitmask of the types compatible with all its values, or None if no value has been seen yet.
    """

    column_name: str
    stored_as: str
    fitting: int | None
    inferred_type: str

    def typed(self, map_column: str) -> str:
        """Return a SQL expression that parses this column from a map of raw undeclared fields."""
        parse_expr = parse_as(
            f"{map_column}[{sql_text(self.column_name)}]", self.inferred_type
        )
        return f"{without_codegen(parse_expr)} AS {backquoted(self.stored_as)}"


class EvolvingTable:
    """A table with the position columns, the lowercased declared columns, and one column per undeclared header name.

    Metadata for undeclared columns is stored in ``<table>_columns``. It is saved before the table schema is migrated,
    and profiling the same files again is idempotent, so every step can be retried after a crash.
    """

    def __init__(
        self,
        database: Database,
        table: str,
        schema: CsvSchema,
        partition_by: Partitioning = None,
    ):
        self._database = database
        self._table = table
        self._partition_by = partition_by
        self._columns_table = f"{table}_columns"
        self._declared = {
            name.lower(): data_type for name, data_type in schema.types.items()
        }
        self._fixed = [*POSITION_COLUMNS, *map(backquoted, self._declared)]

    def create(self) -> None:
        """Create or reset the table, with no rows and no undeclared columns."""
        declared_ddl = (
            f"{backquoted(name)} {data_type}"
            for name, data_type in self._declared.items()
        )
        self._database.drop(self._columns_table)
        schema_ddl = ", ".join(["file_path string, row_index bigint", *declared_ddl])
        self._database.create_empty(self._table, schema_ddl, self._partition_by)

    def undeclared_columns(self) -> list[UndeclaredColumn]:
        """Return the undeclared columns seen so far, sorted by name."""
        if not self._database.exists(self._columns_table):
            return []
        return sorted(
            UndeclaredColumn(*row)
            for row in self._database.read(self._columns_table).collect()
        )

    def make_room_for(self, scan: CsvScan) -> DataFrame:
        """Evolve the table schema to fit the valid files in ``scan``, and return their rows ready to write.

        Adding a column needs no rewrite. Changing a type rewrites the table, at most three times per column.
        The result includes only the undeclared columns populated in these files, regardless of how many the table has.
        """
        columns, populated_names = self._learn(scan)
        df = scan.rows(list(self._declared), texts=True)
        if not columns:
            return df.drop("undeclared")
        self._adapt_to(columns)
        typed_exprs = (
            column.typed("undeclared")
            for column in columns
            if column.column_name in populated_names
        )
        return df.selectExpr(
            *self._fixed, f"to_json(undeclared) AS {RAW_FIELDS_COLUMN}", *typed_exprs
        )

    def values(self) -> DataFrame:
        """Unpivot the undeclared columns into one row per non-null value. Records with no such value appear once.

        Each row has the value's ``column_name`` and its stored type as ``inferred_type``. The value itself is in
        ``long_value``, ``double_value``, ``bool_value`` or ``text_value``, depending on that type.
        """
        table_df = self._database.read(self._table)
        value_fields = ", ".join(
            f"{name}: {value_type}" for value_type, name in VALUE_COLUMNS.items()
        )
        array_type = (
            f"array<struct<column_name: string, inferred_type: string, {value_fields}>>"
        )
        empty_array = f"cast(array() AS {array_type})"
        columns = _non_empty_columns(self.undeclared_columns())
        cell_arrays = [empty_array]
        col_refs = [backquoted(column.stored_as) for column in columns]
        for column, col_ref, (_, dtype) in zip(
            columns, col_refs, table_df.selectExpr(*col_refs).dtypes, strict=True
        ):
            exprs = (
                col_ref if value_type == dtype else f"{value_type}(NULL)"
                for value_type in VALUE_COLUMNS
            )
            fields = ", ".join(
                f"{expr} AS {name}"
                for expr, name in zip(exprs, VALUE_COLUMNS.values(), strict=True)
            )
            cell = f"struct({sql_text(column.column_name)} AS column_name, '{dtype}' AS inferred_type, {fields})"
            cell_arrays.append(f"if({col_ref} IS NULL, {empty_array}, array({cell}))")
        cells = without_codegen(f"concat({', '.join(cell_arrays)})")
        return table_df.selectExpr(*self._fixed, f"{cells} AS cells").selectExpr(
            *self._fixed, "inline_outer(cells)"
        )

    def _adapt_to(self, columns: list[UndeclaredColumn]) -> None:
        """Add missing columns. If any types changed, rebuild the table, reparsing those columns and copying the rest."""
        table_df = self._database.read(self._table)
        current_types = dict(table_df.dtypes)
        null_exprs = (
            f"{column.inferred_type}(NULL) AS {backquoted(column.stored_as)}"
            for column in columns
        )
        target_fields = table_df.selectExpr(
            f"string(NULL) AS {RAW_FIELDS_COLUMN}", *null_exprs
        ).schema
        # Spark substitutes ${...} even in quoted identifiers, so use the resolved names to match the table's columns.
        columns = [
            col._replace(stored_as=name)
            for col, name in zip(columns, target_fields.names[1:], strict=True)
        ]
        existing = [
            column
            for column in _non_empty_columns(columns)
            if column.stored_as in current_types
        ]
        if changed := [
            column
            for column in existing
            if current_types[column.stored_as] != column.inferred_type
        ]:
            unchanged = (
                backquoted(column.stored_as)
                for column in existing
                if column not in changed
            )
            passthrough_columns = [*self._fixed, RAW_FIELDS_COLUMN, *unchanged]
            old_values = ", ".join(
                f"string({backquoted(column.stored_as)})" for column in changed
            )
            map_sql = f"if(coalesce({old_values}) IS NULL, NULL, from_json({RAW_FIELDS_COLUMN}, 'map<string, string>'))"
            (map_column,) = deduplicate_names(["texts"], taken=current_types).values()
            migrated_df = table_df.selectExpr(
                *passthrough_columns, f"{map_sql} AS {map_column}"
            )
            migrated_df = migrated_df.selectExpr(
                *passthrough_columns, *(col.typed(map_column) for col in changed)
            )
            schema = StructType(
                [*table_df.selectExpr(*self._fixed).schema, *target_fields]
            )
            self._database.rebuild(self._table, migrated_df, schema, self._partition_by)
        elif new_fields := [
            field for field in target_fields if field.name not in current_types
        ]:
            self._database.add_columns(self._table, StructType(new_fields))

    def _learn(self, scan: CsvScan) -> tuple[list[UndeclaredColumn], set[str]]:
        """Update the column metadata from ``scan``. Return all undeclared columns and the names it has values for."""
        known_columns = self.undeclared_columns()
        if not scan.has_undeclared:
            return known_columns, set()
        spark = self._database.spark
        stats = scan.undeclared_profile().selectExpr(
            "*", "fitting IS NOT NULL AS is_filled"
        )
        stats = stats.unionByName(
            create_local_dataframe(spark, known_columns, _COLUMN_METADATA_SCHEMA), True
        ).groupBy("column_name")
        merged_df = stats.agg(
            bit_and("fitting").alias("fitting"), bool_or("is_filled").alias("is_filled")
        )
        profiles = sorted(
            merged_df.selectExpr(
                "column_name", "is_filled", "fitting", preferred_type("fitting")
            ).collect()
        )
        name_mapping = {
            column.column_name: column.stored_as for column in known_columns
        }
        new_names = [name for name, *_ in profiles if name not in name_mapping]
        name_mapping |= deduplicate_names(
            new_names,
            taken=[
                *POSITION_COLUMNS,
                *self._declared,
                RAW_FIELDS_COLUMN,
                *name_mapping.values(),
            ],
        )
        columns = [
            UndeclaredColumn(name, name_mapping[name], *type_info)
            for name, _, *type_info in profiles
        ]
        if columns != known_columns:
            self._database.replace(
                self._columns_table,
                create_local_dataframe(
                    spark, columns, _COLUMN_METADATA_SCHEMA
                ).coalesce(1),
            )
        return columns, {name for name, has_values, *_ in profiles if has_values}


def _non_empty_columns(columns: list[UndeclaredColumn]) -> list[UndeclaredColumn]:
    return [column for column in columns if column.fitting is not None]
