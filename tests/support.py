"""Helpers for comparing results and for writing input files."""

import gzip
import inspect
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from importlib.resources import files
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tripdock.tables import SCHEMAS


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB, with the tables in data_dir registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[Mapping | Sequence]
) -> None:
    """Assert that rows match in any order, with a tolerance for doubles. Mapping keys must match the columns in order."""
    expected = list(expected)
    if expected and isinstance(expected[0], Mapping):
        assert actual.columns == list(expected[0])
        expected = [row.values() for row in expected]
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_rows(actual)), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (row, other)
        for row, other in zip(actual_rows, expected_rows, strict=False)
        if not _rows_approx_equal(row, other)
    ]
    assert not mismatches, f"found {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual_rows) == len(expected_rows)


def list_queries(module: ModuleType) -> list[Callable]:
    """Return the public functions defined in a module."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return [
        query
        for name, query in functions
        if query.__module__ == module.__name__ and not name.startswith("_")
    ]


def get_query_package(query: Callable) -> str:
    return query.__module__.rpartition(".")[0]


def has_sql_definition(query: Callable) -> bool:
    return files(get_query_package(query)).joinpath(f"{query.__name__}.sql").is_file()


def write_files(folder: Path, contents: Mapping[str, Sequence[str] | bytes]) -> str:
    """Write files from their lines or bytes, gzipped if the name ends in .gz, and return the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in contents.items():
        data = (
            content
            if isinstance(content, bytes)
            else "".join(f"{line}\n" for line in content).encode()
        )
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            gzip.compress(data) if path.endswith(".gz") else data
        )
    return str(folder)


def trip_files(data_dir: str) -> dict[str, list[str]]:
    """Return the lines in the trip_lines table, grouped by file path and ordered by line_id."""
    contents = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "trip_lines"), key=lambda row: row["line_id"]
    ):
        contents[row["file_path"]].append(row["line"])
    return contents


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _rows_approx_equal(row: tuple, other: tuple) -> bool:
    return len(row) == len(other) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(row, other, strict=True)
    )
