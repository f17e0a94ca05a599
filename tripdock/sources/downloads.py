"""Read trips from a table of download attempts: ``download_id``, ``url``, ``fetched_at``, ``http_status``, ``body``.

Each response body is a single value, so it must be under 2 GB decompressed. Land larger files and read them as files.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    shiftright,
    struct,
    when,
)

from tripdock.functions.csv import split_lines
from tripdock.operators.joins import Lookup
from tripdock.operators.partitions import repartition_across_cores
from tripdock.schema import TRIP_COLUMNS, TRIP_CSV_SCHEMA
from tripdock.sources import records as parsing
from tripdock.sources.refusals import log_rejects
from tripdock.sources.remote import land_bodies
from tripdock.sources.text_files import inflate
from tripdock.workspace import stage_as_parquet

HTTP_OK = 200

_INFLATE_BYTES = 1 << 16

# Bodies above this size are repartitioned in chunks of 2**_RUN_BITS lines before parsing.
_LARGE_BODY_BYTES = 1 << 20
_RUN_BITS = 10


def is_successful() -> Column:
    """Return whether an attempt has status 200 and a non-null body. The result is never null."""
    return col("http_status").eqNullSafe(HTTP_OK) & col("body").isNotNull()


def attempt_order() -> Column:
    """Return a sort key that orders a URL's attempts from oldest to latest."""
    return struct("fetched_at", "download_id")


def gunzip(data: bytes) -> bytes | None:
    """Decompress and concatenate one or more gzip members. Return None on truncated, corrupt or trailing data."""
    try:
        return b"".join(
            inflate(
                data[offset : offset + _INFLATE_BYTES]
                for offset in range(0, len(data), _INFLATE_BYTES)
            )
        )
    except zlib.error:
        return None


def parse_bodies(downloads: DataFrame) -> DataFrame:
    """Decompress, decode and parse the response body of every attempt.

    Returns one row per record, or one with a null ``row_index`` for an attempt without records: ``download_id``,
    ``row_index``, ``fault`` and the trip columns. ``fault`` is the first matching error code among ``no_answer``,
    ``http_error``, ``empty``, ``bad_gzip``, ``bad_text`` and ``unsound``. An attempt is loadable if none of its rows
    has an error.
    """
    is_large = coalesce(length("body"), lit(0)) > _LARGE_BODY_BYTES
    small_body_lines = _extract_body_lines(
        _rebalance_downloads(downloads.filter(~is_large))
    )
    large_body_lines = _extract_body_lines(downloads.filter(is_large)).repartition(
        "download_id", shiftright("row_index", _RUN_BITS)
    )
    parsed = parsing.with_parsed_values(
        small_body_lines.union(large_body_lines), TRIP_CSV_SCHEMA, TRIP_COLUMNS
    )
    error_expr = "coalesce(body_fault, if(row_index IS NOT NULL AND fault IS NOT NULL, 'unsound', NULL)) AS fault"
    return parsed.selectExpr("download_id", "row_index", error_expr, *TRIP_COLUMNS)


def read_downloaded_trips(downloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read the bodies of all HTTP 200 responses into one typed table.

    Returns the trips, and the ``download_id`` and ``fault`` of each rejected body. Rejected bodies contribute no trips.
    """
    parsed = stage_as_parquet(
        parse_bodies(downloads.filter(col("http_status") == HTTP_OK))
    )
    errors = parsed.filter(col("fault").isNotNull()).select("download_id", "fault")
    rejected = Lookup.computed(errors.distinct(), ["download_id"])
    log_rejects("downloads", rejected.rows)
    records = parsed.filter(col("row_index").isNotNull()).drop("fault")
    return rejected.join(records, "left_anti"), rejected.rows


def land_downloads(downloads: DataFrame, landing_dir: str) -> DataFrame:
    """Write the body of each URL's latest successful attempt to ``landing_dir``.

    Returns one row per ``url`` with ``attempts``, ``failed_attempts`` and ``landed``. Landed URLs also have the source
    ``download_id`` and the ``size_bytes``, ``sha256`` and ``landed_path`` of the written file.
    """
    attempts = downloads.select(
        "url", when(is_successful(), attempt_order()).alias("success")
    )
    url_stats = attempts.groupBy("url").agg(
        count("*").alias("attempts"),
        count_if(col("success").isNull()).alias("failed_attempts"),
        F.max("success")["download_id"].alias("download_id"),
    )
    url_lookup = Lookup.computed(url_stats, ["download_id"])
    latest_successful = url_lookup.part(where="download_id IS NOT NULL")
    bodies = latest_successful.join(
        _rebalance_downloads(downloads.select("download_id", "url", "body")),
        "left_semi",
    )
    manifest = land_bodies(bodies.select("url", "body"), landing_dir)
    return url_lookup.rows.join(manifest, "url", "left").select(
        "url",
        "attempts",
        "failed_attempts",
        col("landed_path").isNotNull().alias("landed"),
        "download_id",
        "size_bytes",
        "sha256",
        "landed_path",
    )


def _rebalance_downloads(downloads: DataFrame) -> DataFrame:
    """Repartition downloads by ``download_id`` to avoid straggler tasks.

    A row group can hold so many compressed bodies that processing it in one task costs far more than the shuffle.
    """
    return repartition_across_cores(
        downloads, "download_id", at_least=downloads.rdd.getNumPartitions()
    )


def _extract_body_lines(downloads: DataFrame) -> DataFrame:
    """Explode each response body into record lines, with its header layout and any body-level error."""

    @arrow_udf("binary")
    def decompress(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [gunzip(body) if body else None for body in bodies.to_pylist()], pa.binary()
        )

    body_error_expr = f"""
        CASE WHEN http_status IS NULL THEN 'no_answer'
             WHEN http_status != {HTTP_OK} THEN 'http_error'
             WHEN body IS NULL OR length(body) = 0 THEN 'empty'
             WHEN is_packed AND unpacked IS NULL THEN 'bad_gzip'
             WHEN lines IS NULL THEN 'bad_text'
             WHEN {parsing.missing_column_count_sql("names", TRIP_CSV_SCHEMA.required)} > 0 THEN 'unsound'
        END"""
    return (
        downloads.selectExpr("*", "endswith(url, '.gz') AS is_packed")
        .withColumn("unpacked", decompress(expr("if(is_packed, body, NULL)")))
        .selectExpr(
            "*",
            f"{split_lines('try_validate_utf8(string(if(is_packed, unpacked, body)))')} AS lines",
        )
        .selectExpr(
            "*",
            f"{parsing.header_names_sql('get(lines, 0)', TRIP_CSV_SCHEMA)} AS names",
        )
        .selectExpr(
            "download_id",
            "lines",
            f"{body_error_expr} AS body_fault",
            *parsing.header_layout_sql("names", TRIP_CSV_SCHEMA),
        )
        .selectExpr(
            "*", "if(body_fault IS NULL, slice(lines, 2, size(lines)), NULL) AS records"
        )
        .selectExpr("*", "posexplode_outer(records) AS (place, line)")
        .selectExpr(
            "download_id",
            "body_fault",
            "width",
            "slots",
            "bigint(place) AS row_index",
            "line",
        )
    )
