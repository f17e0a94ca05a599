"""Tests for downloaded response bodies, checked against a character-by-character reference parser."""

import gzip
import hashlib
import math
import re
import zlib
from collections import defaultdict
from datetime import datetime
from pathlib import Path

from tests.odd_tables import TIMES, TIMES_HEADER
from tests.support import assert_rows_equal, collect_rows, read_table_rows
from tripdock.audits.queries import download_audit
from tripdock.schema import MISSING_TOKENS, TRIP_CSV_SCHEMA
from tripdock.sources.downloads import gunzip, land_downloads, read_downloaded_trips
from tripdock.sources.queries import csv_scan_gzip, fetch_remote_files
from tripdock.tables import SCHEMAS, read_table


def parse_csv_text(text: str) -> list[list[str]]:
    records, pos = [], 0

    def at_field_end() -> bool:
        return pos == len(text) or text.startswith((",", "\n", "\r\n"), pos)

    while pos < len(text):
        start, fields = pos, []
        while not fields or text.startswith(",", pos):
            pos += bool(fields)
            value = ""
            if text.startswith('"', pos):
                while text.startswith('"', pos):
                    closing_quote = text.index('"', pos + 1)
                    value, pos = value + text[pos:closing_quote], closing_quote + 1
                value = value[1:]
                if not at_field_end():
                    raise ValueError("text after a closing quote")
            while not at_field_end():
                value, pos = value + text[pos], pos + 1
            fields.append(value)
        if text[start:pos].strip(" "):
            records.append(fields)
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records


def cast_field(field: str | None, data_type: str) -> object:
    if field is None or field in MISSING_TOKENS:
        return None
    text = field.strip(" ")
    if data_type == "string":
        return field
    if data_type == "bigint" and re.fullmatch(r"[+-]?[0-9]+(\.0*)?", text):
        if -(2**63) <= (number := int(text.partition(".")[0])) < 2**63:
            return number
    if (
        data_type == "double"
        and set(text) <= set("0123456789+-.eE")
        and math.isfinite(float(text))
    ):
        return float(text)
    if data_type == "timestamp_ntz" and re.fullmatch(
        r"....-..-..[ T]..:..:..(\.[0-9]{1,6})?", text
    ):
        return datetime.fromisoformat(text)
    raise ValueError(field)


def parse_download_attempt(attempt: dict) -> tuple[str, list[list]]:
    body = attempt["body"]
    if attempt["http_status"] != 200:
        return "no_answer" if attempt["http_status"] is None else "http_error", []
    if not body:
        return "empty", []
    try:
        if attempt["url"].endswith(".gz"):
            remaining, body = body, b""
            while remaining:
                decompressor = zlib.decompressobj(31)
                body, remaining = (
                    body + decompressor.decompress(remaining),
                    decompressor.unused_data,
                )
                if not decompressor.eof:
                    return "bad_gzip", []
        header, *records = parse_csv_text(body.decode("utf-8-sig"))
        if not set(TRIP_CSV_SCHEMA.required) <= set(header) or any(
            len(record) > len(header) for record in records
        ):
            return "unsound", []
        record_dicts = [
            dict(reversed(list(zip(header, record, strict=False))))
            for record in records
        ]
        return "ok", [
            [
                cast_field(fields.get(name), data_type)
                for name, data_type in TRIP_CSV_SCHEMA.types.items()
            ]
            for fields in record_dicts
        ]
    except zlib.error:
        return "bad_gzip", []
    except UnicodeDecodeError:
        return "bad_text", []
    except ValueError:
        return "unsound", []


def test_reads_trips_only_from_fully_valid_downloads(spark, data_dir):
    expected = [
        (attempt["download_id"], row_index, *values)
        for attempt in read_table_rows(data_dir, "trip_downloads")
        for row_index, values in enumerate(parse_download_attempt(attempt)[1])
    ]
    assert expected
    assert_rows_equal(csv_scan_gzip(spark, data_dir), expected)


def test_audit_reports_first_error_and_links_duplicates_to_first_attempt(
    spark, data_dir
):
    expected, first_ids = [], {}
    for attempt in sorted(
        read_table_rows(data_dir, "trip_downloads"),
        key=lambda attempt: attempt["download_id"],
    ):
        outcome, records = parse_download_attempt(attempt)
        dedup_key = (attempt["url"], attempt["body"])
        details = (None, None)
        if outcome == "ok":
            details = (len(records), first_ids.get(dedup_key))
            first_ids.setdefault(dedup_key, attempt["download_id"])
        expected.append((attempt["download_id"], attempt["url"], outcome, *details))
    assert len({row[2] for row in expected}) == 7
    assert_rows_equal(download_audit(spark, data_dir), expected)


def test_lands_latest_successful_download_per_url(spark, data_dir):
    attempts_by_url, expected = defaultdict(list), []
    for attempt in read_table_rows(data_dir, "trip_downloads"):
        attempts_by_url[attempt["url"]].append(attempt)
    for url, attempts in attempts_by_url.items():
        successes = [
            row
            for row in attempts
            if row["http_status"] == 200 and row["body"] is not None
        ]
        file_metadata = (None, None, None)
        if latest := max(
            successes,
            key=lambda row: (row["fetched_at"], row["download_id"]),
            default=None,
        ):
            file_metadata = (
                latest["download_id"],
                len(latest["body"]),
                hashlib.sha256(latest["body"]).hexdigest(),
            )
        expected.append(
            (
                url,
                len(attempts),
                len(attempts) - len(successes),
                bool(successes),
                *file_metadata,
            )
        )
    assert_rows_equal(fetch_remote_files(spark, data_dir), expected)


def test_land_downloads_is_idempotent(spark, odd_dir, tmp_path):
    attempts_df = read_table(spark, odd_dir, "trip_downloads")
    land_downloads(attempts_df, str(tmp_path))
    manifest = collect_rows(land_downloads(attempts_df, str(tmp_path)).filter("landed"))
    paths_on_disk = sorted(
        str(path.relative_to(tmp_path))
        for path in tmp_path.rglob("*")
        if path.is_file()
    )
    assert paths_on_disk == sorted(row["landed_path"] for row in manifest)
    assert all(
        Path(row["landed_path"]).suffix == Path(row["url"].partition("?")[0]).suffix
        for row in manifest
    )


def test_large_download_split_across_tasks_is_accepted_or_rejected_atomically(spark):
    body = "\n".join(
        [f"{TIMES_HEADER},VendorID", *(f"{TIMES},{i}" for i in range(100_000))]
    ).encode()
    rows = [
        (1, "a.csv", datetime(2021, 1, 1), 200, body),
        (2, "b.csv", datetime(2021, 1, 1), 200, body + b".5"),
    ]
    trips_df, rejected_df = read_downloaded_trips(
        spark.createDataFrame(rows, SCHEMAS["trip_downloads"])
    )
    assert (
        trips_df.filter("download_id = 1 AND row_index = vendorid").count()
        == trips_df.count()
        == 100_000
    )
    assert_rows_equal(rejected_df, [(2, "unsound")])


def test_gunzip_concatenates_members_across_block_boundaries():
    members = [str(i).encode() * 50 for i in range(10_000)]
    assert gunzip(b"".join(map(gzip.compress, members))) == b"".join(members)
