"""Tests for fetching URLs. Hosts and responses are mocked, so no network connection is opened."""

import hashlib
import io
import urllib.error
import urllib.request

import pytest
from pyarrow import fs

from tests.odd_tables import TIMES, TIMES_HEADER, monthly_file_path
from tests.support import assert_rows_equal, collect_rows, write_files
from tripdock import storage
from tripdock.sources import monthly as monthly_source
from tripdock.sources import remote, zones
from tripdock.sources.monthly import Deliveries
from tripdock.sources.urls import scan_urls

FAST_RETRY_POLICY = remote.RetryPolicy(attempts=2, pause_seconds=0)


@pytest.fixture
def host(tmp_path, monkeypatch):
    """Serve https://host.example/ from a folder."""

    def mock_mirror(spark, urls):
        local_urls = {
            path: url.replace("https://host.example", tmp_path.as_uri())
            for path, url in urls.items()
        }
        return remote.mirror(spark, local_urls)

    monkeypatch.setattr(monthly_source, "mirror", mock_mirror)
    monkeypatch.setattr(zones, "mirror", mock_mirror)
    return tmp_path


def test_failed_urls_do_not_block_other_downloads(spark, tmp_path):
    write_files(tmp_path, {"a/same.csv": b"n\n1\n", "b/same.csv": b"n\n2\n"})
    first_url, second_url, missing_url = (
        (tmp_path / folder / "same.csv").as_uri() for folder in "abc"
    )
    urls = spark.createDataFrame(
        [(first_url,), (first_url,), (second_url,), (missing_url,), ("no url",)],
        "url string",
    )
    manifest = remote.fetch_urls(urls, str(tmp_path / "landing"), FAST_RETRY_POLICY)
    results = {row["url"]: row for row in collect_rows(manifest)}
    assert manifest.count() == 4
    assert results[first_url]["sha256"] == hashlib.sha256(b"n\n1\n").hexdigest()
    assert results[missing_url]["error"] == remote.NOT_FOUND
    assert results["no url"]["error"] and results["no url"]["landed_path"] is None
    with pytest.raises(remote.FetchError, match="no url"):
        scan_urls(urls, patience=FAST_RETRY_POLICY)
    scan, _ = scan_urls(urls.filter("url != 'no url'"), patience=FAST_RETRY_POLICY)
    assert_rows_equal(
        scan.table(),
        [
            (results[first_url]["landed_path"], 0, 1),
            (results[second_url]["landed_path"], 0, 2),
        ],
    )


def test_fetches_monthly_files_from_base_url(spark, host):
    write_files(
        host,
        {
            monthly_file_path(fleet, "2021-01"): [TIMES_HEADER, TIMES]
            for fleet in ("north side", "south")
        },
    )
    fleet_scan = Deliveries("https://host.example/north%20side/").scan(
        spark, ["2021-01", "2021-02"]
    )
    assert_rows_equal(
        fleet_scan.trips().select("file_path"),
        [(monthly_file_path("north side", "2021-01"),)],
    )
    assert fleet_scan.missing_periods == ["2021-02"]
    assert (
        Deliveries("https://host.example", ["north side", "south"])
        .scan(spark, ["2021-01"])
        .sound.count()
        == 2
    )
    with pytest.raises(ValueError, match="can't be listed"):
        Deliveries("https://host.example").scan(spark)


def test_fetches_zone_file_from_url(spark, host):
    write_files(host, {"lookup.csv": ["id,name", "1,N/A"]})
    assert_rows_equal(
        zones.scan_zone_file(spark, "https://host.example/lookup.csv").table(
            position=()
        ),
        [(1, None)],
    )


def test_unreachable_file_is_not_treated_as_missing(spark):
    with pytest.raises(remote.FetchError, match="unknown"):
        remote.mirror(spark, {"a.csv": "unknown://host.example/a.csv"})


def test_truncated_download_raises_fetch_error(monkeypatch):
    response = io.BytesIO(b"half")
    response.headers = {"Content-Length": "8"}
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: response)
    with pytest.raises(remote.FetchError, match="4 of 8"):
        list(remote.download("https://host.example/a.csv", 1))


@pytest.mark.parametrize(("status", "error"), [(404, remote.NOT_FOUND), (503, "503")])
def test_distinguishes_http_errors_by_status(monkeypatch, status, error):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(url, status, "refused", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    with pytest.raises(remote.FetchError, match=error):
        list(remote.download("https://host.example/a.csv", 1))


def test_reads_object_store_urls_through_filesystem(tmp_path, monkeypatch):
    write_files(tmp_path, {"bucket/a b.csv": b"n"})
    monkeypatch.setattr(
        storage,
        "_store",
        lambda scheme, bucket: (fs.LocalFileSystem(), f"{tmp_path}/{bucket}"),
    )
    assert list(remote.download("s3a://bucket/a%20b.csv", 1)) == [b"n"]
    with pytest.raises(remote.FetchError, match=remote.NOT_FOUND):
        list(remote.download("s3a://bucket/absent.csv", 1))
