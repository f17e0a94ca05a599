"""Download remote files to a landing folder that Spark can read. Transfers run on the executors."""

import hashlib
import http.client
import re
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    regexp_replace,
    right,
    sha2,
    substring,
    substring_index,
)

from tripdock.operators.partitions import repartition_across_cores
from tripdock.session import create_local_dataframe
from tripdock.storage import Folder, ScratchFolder, open_location
from tripdock.workspace import materialize, create_scratch_folder

NOT_FOUND = "not_found"

_BLOCK_BYTES = 1 << 20
_MAX_NAME_LENGTH = 100
_MANIFEST_SCHEMA = (
    "url string, landed_path string, size_bytes bigint, sha256 string, error string"
)
_MANIFEST_ARROW_SCHEMA = pa.schema(
    [
        ("url", pa.string()),
        ("landed_path", pa.string()),
        ("size_bytes", pa.int64()),
        ("sha256", pa.string()),
        ("error", pa.string()),
    ]
)


class FetchError(Exception):
    """Raised when a URL can't be downloaded."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry and timeout settings for downloads. The backoff delay doubles after each failure."""

    attempts: int = 3
    pause_seconds: float = 1.0
    timeout_seconds: float = 60.0


def is_web_url(location: str) -> bool:
    """Return whether a location is an HTTP(S) URL, which must be downloaded before Spark can read it."""
    return re.match(r"(?i)https?://", location) is not None


def fetch_urls(
    urls_df: DataFrame, landing_dir: str, retry_policy: RetryPolicy | None = None
) -> DataFrame:
    """Download each distinct ``url`` to ``landing_dir``. A failed download doesn't stop the others.

    Returns a manifest with ``url``, ``landed_path``, ``size_bytes``, ``sha256`` and ``error``, which is null on
    success. An optional ``landed_path`` input column overrides the default file names.
    """
    retry_policy = retry_policy or RetryPolicy()

    def fetch_with_retries(writer: _LandingWriter, request: dict) -> dict:
        for attempt in range(1, retry_policy.attempts + 1):
            try:
                return writer.put(
                    request["landed_path"],
                    download(request["url"], retry_policy.timeout_seconds),
                )
            except FetchError as error:
                if str(error) == NOT_FOUND or attempt == retry_policy.attempts:
                    return {"error": str(error)}
                time.sleep(retry_policy.pause_seconds * 2 ** (attempt - 1))

    return _land_files(
        repartition_across_cores(urls_df.distinct(), "url"),
        landing_dir,
        fetch_with_retries,
    )


def land_bodies(bodies_df: DataFrame, landing_dir: str) -> DataFrame:
    """Write each prefetched ``body`` and return a manifest like :func:`fetch_urls`. ``url`` values must be unique."""
    return _land_files(
        bodies_df,
        landing_dir,
        lambda writer, request: writer.put(request["landed_path"], [request["body"]]),
    )


def mirror(spark: SparkSession, urls_by_path: Mapping[str, str]) -> ScratchFolder:
    """Download URLs, keyed by destination path, to a new scratch folder.

    Files that aren't found on the host are skipped. Any other failure raises, so that the caller can't mistake
    an unreachable file for one that was never delivered.
    """
    folder = create_scratch_folder(spark, "mirror")
    requests_df = create_local_dataframe(
        spark, list(urls_by_path.items()), "landed_path string, url string"
    )
    try:
        raise_on_fetch_errors(fetch_urls(requests_df, folder.location))
    except FetchError:
        folder.discard()
        raise
    return folder


def raise_on_fetch_errors(manifest_df: DataFrame) -> None:
    """Raise ``FetchError`` if the manifest contains any error other than ``NOT_FOUND``."""
    if failed_row := manifest_df.filter(col("error") != NOT_FOUND).first():
        raise FetchError(f"{failed_row['url']}: {failed_row['error']}")


@dataclass(frozen=True)
class _LandingWriter:
    folder: Folder
    incoming: ScratchFolder

    def put(self, path: str, chunks: Iterable[bytes]) -> dict:
        """Write to a unique temporary path, then rename, so that retries leave no partial or duplicate files."""
        temp_path = f"{self.incoming.name}/{uuid.uuid4().hex}"
        self.folder.write(temp_path, chunks)
        self.folder.rename(temp_path, path)
        digest, size = hashlib.sha256(), 0
        with self.folder.open(path) as file:
            while chunk := file.read(_BLOCK_BYTES):
                digest.update(chunk)
                size += len(chunk)
        return {"landed_path": path, "size_bytes": size, "sha256": digest.hexdigest()}


def _land_files(
    requests_df: DataFrame,
    landing_dir: str,
    transfer: Callable[[_LandingWriter, dict], dict],
) -> DataFrame:
    spark = requests_df.sparkSession
    writer = _LandingWriter(
        Folder(spark, landing_dir), ScratchFolder(spark, landing_dir, "_incoming")
    )
    writer.folder.make_folder("")

    def transfer_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                {"url": request["url"], **transfer(writer, request)}
                for request in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _MANIFEST_ARROW_SCHEMA)

    try:
        return materialize(
            _with_landed_path(requests_df).mapInArrow(
                transfer_partition, _MANIFEST_SCHEMA
            )
        )
    finally:
        writer.incoming.discard()


def _with_landed_path(requests_df: DataFrame) -> DataFrame:
    """Add a default ``landed_path``: a URL hash to avoid collisions, then the file name's tail to keep its extension."""
    if "landed_path" in requests_df.columns:
        return requests_df
    digest = sha2("url", 256)
    name = regexp_replace(
        substring_index(regexp_replace("url", r"(?s)[?#].*", ""), "/", -1),
        r"[^\w.-]",
        "_",
    )
    path = format_string(
        "%s/%s-%s", substring(digest, 1, 2), digest, right(name, lit(_MAX_NAME_LENGTH))
    )
    return requests_df.withColumn("landed_path", path)


def download(url: str, timeout_seconds: float) -> Iterator[bytes]:
    """Stream a URL's contents over HTTP(S) or from storage such as HDFS or S3.

    Source errors are raised as ``FetchError``; errors writing to the landing folder still fail the task.
    """
    try:
        yield from (
            _stream_from_http(url, timeout_seconds)
            if is_web_url(url)
            else _stream_from_storage(url)
        )
    except urllib.error.HTTPError as error:
        raise FetchError(
            NOT_FOUND if error.code == http.client.NOT_FOUND else str(error)
        ) from error
    except FileNotFoundError as error:
        raise FetchError(NOT_FOUND) from error
    except (OSError, ValueError, http.client.HTTPException) as error:
        raise FetchError(repr(error)) from error


def _stream_from_http(url: str, timeout_seconds: float) -> Iterator[bytes]:
    with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
        content_length, received_bytes = response.headers.get("Content-Length"), 0
        while chunk := response.read(_BLOCK_BYTES):
            received_bytes += len(chunk)
            yield chunk
        if content_length is not None and received_bytes != int(content_length):
            raise FetchError(f"received {received_bytes} of {content_length} bytes")


def _stream_from_storage(url: str) -> Iterator[bytes]:
    with open_location(urllib.parse.unquote(url)) as file:
        yield from iter(lambda: file.read(_BLOCK_BYTES), b"")
