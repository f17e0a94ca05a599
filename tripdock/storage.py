"""File system operations that Spark's readers and writers lack: exact listings, partial reads and byte-for-byte copies.

Locations use Spark's format: a plain path or ``scheme://authority/path``, without percent-encoding.
"""

import contextlib
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_LOCATION_PATTERN = re.compile(
    r"(?:(?P<scheme>[A-Za-z][\w+.-]*):(?=/)(?://(?P<authority>[^/]*))?)?(?P<path>.*)",
    re.DOTALL,
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 20


def _parse_location(location: str) -> tuple[str, str, str]:
    return _LOCATION_PATTERN.fullmatch(location).groups(default="")


def _store(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for a scheme and the bucket that prefixes its paths, if any."""
    if scheme == "file":
        return fs.LocalFileSystem(), ""
    filesystem, bucket = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, bucket.rstrip("/")


def open_location(location: str) -> pa.NativeFile:
    """Open a file to read its raw bytes. The location must include a scheme."""
    scheme, authority, path = _parse_location(location)
    filesystem, bucket = _store(scheme, authority)
    return filesystem.open_input_stream(bucket + path, compression=None)


def escape_glob(location: str) -> str:
    """Escape glob characters such as ``[`` and ``*`` so that Spark treats the location literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


class Folder:
    """A folder accessible to all executors. Instances are serializable; paths are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        scheme, authority, path = _parse_location(os.fspath(location))
        if not scheme:
            scheme, authority, _ = _parse_location(
                spark.sql("SET fs.defaultFS").collect()[0]["value"]
            )
        if scheme == "file":
            self._path = os.path.abspath(path).rstrip("/")
        else:
            self._path = posixpath.normpath("/" + path.lstrip("/")).rstrip("/")
        self._filesystem, bucket = _store(scheme, authority)
        self._root = bucket + self._path
        self.location = f"{scheme}://{authority}{self._path}"

    def locate(self, path: str) -> str:
        """Return the fully qualified location of a path in this folder."""
        return f"{self.location}/{path}"

    def relative(self, location: str) -> str:
        """Return a location's path relative to this folder; the inverse of :meth:`locate`."""
        return _parse_location(location)[2].removeprefix(f"{self._path}/")

    def size(self, path: str) -> int:
        """Return the size of a file in bytes."""
        info = self._filesystem.get_file_info(self._resolve(path))
        if not info.is_file:
            raise FileNotFoundError(self.locate(path))
        return info.size

    def has(self, path: str) -> bool:
        """Return whether a file or folder exists at a path."""
        return (
            self._filesystem.get_file_info(self._resolve(path)).type
            != fs.FileType.NotFound
        )

    def sizes(self, paths: Iterable[str]) -> Iterator[tuple[str, int]]:
        """Yield ``(path, size)`` for each path that is an existing file."""
        file_infos = (
            (path, self._filesystem.get_file_info(self._resolve(path)))
            for path in paths
        )
        return ((path, info.size) for path, info in file_infos if info.is_file)

    def file_sizes(self, path: str = "") -> dict[str, int]:
        """List a subfolder recursively and return its file sizes, keyed by path."""
        file_infos = self._filesystem.get_file_info(
            fs.FileSelector(self._resolve(path), recursive=True)
        )
        return {
            info.path.removeprefix(f"{self._root}/"): info.size
            for info in file_infos
            if info.is_file
        }

    def entries(self, path: str) -> Iterator[tuple[str, bool]]:
        """Yield the name of each direct child of a subfolder and whether it is a regular file."""
        if isinstance(self._filesystem, fs.LocalFileSystem):
            # Unlike Arrow's listing, os.scandir is lazy, so a large directory listing is never held in memory.
            with os.scandir(self._resolve(path)) as children:
                yield from ((entry.name, entry.is_file()) for entry in children)
        else:
            children = self._filesystem.get_file_info(
                fs.FileSelector(self._resolve(path))
            )
            yield from ((info.base_name, info.is_file) for info in children)

    def open(self, path: str, *, unpack: bool = False) -> pa.NativeFile:
        """Open a file for reading. If ``unpack`` is set, decompress it based on its extension."""
        return self._filesystem.open_input_stream(
            self._resolve(path), "detect" if unpack else None, _BUFFER_BYTES
        )

    def make_folder(self, path: str) -> None:
        """Create a subfolder and its parents if they don't exist."""
        self._filesystem.create_dir(self._resolve(path))

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write chunks of bytes to a file unmodified."""
        self.make_folder(posixpath.dirname(path))
        with self._filesystem.open_output_stream(
            self._resolve(path), compression=None
        ) as output:
            for chunk in chunks:
                output.write(chunk)

    def rename(self, path: str, new_path: str) -> None:
        """Move a completed file to its final path, so that readers never see a partial write."""
        self.make_folder(posixpath.dirname(new_path))
        self._filesystem.move(self._resolve(path), self._resolve(new_path))

    def _resolve(self, path: str) -> str:
        return f"{self._root}/{path}".rstrip("/") or "/"


class ScratchFolder(Folder):
    """A uniquely named temporary folder. This is the only kind of folder that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the folder and all its contents."""
        with contextlib.suppress(FileNotFoundError):
            self._filesystem.delete_dir(self._root)
