"""Read plain or compressed text files on the executors, streaming their lines in blocks.

Spark's built-in text source skips file names starting with a dot or underscore, fails the whole stage on one corrupt
file, and doesn't expose a line's header or position. Instead, a task decompresses each file sequentially and passes
the lines to the JVM, which does all parsing. Line endings may be LF or CRLF.
"""

import codecs
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tripdock.sources.listing import Listing, list_files_recursive
from tripdock.storage import Folder
from tripdock.workspace import stage_as_parquet

_READ_BYTES = 1 << 16
_BLOCK_BYTES = 1 << 18
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# The target task size is the total input size divided by the default parallelism, clamped to these bounds.
_MIN_TASK_BYTES = 1 << 18
_MAX_TASK_BYTES = 64 << 20

# A file is oversized if it exceeds this multiple of the target task size.
_OVERSIZE_FACTOR = 1.5

# Matches a record and its line ending, allowing newlines in quoted fields. An unterminated quote doesn't match.
_FIELD_PATTERN = rb'(?:"[^"]*+")*+(?!")[^,\n]*+'
_RECORD_PATTERN = re.compile(
    rb'[^"\n]*+\n|%s(?:,%s)*+\n' % (_FIELD_PATTERN, _FIELD_PATTERN)
)


def inflate(compressed_chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress one or more complete gzip members. Raises ``zlib.error`` on truncated, corrupt or trailing data."""
    decompressor = None
    for chunk in compressed_chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor is None or not decompressor.eof:
        raise zlib.error("The last gzip member is incomplete")


def read_record_blocks(listing: Listing, *, multiline: bool = False) -> DataFrame:
    """Read CSV records in blocks, each with its file's header and its record offset.

    Returns ``file_path``, ``header``, ``lines`` and ``first_index``, the index of the block's first record in the file.
    Blank lines and a leading byte-order mark are dropped. Each file ends with a trailer row that has null ``lines``
    and sets ``is_damaged`` if the file is a gzip file that can't be fully decompressed.
    """
    folder = listing.folder

    def iter_blocks(path: str) -> Iterator[tuple]:
        header, record_count, is_corrupt = None, 0, False
        try:
            for lines in _iter_line_blocks(folder, path, multiline, codecs.BOM_UTF8):
                records = [line for line in lines if line.strip(b" ")]
                if header is None and records:
                    header = records.pop(0)
                if records:
                    yield path, record_count, records, header, False
                    record_count += len(records)
        except zlib.error:
            is_corrupt = True
        yield path, record_count, None, header, is_corrupt

    blocks_df = _read_files(listing, iter_blocks, "header binary, is_damaged boolean")
    return blocks_df.selectExpr("* EXCEPT (header)", "string(header) AS header")


def read_lines(
    spark: SparkSession, location: str, *, multiline: bool = False
) -> DataFrame:
    """Recursively read a folder's files as one row per line, the input format of the delivery audits.

    An empty file yields one blank line, so that the audits report it. A decompression error fails the read.
    """
    folder = Folder(spark, location)

    def iter_blocks(path: str) -> Iterator[tuple]:
        line_count = 0
        try:
            for lines in (
                _iter_line_blocks(folder, path, multiline) if folder.size(path) else ()
            ):
                yield path, line_count, lines
                line_count += len(lines)
        except zlib.error as error:
            raise OSError(f"{path} can't be unpacked") from error
        if not line_count:
            yield path, 0, [b""]

    blocks_df = _read_files(
        Listing(folder, list_files_recursive(spark, folder)), iter_blocks
    )
    lines_df = blocks_df.selectExpr(
        "file_path", "first_index", "posexplode(lines) AS (place, line)"
    )
    return stage_as_parquet(
        lines_df.selectExpr(
            "first_index + place AS line_id", "file_path", "string(line) AS line"
        )
    )


def _read_files(
    listing: Listing, iter_blocks: Callable[[str], Iterator[tuple]], *extra_fields: str
) -> DataFrame:
    """Read all files as blocks. Oversized files are repartitioned, as parsing costs far more than decompression."""
    schema = ", ".join(
        ["file_path string, first_index bigint, lines array<binary>", *extra_fields]
    )
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                yield from (
                    pa.record_batch([[value] for value in block], schema=arrow_schema)
                    for block in iter_blocks(path)
                )

    files_df = listing.files
    total_bytes = listing.totals["bytes"]
    bytes_per_core = (
        total_bytes // files_df.sparkSession.sparkContext.defaultParallelism
    )
    task_bytes = min(max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
    num_partitions = max(1, total_bytes // task_bytes)

    def read_blocks(subset_df: DataFrame) -> DataFrame:
        return subset_df.repartition(num_partitions, "file_path").mapInArrow(
            read_partition, schema
        )

    if listing.totals["largest"] <= _OVERSIZE_FACTOR * task_bytes:
        return read_blocks(files_df)
    is_oversized = files_df["size"] > _OVERSIZE_FACTOR * task_bytes
    repartitioned_df = read_blocks(files_df.where(is_oversized)).repartition(
        num_partitions, "file_path", "first_index"
    )
    return read_blocks(files_df.where(~is_oversized)).union(repartitioned_df)


def _iter_line_blocks(
    folder: Folder, path: str, multiline: bool, bom: bytes = b""
) -> Iterator[list[bytes]]:
    """Yield blocks of lines, stripping line endings and a leading ``bom``. The file extension determines the codec."""
    is_gzip = path.endswith(".gz")
    with folder.open(path, unpack=not is_gzip) as file:
        chunks = iter(lambda: file.read(_READ_BYTES), b"")
        buffer, flush_threshold = bytearray(), _BLOCK_BYTES
        for chunk in inflate(chunks) if is_gzip else chunks:
            buffer += chunk
            if len(buffer) >= flush_threshold:
                lines, remainder = _split_lines(
                    bytes(buffer).removeprefix(bom), multiline
                )
                yield lines
                buffer, flush_threshold, bom = (
                    bytearray(remainder),
                    max(_BLOCK_BYTES, 2 * len(remainder)),
                    b"",
                )
    lines, remainder = _split_lines(bytes(buffer).removeprefix(bom), multiline)
    yield [*lines, remainder] if remainder else lines


def _split_lines(text: bytes, multiline: bool) -> tuple[list[bytes], bytes]:
    """Split text into complete lines and the unterminated remainder."""
    if multiline and b'"' in text:
        lines, offset = [], 0
        while record := _RECORD_PATTERN.match(text, offset):
            lines.append(record[0][:-1])
            offset = record.end()
        remainder = text[offset:]
    else:
        *lines, remainder = text.split(b"\n")
    return (
        [line.removesuffix(b"\r") for line in lines] if b"\r" in text else lines
    ), remainder
