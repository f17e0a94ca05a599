"""Incremental exact deduplication of a folder of documents, using only keyed streaming state and SQL expressions.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. The canonical row has the
most code points, with ties broken by smallest ``doc_id`` (nulls last), then by file and row index. Exactly one row per
group is kept, even when rows are fully identical.
"""

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tripdock.llm.frames import (
    select_id_and_text,
    shuffle_hash_join,
    materialize,
    row_struct,
)
from tripdock.llm.words import WHITE_SPACE
from tripdock.operators.joins import join_aggregate
from tripdock.session import settings
from tripdock.storage import escape_glob
from tripdock.workspace import create_scratch_folder

_LOCATOR_COLUMNS = ["file", "position"]
_LEDGER_SCHEMA = (
    "digest string, doc_id bigint, n_chars int, file string, position bigint"
)
_IS_CANONICAL = "file = keeper.file AND position = keeper.position"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from a text column."""
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


class DuplicateIndex:
    """Persistent deduplication index over a folder of Parquet files, which must not be moved or deleted.

    A ledger records each row's digest, id and locator (file path and row index). RocksDB state with no expiry holds
    the id and locator of the current canonical row for each digest. The state is a streaming aggregation, so each task
    shuffles one row per digest, however many duplicates it reads. Neither the ledger nor the state stores any text.

    Args:
        spark: The Spark session.
        source: The source folder, or a single file.
        index_dir: A shared folder for the ledger and the state. Reuse it to process only new files.
        within: The struct column containing ``doc_id`` and ``text``, if they aren't top-level columns.
        digest: Hashes whitespace-stripped text to a string. Hash collisions don't affect correctness.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        index_dir: str,
        *,
        within: str | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._home = index_dir
        self._digest = digest
        self._prefix = f"{within}." if within else ""
        self._source = escape_glob(source.rstrip("/"))
        self._schema = spark.read.parquet(self._source).schema

    def catch_up(self, *, bytes_per_batch: int = 1 << 40) -> None:
        """Stream unprocessed files into the ledger and the state store. Safe to retry after a failure."""
        # A single-alternative glob lets a single file be streamed like a folder.
        parent, name = posixpath.split(self._source)
        reader = self._spark.readStream.options(
            maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
        )
        texts_df = self._located(
            reader.schema(self._schema).parquet(posixpath.join(parent, f"{{{name}}}"))
        )
        digest = self._digest(remove_whitespace(col("text")))
        entries_df = texts_df.select(
            digest.alias("digest"),
            "doc_id",
            length("text").alias("n_chars"),
            *_LOCATOR_COLUMNS,
        )
        self._run(
            entries_df.writeStream.format("parquet").option(
                "path", f"{self._home}/ledger"
            ),
            "arrivals",
        )

        ledger_df = self._spark.readStream.schema(_LEDGER_SCHEMA).parquet(
            f"{self._home}/ledger"
        )
        with settings(self._spark, _ROCKSDB_STATE_CONF):
            self._run(
                _group_duplicates(ledger_df, "digest")
                .writeStream.format("noop")
                .outputMode("update"),
                "state",
            )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and the locator for each indexed row.

        To detect hash collisions, rows that share a digest are compared with the canonical row's full text. Rows that
        differ from it are regrouped by their own full text.
        """
        ledger_df = self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            f"{self._home}/ledger"
        )
        # The state store may not exist until the first row has been ingested.
        entries_df = ledger_df.join(
            (
                _group_duplicates(ledger_df, "digest")
                if ledger_df.isEmpty()
                else self._state()
            ),
            "digest",
        )
        texts_df = self._located(
            self._spark.read.schema(self._schema).parquet(self._source)
        ).drop("doc_id")
        candidates_df = shuffle_hash_join(
            texts_df,
            entries_df.filter("group_size > 1").drop("group_size"),
            _LOCATOR_COLUMNS,
        )
        candidates_df = materialize(
            candidates_df.withColumn("text", remove_whitespace(col("text")))
        )
        canonical_df = candidates_df.filter(_IS_CANONICAL).select(
            "digest", col("text").alias("original")
        )
        collision_text = when(col("text") != col("original"), col("text"))
        content_key = struct("digest", collision_text).alias("content")
        keyed_df = materialize(
            candidates_df.join(canonical_df, "digest").select(
                *ledger_df.columns, content_key
            )
        )
        verified_df = join_aggregate(
            keyed_df, _group_duplicates(keyed_df, "content"), ["content"]
        ).drop("content")
        return verified_df.unionByName(entries_df.filter("group_size = 1")).selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            f"{_IS_CANONICAL} AS kept",
            "digest",
            *_LOCATOR_COLUMNS,
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows with all source columns."""
        source_df = self._spark.read.schema(self._schema).parquet(self._source)
        canonical_df = self.decisions().filter("kept").select(*_LOCATOR_COLUMNS)
        return shuffle_hash_join(
            source_df.select(row_struct(), *_locator(source_df)),
            canonical_df,
            _LOCATOR_COLUMNS,
            "left_semi",
        ).select("row.*")

    def _located(self, df: DataFrame) -> DataFrame:
        projected_df = df.select(
            f"{self._prefix}doc_id", f"{self._prefix}text", *_locator(df)
        )
        return select_id_and_text(projected_df, *map(col, _LOCATOR_COLUMNS))

    def _state(self) -> DataFrame:
        state_df = self._spark.read.format("statestore").load(f"{self._home}/state")
        return state_df.select("key.*", "value.*").toDF(
            "digest", "keeper", "group_size"
        )

    def _run(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        query = (
            writer.option("checkpointLocation", f"{self._home}/{checkpoint_name}")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Build a new index over the Parquet files at ``source`` and return its :meth:`DuplicateIndex.decisions`."""
    index = DuplicateIndex(
        spark, source, create_scratch_folder(spark, "duplicates").location
    )
    index.catch_up()
    return index.decisions()


def drop_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping all columns. Rows are first staged to files so that they have locators."""
    spark = documents_df.sparkSession
    staging_dir = create_scratch_folder(spark, "documents")
    materialize(documents_df.select(row_struct()), staging_dir)
    index = DuplicateIndex(
        spark,
        staging_dir.location,
        create_scratch_folder(spark, "duplicates").location,
        within="row",
    )
    index.catch_up()
    return index.survivors().select("row.*")


def _locator(source_df: DataFrame) -> list[Column]:
    metadata = source_df.metadataColumn("_metadata")
    return [
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("position"),
    ]


def _group_duplicates(entries_df: DataFrame, key: str) -> DataFrame:
    """Group ledger entries by ``key`` and return each group's canonical row (``keeper``) and ``group_size``."""
    sort_key = expr(
        "struct(-n_chars AS shortness, doc_id IS NULL AS lacks_id, doc_id, file, position)"
    )
    return entries_df.groupBy(key).agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
