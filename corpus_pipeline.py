"""Build training sequences from raw documents: quality filtering, exact and near deduplication, redaction, packing.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the last
preserves all input columns. See each operator's docstring for how it handles nulls, ties and duplicate rows. Empty
input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tripdock.llm.exact_dedup import drop_exact_duplicates
from tripdock.llm.frames import materialize
from tripdock.llm.near_dedup import drop_near_duplicates
from tripdock.llm.packing import pack_pieces
from tripdock.llm.quality import ImportanceSampler
from tripdock.llm.queries import checksummed_pieces, read_corpus_table
from tripdock.llm.secret_scan import redact_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those marked as high quality in ``labels``."""
    return ImportanceSampler(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).kept_documents()


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per piece with its token IDs, sequence ID and offset."""
    return pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs
