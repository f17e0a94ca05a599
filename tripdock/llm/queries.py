"""Queries that run the corpus operators with production parameters on the Parquet tables in a data directory.

Tokenizer files are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tripdock.llm import bpe, packing
from tripdock.llm.exact_dedup import find_exact_duplicates
from tripdock.llm.multi_index import nearest_neighbours
from tripdock.llm.near_dedup import near_duplicate_groups
from tripdock.llm.quality import ImportanceSampler
from tripdock.llm.secret_scan import DETECTORS, find_secrets
from tripdock.llm.substring_dedup import remove_repeated_passages
from tripdock.llm.token_counts import count_tokens
from tripdock.llm.url_filter import (
    Rule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(
        documents, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {bpe.ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 4,096-token context."""
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir),
    )


def checksummed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit in one sequence, each with its ``ids`` and ``ids_crc32`` checksum."""
    pieces = packing.tokenize_into_pieces(
        documents,
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=EOS_TOKEN_ID,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence id and offset."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return packing.pack_pieces(checksummed_pieces(documents, tokenizer_dir).drop("ids"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows found in earlier documents; return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = trim(regexp_replace("text", r"[\t-\r][\t-\r ]*| [\t-\r ]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace differences."""
    dedup_results = find_exact_duplicates(spark, f"{data_dir}/documents.parquet")
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity threshold of 0.75."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled, targeting the documents labelled good."""
    return ImportanceSampler(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    ).scores


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strong matches, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(detector.name) for detector in DETECTORS if detector.is_strong),
        sha2(format_spans(F.filter("spans", lambda span: span.is_strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with ``URL_RULES``, falling back to a model of unwanted hosts."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, fit_url_model(label_by_host_words(pages)), URL_RULES)


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings, using every twentieth embedding as a query."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)
