"""Select documents that resemble a target distribution using importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted: a target model on the target documents and a raw model on the full corpus. A
document's importance weight is its likelihood ratio under the two. Taking the top k log weights after adding Gumbel
noise samples k documents without replacement, in proportion to their weights.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    log,
    shiftrightunsigned,
    width_bucket,
    xxhash64,
)

from tripdock.llm.frames import select_id_and_text, materialize, row_struct
from tripdock.llm.ragged import segment_ids
from tripdock.llm.tasks import slice_batches
from tripdock.llm.words import TokenizedTexts, chain

BUCKETS = 1 << 14

# Sentinel word hashes for the start of a text and for a word that repeats the previous one.
_START, _DITTO = 1, 2

# Character classes for word shapes: digits, uppercase letters, and lowercase letters together with non-ASCII bytes.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")

# Smoothing pseudocount: at this expected target count, a bucket's observed count and the raw model have equal weight.
_PRIOR_COUNT = 32

# Log-weight tolerance: a quotation or a line of boilerplate can lower a good document's log weight by this much.
_DOUBT = 30

_SEARCH_BINS = 4096


class ImportanceSampler:
    """Fit the target and raw models to a corpus and compute the ``sample_key`` threshold for selection.

    The noise is a hash of the seed, id and text, so sampling is deterministic across retries. Duplicate rows tie, and
    all ties at the threshold are kept. A text with no words has log weight 0, as do all texts if none is labelled
    good. Rows with a null id are unlabelled but scored normally. Labels with a null field or no matching document are
    ignored; if there are no labels, all rows are kept. Empty input produces empty output.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``quality``. Documents with quality 1 form the target set.
        share: Fraction of documents to keep. Defaults to the fraction of labels that are good or the fraction of
            documents with a log weight of at least ``-_DOUBT``, whichever is larger.
        max_labels: Maximum number of labelled documents, sampled by hash, used to fit the target model. This bounds
            the broadcast size. The raw model always uses every document.
        seed: Seed for the sampling noise.

    Attributes:
        scores: ``doc_id``, ``log_weight``, ``sample_key`` and ``kept`` for each input row.
    """

    def __init__(
        self,
        documents: DataFrame,
        labels: DataFrame,
        *,
        share: float | None = None,
        max_labels: int = 200_000,
        seed: int = 0,
    ):
        valid_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        valid_labels = valid_labels.groupBy("doc_id").agg(
            (F.max("quality").cast("int") == 1).alias("is_good")
        )
        label_sample = materialize(
            valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
        )
        labelled = select_id_and_text(documents).join(
            broadcast(label_sample), "doc_id", "left"
        )
        self._documents = documents
        self._seed = seed
        self._ratios = log_ratios(*_bucket_counts(labelled))

        scored = materialize(self._weighed(labelled).drop("text"))
        stats = scored.selectExpr(
            "count(*) AS documents",
            "zeroifnull(avg(int(is_good))) AS good_share",
            f"count_if(log_weight >= -{_DOUBT}) AS plausible",
            "min(sample_key) AS low",
            "max(sample_key) AS high",
        ).first()
        if share is None:
            k = max(math.ceil(stats.good_share * stats.documents), stats.plausible)
        else:
            k = round(share * stats.documents)
        threshold = (
            _kth_largest(scored, min(k, stats.documents), stats.low, stats.high)
            if k > 0
            else math.inf
        )
        self._is_drawn = col("sample_key") >= threshold
        self.scores = scored.drop("is_good").withColumn("kept", self._is_drawn)

    def kept_documents(self) -> DataFrame:
        """Return the sampled rows with all columns. Scores are recomputed to avoid shuffling or persisting text."""
        return (
            self._weighed(select_id_and_text(self._documents, row_struct()))
            .filter(self._is_drawn)
            .select("row.*")
        )

    def _weighed(self, texts: DataFrame) -> DataFrame:
        uniform = (
            shiftrightunsigned(xxhash64(lit(self._seed), "doc_id", "text"), 12) + 0.5
        ) / 2**52
        scored = texts.withColumn("log_weight", _log_weight(self._ratios))
        return scored.withColumn("sample_key", col("log_weight") - log(-log(uniform)))


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the n-grams ending at each word (one row per feature type) and per-text word counts.

    The feature types are unigrams, bigrams and word-shape bigrams. A shape is the character class of a word's first
    and last byte, which is frequent enough to estimate even from a small target set. Consecutive repeats map to the
    same sentinel regardless of the word.
    """
    words = TokenizedTexts(texts)
    tokens = words.hashes()
    first_word_idx = words.offsets[:-1][words.counts > 0]
    shapes = (
        _BYTE_CLASSES[words.data[words.starts]] << 8
        | _BYTE_CLASSES[words.data[words.ends - 1]]
    )
    is_repeat = tokens == np.roll(tokens, 1)
    is_repeat[first_word_idx] = False
    tokens[is_repeat] = shapes[is_repeat] = _DITTO

    def hash_bigrams(values: np.ndarray) -> np.ndarray:
        previous = np.roll(values, 1)
        previous[first_word_idx] = _START
        return chain(previous, values)

    return (
        np.stack([tokens, hash_bigrams(tokens), hash_bigrams(shapes)]) & (BUCKETS - 1)
    ).view(np.int64), words.counts


def log_ratios(raw_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Compute each bucket's log probability ratio of the target model to the raw model.

    The target model is smoothed towards the raw model, so an n-gram that is missing only because the target set is
    small incurs almost no penalty.
    """
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + BUCKETS)
    lift = (target_counts + _PRIOR_COUNT) / (
        target_counts.sum() * raw_probs + _PRIOR_COUNT
    )
    return np.log(lift / np.average(lift, weights=raw_probs))


def _bucket_counts(labelled: DataFrame) -> np.ndarray:
    """Return per-bucket n-gram counts as two rows: the full corpus and the target set."""
    partials = labelled.select("text", "is_good").mapInArrow(
        _count_buckets, "bucket bigint, raw bigint, target bigint"
    )
    buckets, *sums = (
        column.to_numpy()
        for column in partials.groupBy("bucket").sum("raw", "target").toArrow()
    )
    counts = np.zeros((2, BUCKETS))
    counts[:, buckets] = sums
    return counts


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, BUCKETS), np.int64)
    for part in slice_batches(batches):
        buckets, n_words = hashed_ngrams(part["text"])
        in_target = np.repeat(part["is_good"].fill_null(False).to_numpy(False), n_words)
        counts = np.bincount(
            (buckets + BUCKETS * in_target).reshape(-1), minlength=2 * BUCKETS
        ).reshape(2, BUCKETS)
        raw_counts += counts.sum(axis=0)
        target_counts += counts[1]
    nonzero = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "raw": raw_counts[nonzero],
            "target": target_counts[nonzero],
        }
    )


def _log_weight(ratios: np.ndarray) -> Column:
    @arrow_udf("double")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        weights = [np.zeros(0)]
        for part in slice_batches([pa.record_batch({"text": texts})]):
            buckets, n_words = hashed_ngrams(part["text"])
            weights.append(
                np.bincount(
                    segment_ids(n_words), ratios[buckets].sum(axis=0), len(part)
                )
            )
        return pa.array(np.concatenate(weights))

    return compute_log_weights("text")


def _kth_largest(df: DataFrame, k: int, low: float, high: float) -> float:
    """Find the exact k-th largest ``sample_key`` by histogram refinement, so no task has to hold k rows."""
    key = col("sample_key")
    while low < high:
        bins = df.filter(key.between(low, high)).groupBy(
            width_bucket(key, lit(low), lit(high), _SEARCH_BINS)
        )
        for _, count, low, high in sorted(
            bins.agg(F.count("*"), F.min(key), F.max(key)).collect(), reverse=True
        ):
            if k <= count:
                break
            k -= count
    return low
