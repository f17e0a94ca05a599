"""URL filtering with explicit allow/block rules, falling back to logistic regression on hashed character n-grams.

The model is trained with MLlib on a small labelled table. Inference uses only SQL expressions and needs no shuffle.
"""

import json
import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tripdock.llm.frames import materialize

# Hostname keywords for adult, gambling, pill-selling, spam and tracking sites.
UNWANTED_HOST_WORDS = (
    *("adult", "porn", "xxx", "escort"),
    *("casino", "poker", "bet", "bets", "betting", "slots"),
    *("pills", "viagra"),
    *("spam", "warez", "phishing", "malware"),
    *("ads", "adserver", "track", "tracker"),
)

_NGRAM_LENGTHS = (3, 4, 5)
_NUM_FEATURES = 1 << 14


class Rule(NamedTuple):
    """A ``verdict`` for URLs on the lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Model coefficients. The log-odds of blocking a URL are ``intercept`` plus each n-gram's hash bucket weight."""

    weights: Sequence[float]
    intercept: float


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Classify each row's ``url`` by the longest matching rule, falling back to the model.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or fragment. A URL that is
    null or has no ``://`` gets an empty host and path, and is scored by the intercept alone. Ties in rule length go to
    the first rule, and a probability of exactly 0.5 is allowed. Each input row produces one output row.

    Returns:
        ``page_id``, ``host``, ``path``, the ``rule`` or null, the ``verdict``, and the model's ``block_probability``.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    weights = from_json(lit(json.dumps(list(model.weights))), "array<double>")
    log_odds = aggregate(
        _ngram_hashes(),
        lit(float(model.intercept)),
        lambda acc, ngram: acc + weights[pmod(F.hash(ngram), lit(len(model.weights)))],
    )
    matched_rule = coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
    scored = pages.select("page_id", *_host_and_path()).withColumns(
        {"rule": matched_rule, "log_odds": log_odds}
    )
    return scored.selectExpr(
        "page_id",
        "host",
        "path",
        "rule.name AS rule",
        "coalesce(rule.verdict, if(log_odds > 0, 'block', 'allow')) AS verdict",
        "1 / (1 + exp(-log_odds)) AS block_probability",
    )


def fit_url_model(
    labelled: DataFrame, *, penalty: float = 1e-3, iterations: int = 50
) -> UrlModel:
    """Fit a model to a small table of ``url`` and boolean ``blocked``. Rows with a null in either are ignored.

    If either class has no examples, return an intercept-only model with the smoothed log-odds.
    """
    examples = labelled.filter("url IS NOT NULL AND blocked IS NOT NULL").select(
        "blocked", *_host_and_path()
    )
    examples = materialize(
        examples.select(
            col("blocked").cast("double").alias("label"),
            _ngram_hashes().alias("ngrams"),
        )
    )
    num_blocked, num_allowed = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not num_blocked or not num_allowed:
        return UrlModel([0.0], math.log((num_blocked + 1) / (num_allowed + 1)))
    # For integers, HashingTF picks the same bucket as the pmod(hash(...)) expression used at inference time.
    features = HashingTF(
        inputCol="ngrams", outputCol="features", numFeatures=_NUM_FEATURES
    ).transform(examples)
    model = LogisticRegression(
        regParam=penalty, maxIter=iterations, standardization=False
    ).fit(features)
    return UrlModel(model.coefficients.toArray().tolist(), model.intercept)


def label_by_host_words(
    pages: DataFrame,
    keywords: Sequence[str] = UNWANTED_HOST_WORDS,
    *,
    per_class: int = 2000,
) -> DataFrame:
    """Generate weak labels when no labelled data exists: distinct URLs, ``blocked`` if a host word is a keyword.

    At most ``per_class`` URLs per class are sampled by hash. The model then generalizes to hosts that use variant
    spellings of the keywords or concatenate them.
    """
    host_words = split(_host_and_path()[0], "[^a-z]+")
    urls = pages.filter("url IS NOT NULL").select("url").distinct()
    urls = urls.withColumn("blocked", arrays_overlap(host_words, lit(list(keywords))))
    # Materialize each sample separately so it is planned as a per-task top-k. Inside a union it would be a full sort.
    class_dfs = (urls.filter(col("blocked") == label) for label in (True, False))
    blocked, allowed = (
        materialize(df.orderBy(xxhash64("url"), "url").limit(per_class))
        for df in class_dfs
    )
    return blocked.union(allowed)


def _host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _ngram_hashes() -> Column:
    """Hash the character n-grams of ``host`` and ``path``, with boundary markers and the column name as a salt."""

    def hash_ngrams(col_name: str) -> Column:
        delimited = concat(lit("^"), col(col_name), lit("$"))
        ngrams = (
            regexp_extract_all(delimited, lit(f"(?s)(?=(.{{{n}}}))."))
            for n in _NGRAM_LENGTHS
        )
        return transform(concat(*ngrams), lambda ngram: xxhash64(lit(col_name), ngram))

    return concat(hash_ngrams("host"), hash_ngrams("path"))
