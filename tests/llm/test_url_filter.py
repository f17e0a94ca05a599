"""Tests for the URL filter rules and the fallback classifier. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import run_reference_sql
from tests.support import assert_rows_equal, collect_rows
from tripdock.llm import queries
from tripdock.llm.url_filter import UrlModel, fit_url_model, classify_urls
from tripdock.session import create_local_dataframe

LABELLED_SCHEMA = "page_id bigint, url string, blocked boolean"
LONG_PATH = "/" + "é" * 50_000


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    cases = [
        (
            "https://WWW.Example.COM/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("://net/es/x://y\n", "net", "/es/x://y\n", "net/es/", "block"),
        ("http://example.com?/en/", "example.com", "", None, "block"),
        (f"http://Éxamplecom{LONG_PATH}", "Éxamplecom", LONG_PATH, None, "block"),
        ("example.com/en/", "", "", None, "block"),
        ("", "", "", None, "block"),
        *[(None, "", "", None, "block")] * 2,
    ]
    pages_df = create_local_dataframe(
        spark, [(None, case[0]) for case in cases], "page_id bigint, url string"
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(("host", "path", "rule", "verdict"), lit(0))
    )
    classified_df = classify_urls(
        pages_df, UrlModel([0.0], 1.0), queries.URL_RULES
    ).drop("block_probability")
    assert_rows_equal(classified_df, [(None, *case[1:]) for case in cases])


def test_model_generalizes_to_unseen_hosts(spark):
    rng = random.Random(0)
    keywords = {
        True: ["casino", "pills", "warez"],
        False: ["garden", "news", "school", "recipes"],
    }
    rows = [
        (
            page_id,
            f"https://{rng.getrandbits(16):x}{rng.choice(keywords[label])}.example/{page_id}",
            label,
        )
        for page_id, label in enumerate(rng.choices([True, False], k=300))
    ]
    train_df = create_local_dataframe(
        spark, [*rows[:200], (None, None, True), (None, "x", None)], LABELLED_SCHEMA
    )
    model = fit_url_model(train_df, iterations=10)
    classified_df = classify_urls(
        create_local_dataframe(spark, rows[200:], LABELLED_SCHEMA), model
    ).select("page_id", "verdict")
    assert_rows_equal(
        classified_df,
        [(page_id, "block" if label else "allow") for page_id, _, label in rows[200:]],
    )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], None), ([True], "block"), ([False], "allow")]
)
def test_fits_model_on_single_class_or_empty_training_data(spark, labels, verdict):
    pages_df = create_local_dataframe(
        spark, [(1, "http://a.example/", label) for label in labels], LABELLED_SCHEMA
    )
    assert_rows_equal(
        classify_urls(pages_df, fit_url_model(pages_df)).select("verdict"),
        [(verdict,)] * len(labels),
    )


def test_query_rules_match_reference_sql(spark, sample_dir):
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    classified_df = queries.url_filter(spark, sample_dir).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_rows_equal(
        classified_df, run_reference_sql(sample_dir, "url_rules", "pages")
    )


def test_query_blocks_unwanted_hosts_without_matching_rule(spark, sample_dir):
    unmatched_rows = collect_rows(
        queries.url_filter(spark, sample_dir).filter("rule IS NULL")
    )
    expected_blocked = [
        bool(re.search("adult|casino|pills|bets|spam|ads", row["host"]))
        for row in unmatched_rows
    ]
    assert (
        any(expected_blocked)
        and [row["verdict"] == "block" for row in unmatched_rows] == expected_blocked
    )
