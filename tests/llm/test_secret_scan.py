"""Tests for secret scanning against a plain regex reference implementation. All credentials are fake."""

import hashlib
import random
import re

from tests.llm.support import CONFLICTING_COLUMNS, documents
from tests.support import assert_rows_equal, collect_rows, read_table_rows
from tripdock.llm import queries
from tripdock.llm.secret_scan import DETECTORS, find_secrets, redact_secrets

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
KEY = "MadeUp+0" * 5
ENDPOINT = "https://store.example/v1"
ACCOUNT = "user=nobody"

# For each strong detector: (regex, capture group to measure, minimum length of that group).
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_spans(text: str, reach: int = 256) -> list[tuple]:
    candidates = []
    for detector in DETECTORS:
        pattern, group, min_length = STRONG_PATTERNS.get(
            detector.name, (detector.pattern, 0, 0)
        )
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= min_length and (
                detector.is_strong or re.search(detector.check, match[0])
            ):
                candidates.append((detector, *match.span()))

    def has_nearby_complement(detector, start, end) -> bool:
        complements = [
            candidate
            for candidate in candidates
            if (candidate[0].role == "secret") != (detector.role == "secret")
        ]
        gaps = [
            (min(end, other_end), max(start, other_start))
            for _, other_start, other_end in complements
        ]
        return any(
            0 <= gap_end - gap_start <= reach
            and not re.search(r"\n[\t\r ]*\n", text[gap_start:gap_end])
            for gap_start, gap_end in gaps
        )

    spans = [
        (detector.name, *span, detector.is_strong)
        for detector, *span in candidates
        if detector.is_strong or has_nearby_complement(detector, *span)
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, rows: list[tuple], **options) -> list[tuple]:
    results = collect_rows(find_secrets(documents(spark, rows), **options))
    return sorted(
        (
            (row["doc_id"], [tuple(span.values()) for span in row["spans"]])
            for row in results
        ),
        key=repr,
    )


def test_weak_matches_require_nearby_complementary_match():
    def detect_kinds(text: str) -> list[str]:
        return [span[0] for span in reference_spans(text)]

    assert (
        detect_kinds(KEY)
        == detect_kinds(f"{ACCOUNT} {ENDPOINT}")
        == detect_kinds(f"{KEY}\n \n{ENDPOINT}")
        == []
    )
    assert detect_kinds(f"{ACCESS}\n{KEY}\n{ENDPOINT}") == ["access", "key", "endpoint"]
    assert detect_kinds(ACCOUNT + " " * 256 + HEX) == ["account", "hex"]
    assert detect_kinds(ACCOUNT + " " * 257 + HEX) == ["hex"]


def test_spans_match_brute_force_reference(spark):
    rng = random.Random(0)
    fragments = [
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:23],
        KEY,
        KEY.lower(),
        ENDPOINT,
        ACCOUNT,
        "Token: ",
        "API_KEY' = \"",
    ]
    fragments += [
        "ſecret=",
        "passwd=",
        "short",
        "s3cr3t",
        "😀é",
        "\n",
        "\n\n",
        "\r\n\r\n",
        " " * 7,
        *[" "] * 8,
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(400)
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (None, HEX),
        (None, ACCESS),
        (0, HEX),
        (0, HEX),
        (-3, f"{'é' * 500} {HEX} " * 2000),
    ]
    expected = [(doc_id, reference_spans(text or "", reach=8)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == {
        detector.name for detector in DETECTORS
    }
    assert collect_spans(spark, rows, reach=8) == sorted(expected, key=repr)
    assert collect_spans(spark, []) == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f"😀 token={HEX}, {ACCOUNT} é": "😀 [REDACTED], [REDACTED] é",
        ACCESS: "[REDACTED]",
        HEX + ACCESS: "[REDACTED][REDACTED]",
        f"secret=x{HEX}x{HEX}x.": "[REDACTED]",
        f"\ufeffx {HEX}\ufeff\ufffe y": "\ufeffx [REDACTED]\ufeff\ufffe y",
        f"é😀 {HEX} " * 20_000: "é😀 [REDACTED] " * 20_000,
        f"see {ENDPOINT}": f"see {ENDPOINT}",
        "": "",
        None: None,
    }
    expected = [
        (row_index, text, *[row_index] * len(CONFLICTING_COLUMNS))
        for row_index, text in enumerate(cases.values())
    ]
    assert_rows_equal(redact_secrets(documents(spark, enumerate(cases))), expected)


def test_query_counts_and_lists_spans(spark, sample_dir):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        spans = reference_spans(row["text"])
        strong_spans, all_spans = (
            ",".join(f"{s[0]}:{s[1]}:{s[2]}" for s in spans if s[3] or include_weak)
            for include_weak in (False, True)
        )
        counts = [sum(span[0] == kind for span in spans) for kind in STRONG_PATTERNS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(strong_spans.encode()).hexdigest(),
                all_spans,
            )
        )
    assert_rows_equal(queries.secret_scan(spark, sample_dir), expected)
