"""Detect and redact credentials using only SQL expressions, linking related matches by proximity.

A credential has components in up to three roles: identifier, secret and endpoint. Strong matches are always reported.
Weak matches, such as a username or URL, are common in harmless text, so they are reported only near a complementary
match in the same paragraph: a weak secret needs an identifier or an endpoint, and those need a secret.

Offsets are zero-based code point positions with exclusive ends. Null text is treated as empty. Each input row is
scanned independently and produces one output row, even if its ``doc_id`` is null or duplicated.
"""

import codecs
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    flatten,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tripdock.llm.frames import (
    select_id_and_text,
    shuffle_hash_join,
    materialize,
    row_struct,
)


class Detector(NamedTuple):
    """A detection rule: the leftmost non-overlapping matches of ``pattern`` that contain a match of ``check``."""

    name: str
    role: str
    is_strong: bool
    pattern: str
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Detector order breaks ties between spans with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        "secret",
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        check=rf"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
    ),
    Detector("access", "identifier", True, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", "secret", True, r"[0-9a-f]{24,}"),
    Detector(
        "account",
        "identifier",
        False,
        rf"(?<![A-Za-z])(?i:user(?:_?name)?|login|account|client_?id|key_?id){_ASSIGNMENT_PATTERN}[A-Za-z0-9_.@-]{{3,}}",
    ),
    Detector(
        "key",
        "secret",
        False,
        r"[A-Za-z0-9+/]{32,}={0,2}",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector(
        "endpoint",
        "endpoint",
        False,
        r"""(?<![a-z])[a-z][a-z0-9+]{1,15}+://[^\s"'<>]+""",
    ),
)

# Prefilter: patterns that start with a word all require one of these characters, which are much faster to search for.
_SEPARATORS = {"assign": ":=", "account": ":=", "endpoint": ":"}

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, is_strong: boolean>>"
)


def find_secrets(documents: DataFrame, *, reach: int = 256) -> DataFrame:
    """Return each ``doc_id`` with its ``spans`` (``kind``, ``start``, ``end``, ``is_strong``), sorted by start.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        reach: Maximum gap between linked matches, in code points. Overlapping matches are not linked.
    """
    return _with_spans(select_id_and_text(documents), reach)


def redact_secrets(
    documents: DataFrame, *, reach: int = 256, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each run of overlapping spans in ``text`` with ``placeholder``, leaving all other data unchanged."""
    scanned = _with_spans(select_id_and_text(documents, row_struct()), reach)
    text = col("row.text")
    redacted = when(
        size("spans") > 0, _replace_spans(text, col("spans"), placeholder)
    ).otherwise(text)
    return scanned.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _with_spans(texts: DataFrame, reach: int) -> DataFrame:
    """Replace the ``text`` column with ``spans``. Text is read once, and rows without matches aren't shuffled."""
    text = col("text")
    with_matches = texts.withColumn(
        "matches", array(*(_matches(text, detector) for detector in DETECTORS))
    )
    has_matches = size(flatten("matches")) > 0
    para_lens = transform(split(text, r"(?=\n[\t\r ]*\n)"), length)
    scanned = with_matches.withColumns(
        {
            "suspect": when(has_matches, monotonically_increasing_id()),
            "paragraphs": when(has_matches, para_lens),
        }
    )
    scanned = materialize(scanned.drop("text"))
    candidates = scanned.filter("suspect IS NOT NULL")

    ordered = sort_array(
        collect_list(struct("start", "number", "end", "kind", "is_strong"))
    )
    spans = transform(
        ordered, lambda span: struct(span.kind, span.start, span.end, span.is_strong)
    ).cast(_SPANS_TYPE)
    findings = (
        _filter_reportable_matches(_explode_matches(candidates), reach)
        .groupBy("suspect")
        .agg(spans.alias("spans"))
    )
    result = shuffle_hash_join(candidates, findings, ["suspect"], "left").unionByName(
        scanned.filter("suspect IS NULL"), True
    )
    return result.withColumn("spans", coalesce("spans", array())).drop(
        "suspect", "matches", "paragraphs"
    )


def _matches(text: Column, detector: Detector) -> Column:
    """Return each match's end offset relative to the previous match's end, its length, and its check result."""
    matches = regexp_extract_all(text, lit(detector.pattern), 0)
    match_structs = zip_with(
        split(text, detector.pattern),
        matches,
        lambda gap, match: struct(
            (length(gap) + length(match)).alias("advance"),
            length(match).alias("length"),
            match.rlike(detector.check).alias("passes"),
        ),
    )
    has_match = text.rlike(detector.pattern)
    if separators := _SEPARATORS.get(detector.name):
        has_match = (
            array_contains(array(*map(text.contains, separators)), True) & has_match
        )
    return when(has_match, match_structs).otherwise(array())


def _explode_matches(candidates: DataFrame) -> DataFrame:
    """Return one row per match that passes its check, with its offsets, kind, role and paragraph index (``scope``)."""
    matches = candidates.selectExpr("suspect", "posexplode(matches) AS (number, found)")
    matches = matches.selectExpr(
        "suspect", "number", "posexplode(found) AS (place, step)"
    )
    breaks = candidates.selectExpr(
        "suspect",
        "-1 AS number",
        "posexplode(paragraphs) AS (place, advance)",
        "0 AS length",
    )
    events = (
        matches.select("suspect", "number", "place", "step.*")
        .unionByName(breaks, True)
        .repartition("suspect")
    )
    events = events.withColumn(
        "end",
        F.sum("advance").over(Window.partitionBy("suspect", "number").orderBy("place")),
    )
    events = events.withColumn("start", col("end") - col("length"))
    paragraph_idx = count_if(col("number") < 0).over(
        Window.partitionBy("suspect").orderBy("start")
    )
    detector_columns = {
        column: lit([getattr(detector, field) for detector in DETECTORS])[col("number")]
        for column, field in (
            ("kind", "name"),
            ("role", "role"),
            ("is_strong", "is_strong"),
        )
    }
    valid_matches = (
        events.withColumn("scope", paragraph_idx)
        .filter("passes")
        .withColumn("number", F.abs("number"))
    )
    return valid_matches.select(
        "suspect", "scope", "number", "start", "end"
    ).withColumns(detector_columns)


def _filter_reportable_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Keep strong matches, and weak matches with a complementary match within ``reach`` before or after them.

    This is a binned range join with bins as wide as the search intervals. An interval covers the start or end of every
    bin it overlaps, so checking each bin's minimum and maximum offset is enough and avoids a pairwise comparison.
    """
    bin_size = reach + 1
    matches = matches.withColumn("is_secret", col("role") == "secret")
    # Invert the is_secret join key so each match's start and end join to matches with a complementary role.
    complements = matches.withColumn("is_secret", ~col("is_secret"))
    boundaries = complements.selectExpr("*", "stack(2, 0, end, 1, start) AS (side, at)")
    bins = boundaries.groupBy(
        "suspect",
        "scope",
        "is_secret",
        "side",
        floor(col("at") / bin_size).alias("cell"),
    )
    bins = bins.agg(F.min("at").alias("first_edge"), F.max("at").alias("last_edge"))
    probes = (
        matches.filter("NOT is_strong")
        .selectExpr("*", f"stack(2, 0, start - {reach}, 1, end) AS (side, low)")
        .selectExpr(
            "*",
            f"explode(sequence(floor(low / {bin_size}), floor((low + {reach}) / {bin_size}))) AS cell",
        )
    )
    linked = probes.join(bins, ["suspect", "scope", "is_secret", "side", "cell"])
    linked = (
        linked.filter(f"last_edge >= low AND first_edge <= low + {reach}")
        .select(*matches.columns)
        .distinct()
    )
    return matches.filter("is_strong").union(linked)


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the gaps between spans with ``placeholder``, in time linear in the text length regardless of span count.

    With starts and ends sorted independently, a gap exists exactly when the n-th end is at or before the next start.
    Gaps are sliced from the UTF-32 encoding, whose fixed width allows constant-time access by offset.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), lit(0).cast("bigint"))
    gap_ends = array_append(spans["start"], length(text).cast("bigint"))

    def extract_gaps(encoded: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # Decoding strips a leading byte-order mark, so prepend one to preserve any that is part of the text.
            with_bom = concat(
                lit(codecs.BOM_UTF32_BE),
                substring(encoded, 4 * start + 1, 4 * (end - start)),
            )
            return when(start <= end, decode(with_bom, "UTF-32"))

        return zip_with(gap_starts, gap_ends, decode_slice)

    # Bind the encoded text as a lambda argument so it is encoded once rather than once per gap.
    return array_join(
        transform(array(encode(text, "UTF-32")), extract_gaps)[0], placeholder
    )
