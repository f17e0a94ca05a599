"""Strict parsing and type inference for string fields.

Spark's casts are too permissive on their own: ``1d`` is a double, ``Y`` a boolean and ``2021`` a timestamp. Each
conversion therefore validates the format first.

The functions take and return Spark SQL strings. They are applied to every column of a file, and a string needs one
JVM call where the equivalent ``Column`` needs hundreds.
"""

import re
import string
from collections.abc import Sequence

from tripdock.functions.names import is_one_of, sql_text
from tripdock.schema import MISSING_TOKENS

# The accepted format for each type.
_TYPE_PATTERNS = {
    "bigint": r" *+[+-]?\d++(?:\.0*+)? *+",
    "double": r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+",
    "timestamp_ntz": r" *+(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})? *+",
    "boolean": r"(?i:true|false)",
}

# Characters used in typical numbers, timestamps and flags. They can't form any number that a cast wrongly accepts,
# or any of the usual missing-value tokens, which a cast would be very slow to reject.
_CAST_SAFE_CHARACTERS = string.digits + ' ",.:NTY-'

# Maximum digit counts guaranteed not to overflow a bigint and a double.
_BIGINT_DIGITS = 18
_DOUBLE_DIGITS = 308

# One bit for each type that can be inferred, in order of preference.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}


def is_missing(field: str, missing_tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Check whether a field exactly matches a missing-value token; null if the field is null."""
    return is_one_of(field, missing_tokens)


def null_if_missing(field: str, missing_tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return (
        f"if({is_missing(field, missing_tokens)}, NULL, {field})"
        if missing_tokens
        else field
    )


def is_cast_safe(line: str) -> str:
    """Check whether the numbers in a line can be safely cast without per-field format validation."""
    has_safe_characters = rf"{line} RLIKE r'\A[{_CAST_SAFE_CHARACTERS}]*\z'"
    return f"(octet_length({line}) <= {_DOUBLE_DIGITS} AND {has_safe_characters} AND NOT contains({line}, ' .'))"


def parse_as(
    field: str,
    data_type: str,
    missing_tokens: Sequence[str] = (),
    time_format: str | None = None,
    *,
    plain: str = "false",
) -> str:
    """Parse a field as ``data_type``; null if it is invalid or one of the ``missing_tokens``.

    - ``bigint``: exact within 64 bits. ``1.0`` is 1, but ``1.5`` is invalid.
    - ``double``: a finite number in decimal or scientific notation.
    - ``timestamp_ntz``: a valid ``YYYY-MM-DD HH:MM:SS``, optionally with a ``T`` and up to six fractional digits;
      falls back to ``time_format`` if provided.
    - ``boolean``: ``true`` or ``false``, case-insensitive.
    - ``string``: any text, unchanged.

    Spaces around numbers and timestamps are ignored. Pass :func:`is_cast_safe` of the field's line as ``plain`` to
    enable a fast path. The result is the same, but one regex per line is much faster than one per numeric field.
    """
    if data_type == "string":
        return null_if_missing(field, missing_tokens)
    if data_type not in _TYPE_PATTERNS:
        raise ValueError(
            f"Unsupported type {data_type!r}; choose from string, {', '.join(_TYPE_PATTERNS)}"
        )
    if data_type == "timestamp_ntz" and time_format:
        timestamp_args = (
            f"trim({null_if_missing(field, missing_tokens)}), {sql_text(time_format)}"
        )
        fallback_expr = f"if(try_to_timestamp({timestamp_args}) IS NULL, NULL, to_timestamp_ntz({timestamp_args}))"
        return (
            f"coalesce({parse_as(field, data_type, missing_tokens)}, {fallback_expr})"
        )
    # Most tokens already fail format validation; only those that pass, such as -999, need an explicit check.
    field = null_if_missing(
        field,
        [
            token
            for token in missing_tokens
            if re.fullmatch(_TYPE_PATTERNS[data_type], token)
        ],
    )
    matches_pattern = _matches_type_pattern(field, data_type)
    use_fast_path = f"{plain} AND {field} != ''"
    cast_expr = f"try_cast({field} AS {data_type})"
    if data_type == "double":
        return f"if({use_fast_path} OR {_is_double(field)}, {cast_expr}, NULL)"
    if data_type == "bigint":
        integer_part = f"substring_index({field}, '.', 1)"
        is_integer = (
            f"(NOT contains({field}, '.') OR {field} = concat({integer_part}, '.0'))"
        )
        return f"if({use_fast_path} AND {is_integer} OR {matches_pattern}, try_cast({integer_part} AS bigint), NULL)"
    return f"if({matches_pattern}, {cast_expr}, NULL)"


def infer_type(field: str) -> str:
    """Build an aggregate that picks the first of bigint, double and boolean to fit all non-null values, else string.

    Integers written with a decimal point make a column double. Timestamps are never inferred.
    """
    return preferred_type(f"bit_and({compatible_type_mask(field)})")


def compatible_type_mask(field: str) -> str:
    """Compute the bitmask of types compatible with a value; null for null. Aggregate masks with bitwise AND."""
    integer_mask = _TYPE_BITS["bigint"] | _TYPE_BITS["double"]
    double_mask = _TYPE_BITS["double"]
    is_short = (
        f"octet_length({field}) <= {_BIGINT_DIGITS} AND {field} BETWEEN '0' AND ':'"
    )
    return f"""
        CASE WHEN {is_short} AND btrim({field}, '{string.digits}') IN ('', '.')
                 THEN if(contains({field}, '.'), {double_mask}, {integer_mask})
             WHEN {_is_double(field)}
                 THEN if(contains({field}, '.') OR {parse_as(field, "bigint")} IS NULL, {double_mask}, {integer_mask})
             WHEN {_matches_type_pattern(field, "boolean")} THEN {_TYPE_BITS["boolean"]}
             WHEN {field} IS NOT NULL THEN 0
        END"""


def preferred_type(type_mask: str) -> str:
    """Resolve a :func:`compatible_type_mask` to the preferred type name, defaulting to string."""
    when_clauses = " ".join(
        f"WHEN {type_mask} & {bit} != 0 THEN '{name}'"
        for name, bit in _TYPE_BITS.items()
    )
    return f"CASE {when_clauses} ELSE 'string' END"


def _is_double(field: str) -> str:
    return f"{_matches_type_pattern(field, 'double')} AND abs(try_cast({field} AS double)) < double('Infinity')"


def _matches_type_pattern(field: str, data_type: str) -> str:
    return rf"{field} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z'"
