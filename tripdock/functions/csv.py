"""Spark SQL expressions for parsing and formatting CSV.

Fields are comma-delimited. A field that starts with a quote ends at the closing quote, and embedded quotes are escaped
by doubling. All other quotes and all backslashes are literal. Spark's CSV reader silently repairs or truncates
malformed lines and applies one header to all files, so the loader splits lines with these expressions instead.

All quantifiers are possessive, so matching is linear and non-recursive regardless of field length.
"""

from collections.abc import Mapping

from tripdock.functions.names import backquoted

_BYTE_ORDER_MARK = r"'\uFEFF'"

_QUOTED_PART = r'(?:"[^"]*+")'
_FIELD = rf'(?:{_QUOTED_PART}++|(?!")[^,]*+)'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# Many writers quote fields that contain neither commas nor quotes. These quotes can safely be stripped.
_SIMPLE_QUOTED_LINE = r'\A[^"]*+(?:(?<![^,])"[^",]*+"(?![^,])[^"]*+)*+\z'

# Also matches malformed fields, so that splitting into lines never drops characters.
_LENIENT_FIELD = rf"{_QUOTED_PART}*+(?:[^,\r\n]++|\r(?!\n))*+"
_LOGICAL_LINE = (
    rf"(?:\A\x{{FEFF}})?+({_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+)(?:\r?\n|\z)"
)


def is_non_blank(line: str) -> str:
    """Build a SQL predicate that checks whether a line contains anything other than spaces."""
    return f"(ltrim({line}) != '')"


def strip_bom(line: str) -> str:
    """Strip the leading byte-order mark, if any, from a file's first line."""
    return f"if(startswith({line}, {_BYTE_ORDER_MARK}), substring({line}, 2), {line})"


def is_bom_only(line: str) -> str:
    """Build a SQL predicate for a byte-order mark followed only by spaces, which counts as blank on a file's first line."""
    return f"(rtrim({line}) = {_BYTE_ORDER_MARK})"


def format_line(column_types: Mapping[str, str]) -> str:
    """Serialize the given columns as one CSV record. Nulls become empty fields, and strings are quoted as needed."""

    def format_field(name: str, data_type: str) -> str:
        if data_type != "string":
            return f"string({name})"
        return rf"""if({name} RLIKE r'[",\r\n]', concat('"', replace({name}, '"', '""'), '"'), {name})"""

    return f"array_join(array({', '.join(format_field(backquoted(name), data_type) for name, data_type in column_types.items())}), ',', '')"


def split_fields(line: str) -> str:
    """Split a line into unquoted fields; null if a quoted field isn't closed right before a comma or the line end."""
    unquoted = """if(startswith(raw, '"'), replace(substring(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE r'{_SIMPLE_QUOTED_LINE}' THEN split(replace({line}, '"', ''), ',')
             WHEN {line} RLIKE r'{_WELL_FORMED_LINE}'
                 THEN transform(regexp_extract_all(concat({line}, ','), r'({_FIELD}),'), raw -> {unquoted})
        END"""


def split_lines(text: str) -> str:
    """Split CSV text into non-blank lines, dropping any leading byte-order mark.

    Lines end in LF or CRLF, except inside a quoted field, where the line break is part of the value.
    """
    return f"filter(regexp_extract_all({text}, r'{_LOGICAL_LINE}'), found -> {is_non_blank('found')})"
