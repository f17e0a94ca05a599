"""Quoting and escaping for identifiers and strings read from files, which may contain any character."""

from collections.abc import Iterable, Mapping
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql.functions import col


def backquoted(name: str) -> str:
    """Quote a Spark SQL identifier with backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Build a Spark SQL string literal. ``$`` is escaped because Spark substitutes ``${...}`` even inside quotes."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_string_array(values: Iterable[str]) -> str:
    """Build a Spark SQL array of string literals."""
    return f"cast(array({', '.join(map(sql_text, values))}) AS array<string>)"


def sql_map(mapping: Mapping[str, str]) -> str:
    """Build a Spark SQL map of string literals."""
    return f"map_from_arrays({sql_string_array(mapping)}, {sql_string_array(mapping.values())})"


def is_one_of(text: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate for the ``text`` expression. Much faster than ``isin`` for long lists."""
    literals = ", ".join(map(sql_text, values))
    return f"({text} IN ({literals}))" if literals else f"({text} != {text})"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name; ``F.col`` would treat a dot as struct field access."""
    return col(backquoted(name))


def deduplicate_names(names: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """Map each name to a non-empty, case-insensitively unique name, appending ``_2``, ``_3``... on collision."""
    used_names = {name.lower() for name in taken}
    name_mapping = {}
    for name in names:
        base_name = name or "unnamed"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        name_mapping[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name_mapping[name].lower())
    return name_mapping
