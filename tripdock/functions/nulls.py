"""Null-check predicates."""


def all_not_null(*columns: str) -> str:
    """Build a SQL predicate requiring all columns to be non-null. Unlike ``dropna``, it is pushed down to Parquet."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)
