"""Logging for rejected input."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

_MAX_LOGGED_EXAMPLES = 20


def log_rejects(label: str, rejects_df: DataFrame) -> int:
    """Log the number of rejected rows along with a few examples, and return the count.

    Only the log is truncated: jobs return the full DataFrame to their caller or write it to storage.
    """
    examples = rejects_df.orderBy(*rejects_df.columns).take(_MAX_LOGGED_EXAMPLES)
    count = (
        len(examples) if len(examples) < _MAX_LOGGED_EXAMPLES else rejects_df.count()
    )
    if count:
        log.warning(
            "Refused %d %s: %s",
            count,
            label,
            "; ".join(str(row.asDict()) for row in examples),
        )
    return count
