"""Check which download attempts returned a loadable file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, sha2, when

from tripdock.operators.joins import Lookup
from tripdock.sources.downloads import parse_bodies
from tripdock.workspace import materialize


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Return each attempt's ``outcome`` (``ok`` or the error type) and, if successful, its number of ``records``.

    ``repeat_of`` is the ID of the first successful attempt that got the same bytes from the same URL. Response bodies
    are compared by SHA-256 digest to avoid shuffling them.
    """
    parse_results = (
        parse_bodies(downloads)
        .groupBy("download_id", "fault")
        .agg(count("row_index").alias("records"))
        .groupBy("download_id")
        .agg(F.max("fault").alias("fault"), F.sum("records").alias("records"))
    )
    digests = downloads.select("download_id", "url", sha2("body", 256).alias("digest"))
    attempts = materialize(digests.join(parse_results, "download_id"))

    is_ok = col("fault").isNull()
    duplicates = (
        attempts.filter(is_ok)
        .groupBy("url", "digest")
        .agg(F.min("download_id").alias("first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        Lookup.computed(duplicates, ["url", "digest"])
        .join(attempts, "left")
        .select(
            "download_id",
            "url",
            coalesce("fault", lit("ok")).alias("outcome"),
            when(is_ok, col("records")).alias("records"),
            when(is_ok, nullif("first_id", "download_id")).alias("repeat_of"),
        )
    )
