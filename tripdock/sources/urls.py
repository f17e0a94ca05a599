"""Read CSV files from URLs. Executors download each file once, and it is then scanned like any other file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripdock.schema import CsvSchema
from tripdock.sources.csv_files import CsvScan, scan_csv
from tripdock.sources.refusals import log_rejects
from tripdock.sources.remote import RetryPolicy, fetch_urls, raise_on_fetch_errors
from tripdock.workspace import create_scratch_folder


def scan_urls(
    urls_df: DataFrame,
    schema: CsvSchema | None = None,
    patience: RetryPolicy | None = None,
) -> tuple[CsvScan, DataFrame]:
    """Download and scan the CSV file at each ``url``.

    Returns the scan and the manifest from :func:`~tripdock.sources.remote.fetch_urls`, whose ``landed_path`` matches
    the scan's ``file_path``. URLs that aren't found are logged; any other failure raises ``FetchError``.
    """
    spark = urls_df.sparkSession
    with create_scratch_folder(spark, "landing") as landing_folder:
        manifest_df = fetch_urls(urls_df, landing_folder.location, patience)
        raise_on_fetch_errors(manifest_df)
        log_rejects(
            "URLs", manifest_df.filter(col("error").isNotNull()).select("url", "error")
        )
        return scan_csv(spark, landing_folder.location, schema=schema), manifest_df
