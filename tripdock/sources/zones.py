"""Read the zone lookup file, a plain CSV that maps each zone ID to its borough, zone and service area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from tripdock.schema import ZONE_COLUMNS, CsvSchema
from tripdock.sources.csv_files import CsvScan, scan_csv
from tripdock.sources.remote import is_web_url, mirror


def scan_zone_file(
    spark: SparkSession, location: str, schema: CsvSchema | None = None
) -> CsvScan:
    """Read the zone file from a path or HTTP(S) URL. If no schema is given, it is inferred from the file."""
    if is_web_url(location):
        with mirror(spark, {"zones.csv": location}) as folder:
            return scan_csv(spark, folder.location, ["zones.csv"], schema)
    parent, separator, name = location.rpartition("/")
    return scan_csv(spark, parent + separator, [name], schema)


def get_latest_zones(records_df: DataFrame) -> DataFrame:
    """Deduplicate zone records by non-null ``locationid``, keeping the record with the highest ``row_index``."""
    latest_zone = max_by(struct(*ZONE_COLUMNS[1:]), "row_index").alias("zone")
    return (
        records_df.filter(col("locationid").isNotNull())
        .groupBy("locationid")
        .agg(latest_zone)
        .select("locationid", "zone.*")
    )
