"""Trip and revenue reports by zone and borough.

Trips are aggregated by zone ID before joining the lookup, so the join processes one row per group, not one per trip.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping_id, lit, row_number, trunc

from tripdock.functions.nulls import all_not_null
from tripdock.functions.times import month_label, pickup_date
from tripdock.operators.joins import Lookup
from tripdock.reports.routes import route_counts
from tripdock.schema import DROPOFF, PICKUP, POSITION_COLUMNS, ROUTE_COLUMNS

_PICKUP_COLUMN_MAP = {
    "locationid": "pulocationid",
    "borough": "pickup_borough",
    "zone_name": "pickup_zone",
}
_DROPOFF_COLUMN_MAP = {
    "locationid": "dolocationid",
    "borough": "dropoff_borough",
    "zone_name": "dropoff_zone",
}


class ZoneNameLookup:
    """Enriches rows with borough and zone names by zone ID. Both are null if the ID is null or unmatched."""

    def __init__(self, zones: DataFrame):
        self._lookup = Lookup.computed(
            zones.select("locationid", "borough", "zone_name"), ["locationid"]
        )

    def of_pickup(self, df: DataFrame) -> DataFrame:
        """Add ``pickup_borough`` and ``pickup_zone``."""
        return self._lookup.join(df, "left", names=_PICKUP_COLUMN_MAP)

    def of_dropoff(self, df: DataFrame) -> DataFrame:
        """Add ``dropoff_borough`` and ``dropoff_zone``."""
        return self._lookup.join(df, "left", names=_DROPOFF_COLUMN_MAP)

    def of_route(self, df: DataFrame) -> DataFrame:
        """Add the borough and zone names for both pickup and dropoff."""
        return self.of_dropoff(self.of_pickup(df))


def trips_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each trip's position, timestamps, route and total, with pickup and dropoff borough and zone names."""
    base_columns = [*POSITION_COLUMNS, PICKUP, DROPOFF, *ROUTE_COLUMNS, "total_amount"]
    enriched = ZoneNameLookup(zones).of_route(trips.select(*base_columns))
    return enriched.select(
        *base_columns,
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone"
    )


def zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate ``trips`` and ``revenue`` by pickup zone, adding its ``borough`` and ``zone_name``."""
    totals = trips.groupBy("pulocationid").agg(
        count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    borough = col("pickup_borough").alias("borough")
    zone_name = col("pickup_zone").alias("zone_name")
    return (
        ZoneNameLookup(zones)
        .of_pickup(totals)
        .select("pulocationid", borough, zone_name, "trips", "revenue")
    )


def zone_monthly_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trips, revenue, tips, largest tip and share of monthly trips per ``pickup_month`` and pickup zone."""
    totals = (
        trips.filter(all_not_null(PICKUP))
        .groupBy(trunc(pickup_date(), "month").alias("month"), "pulocationid")
        .agg(
            count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum("tip_amount").alias("tips"),
            F.max("tip_amount").alias("largest_tip"),
        )
    )
    enriched = ZoneNameLookup(zones).of_pickup(totals)
    return enriched.select(
        month_label(col("month")).alias("pickup_month"),
        "pulocationid",
        col("pickup_zone").alias("zone_name"),
        "trips",
        "revenue",
        "tips",
        "largest_tip",
        (col("trips") / F.sum("trips").over(Window.partitionBy("month"))).alias(
            "trip_share"
        ),
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip counts and revenue between boroughs at each ``grain``: pair, pickup, dropoff and total."""
    route_totals = trips.groupBy(*ROUTE_COLUMNS).agg(
        count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    grain = lit(["pair", "pickup", "dropoff", "total"])[grouping_id().cast("int")]
    return (
        ZoneNameLookup(zones)
        .of_route(route_totals)
        .cube("pickup_borough", "dropoff_borough")
        .agg(
            grain.alias("grain"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
        )
        .select("grain", "pickup_borough", "dropoff_borough", "trips", "revenue")
    )


def top_destinations(trips: DataFrame, zones: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each pickup zone's most frequent dropoff zones with their trip share, breaking ties by lowest zone ID."""
    rank_window = Window.partitionBy("pulocationid").orderBy(
        desc("trips"), "dolocationid"
    )
    zone_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = route_counts(trips).withColumns(
        {
            "place": row_number().over(rank_window).cast("bigint"),
            "trip_share": col("trips") / F.sum("trips").over(zone_window),
        }
    )
    enriched = ZoneNameLookup(zones).of_dropoff(ranked.filter(col("place") <= top_n))
    return enriched.select(
        "pulocationid", "place", "dolocationid", "dropoff_zone", "trips", "trip_share"
    )
