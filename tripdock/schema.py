"""Schemas and column definitions for trip and zone data."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Tokens parsed as null in a CSV field of any type.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class CsvSchema:
    """Expected schema and parsing options for a type of CSV file.

    Attributes:
        types: Maps header names to ``bigint``, ``double``, ``boolean``, ``timestamp_ntz`` or ``string``. Columns are
            matched by exact name, never by position. Any other columns in a header are *undeclared*.
        required: Column names that a valid header must contain.
        missing_tokens: Field values that are read as null.
        time_format: Spark datetime pattern for timestamps not formatted as ``YYYY-MM-DD HH:MM:SS``.
        aliases: Maps alternative header names to their canonical names.
    """

    types: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    time_format: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)


PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Declared trip file columns, named exactly as in the CSV header.
TRIP_CSV_SCHEMA = CsvSchema(
    types={
        "VendorID": "bigint",
        PICKUP: "timestamp_ntz",
        DROPOFF: "timestamp_ntz",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "RatecodeID": "bigint",
        "store_and_fwd_flag": "string",
        "PULocationID": "bigint",
        "DOLocationID": "bigint",
        "payment_type": "bigint",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
    },
    required=(PICKUP, DROPOFF),
)

# Trip tables and results use the same column names in lowercase.
TRIP_TYPES = {
    name.lower(): data_type for name, data_type in TRIP_CSV_SCHEMA.types.items()
}
TRIP_COLUMNS = tuple(TRIP_TYPES)

# Trips have no natural key, so a stored row is identified by its position in the source file.
POSITION_COLUMNS = ("file_path", "row_index")
ROUTE_COLUMNS = ("pulocationid", "dolocationid")
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)

# Zone file schema and the corresponding column names in the zone lookup table.
ZONE_CSV_SCHEMA = CsvSchema(
    types={
        "LocationID": "bigint",
        "Borough": "string",
        "Zone": "string",
        "service_zone": "string",
    }
)
ZONE_COLUMNS = ("locationid", "borough", "zone_name", "service_zone")

DEFAULT_CHUNK_SIZE = 100_000
