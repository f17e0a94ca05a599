"""Read monthly trip files, selected by file name. Records are never filtered by the dates they contain."""

import logging
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tripdock.functions.periods import (
    FILE_NAME_TEMPLATE,
    period_from_file_name,
    period_month,
    period_year,
)
from tripdock.schema import POSITION_COLUMNS, TRIP_COLUMNS, TRIP_CSV_SCHEMA, CsvSchema
from tripdock.session import create_local_dataframe
from tripdock.sources.csv_files import CsvScan
from tripdock.sources.listing import (
    Listing,
    list_files_recursive,
    list_files,
    subfolders,
)
from tripdock.sources.refusals import log_rejects
from tripdock.sources.remote import is_web_url, mirror
from tripdock.storage import Folder, ScratchFolder

log = logging.getLogger(__name__)

FILE_PERIOD = period_from_file_name("file_path")


def build_monthly_listing(
    folder: Folder, files: DataFrame, within: ScratchFolder | None = None
) -> Listing:
    """Build a listing whose totals include the distinct ``periods`` parsed from the file names."""
    return Listing(folder, files, within, periods=f"collect_set({FILE_PERIOD})")


class TripScan(CsvScan):
    """A scan of a listing from :func:`build_monthly_listing`. Invalid files are logged and listed in ``refused``.

    A file that can't be decompressed is rejected as ``damaged``, so it doesn't block a monthly load or a stream.

    Attributes:
        missing_periods: The requested ``periods`` that have no files.
    """

    def __init__(
        self,
        listing: Listing,
        schema: CsvSchema = TRIP_CSV_SCHEMA,
        periods: Iterable[str] = (),
        *,
        multiline: bool = False,
    ):
        super().__init__(listing, schema, multiline=multiline)
        self.missing_periods = sorted(set(periods) - set(listing.totals["periods"]))
        if self.missing_periods:
            log.warning("No trip files for %s", ", ".join(self.missing_periods))
        if self.refused_count:
            log_rejects("trip files", self.refused)

    def trips(self, *, whole_files: bool = True) -> DataFrame:
        """Return ``file_path``, ``row_index`` and the 18 trip columns with lowercase names."""
        lowercase_names = [name.lower() for name in self.schema.types]
        return self.rows(lowercase_names, whole_files=whole_files).select(
            *POSITION_COLUMNS, *TRIP_COLUMNS
        )

    def trips_with_period(self) -> DataFrame:
        """Return :meth:`trips` with ``year`` and ``month`` parsed from each file name."""
        trips_df = self.trips().withColumn("period", expr(FILE_PERIOD))
        year = period_year(col("period"))
        month = period_month(col("period"))
        return trips_df.select(
            *POSITION_COLUMNS, year.alias("year"), month.alias("month"), *TRIP_COLUMNS
        )


@dataclass(frozen=True)
class Deliveries:
    """Location and read options for monthly files, stored by default in one folder per fleet under ``base``.

    Attributes:
        base: A folder that all executors can read, or an HTTP(S) URL.
        fleets: Read only these folders, given as paths relative to ``base``; an empty path is ``base`` itself. HTTP
            sources can't be listed, so a URL without fleets is treated as the folder of a single fleet.
        schema: ``TRIP_CSV_SCHEMA``, or a copy of it with aliases, a timestamp format or different null tokens.
        any_depth: If no fleets are given, search ``base`` and all its subfolders recursively for monthly files.
        multiline: Allow line breaks in quoted fields.
    """

    base: str
    fleets: Sequence[str] = ()
    schema: CsvSchema = TRIP_CSV_SCHEMA
    any_depth: bool = False
    multiline: bool = False

    def find(
        self, spark: SparkSession, folder: Folder, periods: Sequence[str] | None = None
    ) -> DataFrame:
        """Return ``file_path`` and ``size`` of the monthly files in ``folder``, optionally filtered by ``YYYY-MM`` period.

        Explicit fleets and periods are looked up directly by name instead of being discovered by listing.
        """
        names = (
            None
            if periods is None
            else [FILE_NAME_TEMPLATE % period for period in set(periods)]
        )
        if self.fleets:
            fleets = create_local_dataframe(
                spark, [(fleet,) for fleet in set(self.fleets)], "fleet string"
            )
            files = list_files(folder, fleets, names)
        elif self.any_depth:
            files = list_files_recursive(spark, folder)
        else:
            files = list_files(folder, subfolders(spark, folder), names)
        period = expr(FILE_PERIOD)
        return files.filter(
            period.isNotNull() if periods is None else period.isin(*periods)
        )

    @contextmanager
    def files(
        self, spark: SparkSession, periods: Sequence[str] | None = None
    ) -> Iterator[Listing]:
        """Yield the file listing for the given periods, or for all periods by default.

        Files from an HTTP source are downloaded first, and the copies are deleted when the ``with`` block exits.
        """
        if not is_web_url(self.base):
            folder = Folder(spark, self.base)
            if not folder.has(""):
                raise FileNotFoundError(self.base)
            yield build_monthly_listing(folder, self.find(spark, folder, periods))
        elif periods is None:
            raise ValueError("A web host can't be listed; name the periods to fetch")
        else:
            with mirror(spark, self._urls(periods)) as folder:
                yield build_monthly_listing(folder, self.find(spark, folder, periods))

    def periods(self, spark: SparkSession) -> list[str]:
        """Return the periods that have monthly files, in ascending order."""
        with self.files(spark) as listing:
            return sorted(listing.totals["periods"])

    def read(self, listing: Listing, periods: Iterable[str] = ()) -> TripScan:
        """Read and validate the files in ``listing``."""
        return TripScan(listing, self.schema, periods, multiline=self.multiline)

    def scan(
        self, spark: SparkSession, periods: Sequence[str] | None = None
    ) -> TripScan:
        """Read and validate the files for the given periods, or for all periods by default. No other file is opened."""
        with self.files(spark, periods) as listing:
            return self.read(listing, periods or ())

    def _urls(self, periods: Sequence[str]) -> dict[str, str]:
        base, fleets = self.base.rstrip("/"), self.fleets
        if not fleets:
            base, _, fleet_segment = base.rpartition("/")
            fleets = [unquote(fleet_segment)]
        paths = [
            posixpath.join(fleet, FILE_NAME_TEMPLATE % period)
            for fleet in fleets
            for period in periods
        ]
        return {path: f"{base}/{quote(path, safe='/:')}" for path in paths}
