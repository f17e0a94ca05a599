"""Names of monthly files: ``FLEET/yellow_tripdata_YYYY-MM.csv.gz``. Any other path is a *stray*."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lit,
    nullif,
    regexp_extract,
    substring,
)

# The name of a monthly trip file; the placeholder is the period.
FILE_NAME_TEMPLATE = "yellow_tripdata_%s.csv.gz"

_PERIOD_LENGTH = len("YYYY-MM")
_MONTHLY_NAME_PATTERN = re.escape(FILE_NAME_TEMPLATE) % "([0-9]{4}-(?:0[1-9]|1[0-2]))"
_MONTHLY_PATH_PATTERN = f"([^/]+)/{_MONTHLY_NAME_PATTERN}"


def format_period(year: int, month: int) -> str:
    """Format a year and month as ``YYYY-MM``."""
    if not (0 <= year <= 9999 and 1 <= month <= 12):
        raise ValueError(f"There is no month {month} of year {year}")
    return f"{year:04d}-{month:02d}"


def period_from_file_name(path: str) -> str:
    """Build SQL that extracts ``YYYY-MM`` from a monthly file name in any folder; null if the name doesn't match."""
    return rf"nullif(regexp_extract({path}, r'(?:\A|/){_MONTHLY_NAME_PATTERN}\z'), '')"


def file_fleet(path: Column) -> Column:
    """Extract the fleet from a monthly file path; null if the path doesn't match."""
    return _extract_path_group(path, 1)


def file_period(path: Column) -> Column:
    """Extract ``YYYY-MM`` from a monthly file path; null if the path doesn't match."""
    return _extract_path_group(path, 2)


def with_period(df: DataFrame) -> DataFrame:
    """Filter to rows whose ``file_path`` is a monthly file and add ``period``. The regex runs only once per path."""
    suffix_length = len(FILE_NAME_TEMPLATE.partition("%s")[2])
    period = substring("file_path", -(_PERIOD_LENGTH + suffix_length), _PERIOD_LENGTH)
    return df.filter(
        col("file_path").rlike(rf"\A{_MONTHLY_PATH_PATTERN}\z")
    ).withColumn("period", period)


def monthly_path(fleet: Column, period: Column) -> Column:
    """Build the file path for a fleet and period."""
    return format_string(f"%s/{FILE_NAME_TEMPLATE}", fleet, period)


def period_year(period: Column) -> Column:
    """Extract the year from a period as an integer."""
    return substring(period, 1, 4).cast("bigint")


def period_month(period: Column) -> Column:
    """Extract the month (1-12) from a period."""
    return substring(period, 6, 2).cast("bigint")


def period_to_month_index(period: Column) -> Column:
    """Convert a period to months since January of year 0, so that consecutive periods have consecutive indexes."""
    return period_year(period) * 12 + period_month(period) - 1


def month_index_to_period(month_index: Column) -> Column:
    """Convert a month index to ``YYYY-MM``; the inverse of :func:`period_to_month_index`."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def _extract_path_group(path: Column, group: int) -> Column:
    return nullif(regexp_extract(path, rf"\A{_MONTHLY_PATH_PATTERN}\z", group), lit(""))
