"""Test audits and reports on small synthetic datasets, with hand-computed results for ties, nulls and boundary values."""

from datetime import date, datetime, timedelta

import pytest

from tests.odd_tables import monthly_file_path, make_trip, write_tables
from tests.support import assert_rows_equal
from tripdock.audits import queries as audits
from tripdock.reports import queries as reports
from tripdock.schema import DROPOFF, PICKUP

DAY = date(2020, 7, 1)
JULY = monthly_file_path("a", "2020-07")
FARES = [0.0, 3.5, 4.0, 10.0, 10.0, 11.0, 12.0, 12.0, 18.0, 18.5]
MILES = [-1.0, 1.0, 10.0, 10.5, None]
ZONES = [(1, "North", "Quay", None), (2, None, None, None)]


def make_timestamp(seconds: float, days: int = 0) -> datetime:
    return datetime(2020, 7, 1) + timedelta(days, seconds)


def make_trip_with_times(
    index: int,
    pickup: float | None,
    dropoff: float | None = None,
    path: str = "f",
    **values: object
) -> tuple:
    times = {
        name: make_timestamp(offset)
        for name, offset in ((PICKUP, pickup), (DROPOFF, dropoff))
        if offset is not None
    }
    return make_trip(path, index, **times, **values)


def make_trip_with_route(
    index: int, start: int | None, end: int | None, **values: object
) -> tuple:
    return make_trip("f", index, pulocationid=start, dolocationid=end, **values)


CASES = {
    audits.index_gap_audit: (
        [
            *(make_trip("f", index) for index in (2, 3, 3, 4, 4, 5, 5, 5, 70)),
            make_trip("whole", 0),
        ],
        [("f", 0, 1, 0), ("f", 3, 4, 2), ("f", 5, 5, 3), ("f", 6, 69, 0)],
    ),
    audits.out_of_month_audit: (
        [
            *(
                make_trip_with_times(index, offset, path=JULY)
                for index, offset in enumerate([-1e-6, 0, 31 * 86400, None])
            ),
            make_trip_with_times(0, 0),
        ],
        [
            (
                JULY,
                "2020-07",
                4,
                1,
                1,
                1,
                1,
                make_timestamp(-1e-6),
                make_timestamp(0, 31),
            )
        ],
    ),
    audits.missing_months: (
        [
            make_trip(monthly_file_path("a", "2020-11"), 0),
            make_trip(monthly_file_path("A", "2021-01"), 0),
            make_trip(monthly_file_path("a/b", "2021-05"), 0),
        ],
        [
            ("a", period, monthly_file_path("a", period), "2020-11")
            for period in ("2020-12", "2021-01")
        ],
    ),
    audits.orphan_zone_ids: (
        [
            *[make_trip_with_route(0, 9, 9, **{PICKUP: make_timestamp(5)})] * 2,
            make_trip_with_route(1, 2, None),
            make_trip_with_route(2, 8, 1),
        ],
        [
            ("pickup", 9, 2, 1, make_timestamp(5), make_timestamp(5)),
            ("dropoff", 9, 2, 1, make_timestamp(5), make_timestamp(5)),
            ("pickup", 8, 1, 1, None, None),
        ],
    ),
    audits.fare_outliers: (
        [
            make_trip_with_route(index, 1, 2, fare_amount=fare)
            for index, fare in enumerate(FARES)
        ]
        + [
            make_trip_with_route(20 + index, 2, 1, fare_amount=fare)
            for index, fare in enumerate([1.0, 1.0, 500.0])
        ],
        [("f", 1, 1, 2, 3.5, 10.0, 12.0), ("f", 9, 1, 2, 18.5, 10.0, 12.0)],
    ),
    audits.trip_quality_rules: (
        [
            *[make_trip_with_times(0, 0, None)] * 2,
            make_trip_with_times(1, 0, 0, trip_distance=0.0, passenger_count=0),
            make_trip_with_times(2, 0, 1, total_amount=0.005),
            make_trip_with_times(3, 0, 1, total_amount=-0.006),
        ],
        [
            ("f", 0, "missing_time"),
            *(
                ("f", 1, rule)
                for rule in ("not_forward", "no_distance", "no_passengers")
            ),
        ]
        + [("f", 3, "negative_total"), ("f", 3, "total_mismatch")],
    ),
    audits.duplicate_trips: (
        [
            make_trip("a", 0, extra=0.0),
            *[make_trip("B", 5, extra=-0.0)] * 2,
            *[make_trip("a", 1, store_and_fwd_flag="N")] * 2,
        ]
        + [make_trip("a", 2, store_and_fwd_flag="N ")],
        [("a", 0, "B", 5, 2)],
    ),
    audits.refund_matching: (
        [
            make_trip("f", index, total_amount=total)
            for index, total in enumerate([-5.0, 5.0, -5.0, -5.0, 5.0, 0.0, 5.01])
        ],
        [("f", 0, -5.0, "f", 1), ("f", 2, -5.0, "f", 4), ("f", 3, -5.0, None, None)],
    ),
    audits.resent_trip_groups: (
        [
            make_trip_with_times(0, 0, 60),
            make_trip_with_times(1, 5, 55),
            make_trip_with_times(2, 10, 50),
        ]
        + [
            make_trip_with_times(3, 15.000001, 50),
            make_trip_with_times(4, 0, 65.000001),
            make_trip_with_times(5, 0),
        ],
        [("f", index, "f", 0, 3) for index in range(3)],
    ),
    reports.top_destinations: (
        [
            make_trip_with_route(index, 1, end)
            for index, end in enumerate([9, 9, 3, 2, 1, None])
        ],
        [(1, 1, 9, None, 2, 0.4), (1, 2, 1, "Quay", 1, 0.2), (1, 3, 2, None, 1, 0.2)],
    ),
    reports.longest_trip_per_day: (
        [
            make_trip_with_times(0, 0, path="a", trip_distance=7.0),
            make_trip_with_times(9, 86399, path="B", trip_distance=7.0),
            make_trip_with_times(1, 86400),
        ],
        [(DAY, "B", 9, 7.0, None, None, None)],
    ),
    reports.peak_concurrent_trips: (
        [
            make_trip_with_times(0, -60, 100),
            *[make_trip_with_times(1, 10, 20)] * 2,
            make_trip_with_times(2, 20, 30),
            make_trip_with_times(3, 20, 20),
        ],
        [(date(2020, 6, 30), 1, make_timestamp(-60)), (DAY, 2, make_timestamp(10))],
    ),
    reports.distance_band_summary: (
        [
            make_trip("f", index, trip_distance=miles, tip_amount=miles)
            for index, miles in enumerate(MILES)
        ],
        [
            ("up_to_1", None, 2, 1, None, 0.0),
            ("7_to_10", None, 1, 1, None, 10.0),
            ("over_10", None, 1, 1, None, 10.5),
        ]
        + [("unknown", None, 1, 0, None, None)],
    ),
    reports.route_duration_percentiles: (
        [
            make_trip_with_times(index, 0, end, pulocationid=1, dolocationid=2)
            for index, end in enumerate([0.9, 1.9, 8, -5, None])
        ],
        [(1, 2, 2, 1, 8, 8)],
    ),
    reports.zone_monthly_revenue: (
        [
            *[
                make_trip_with_times(
                    0, 0, pulocationid=1, total_amount=-2.0, tip_amount=-1.0
                )
            ]
            * 3,
            make_trip_with_times(1, 0),
            make_trip_with_times(2, None),
        ],
        [
            ("2020-07", 1, "Quay", 3, -6.0, -3.0, -1.0, 0.75),
            ("2020-07", None, None, 1, None, None, None, 0.25),
        ],
    ),
    reports.borough_flow_totals: (
        [
            make_trip_with_route(0, 1, 2, total_amount=3.0),
            make_trip_with_route(1, 1, None),
            make_trip_with_route(2, 9, 9),
        ],
        [
            (grain, *group)
            for grain in ("pair", "pickup")
            for group in (("North", None, 2, 3.0), (None, None, 1, None))
        ]
        + [("dropoff", None, None, 3, 3.0), ("total", None, None, 3, 3.0)],
    ),
    reports.zone_daily_trend: (
        [
            make_trip_with_times(index, day * 86400, pulocationid=1)
            for index, day in enumerate([0, 0, 6, 7])
        ]
        + [make_trip_with_times(9, 0)],
        [
            (1, DAY, 2, 2 / 7, 2, 2),
            (1, date(2020, 7, 7), 1, 3 / 7, 1, 3),
            (1, date(2020, 7, 8), 1, 2 / 7, -1, 4),
        ],
    ),
}


@pytest.mark.parametrize("query", CASES)
def test_query_returns_expected_rows(spark, tmp_path, query):
    trips, expected = CASES[query]
    assert_rows_equal(
        query(
            spark, write_tables(tmp_path, {"trip_history": trips, "zone_lookup": ZONES})
        ),
        expected,
    )
