"""Check zone PageRank against a direct linear solve, and travel times against Floyd-Warshall."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.odd_tables import make_trip, write_tables
from tests.support import assert_rows_equal, read_table_rows
from tripdock.reports.queries import zone_flow_rank, zone_travel_times
from tripdock.schema import DROPOFF, PICKUP, ROUTE_COLUMNS


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write a directed chain ending in a sink node, with slower and equal-cost shortcuts and a disconnected component."""
    chain = [(zone, zone + 1, 10) for zone in range(6)]
    routes = [*chain, (0, 2, 20), (0, 5, 999), (3, 3, 5), (50, 51, 1), (51, 50, 1)]
    start = datetime(2020, 1, 1)
    rows = [
        make_trip(
            "file",
            index,
            pulocationid=src,
            dolocationid=dst,
            **{PICKUP: start, DROPOFF: start + timedelta(seconds=cost)},
        )
        for index, (src, dst, cost) in enumerate([*routes, (50, 50, 1), (51, 51, 1)])
    ]
    return write_tables(tmp_path_factory.mktemp("chain"), {"trip_history": rows})


def read_trips_with_routes(data_dir: str) -> list[tuple[tuple[int, int], dict]]:
    trips_with_routes = [
        (tuple(row[column] for column in ROUTE_COLUMNS), row)
        for row in read_table_rows(data_dir, "trip_history")
    ]
    return [(route, row) for route, row in trips_with_routes if None not in route]


def solved_ranks(data_dir: str) -> list[tuple]:
    route_counts = Counter(route for route, _ in read_trips_with_routes(data_dir))
    zones = sorted({zone for route in route_counts for zone in route})
    flows = np.array([[route_counts[src, dst] for dst in zones] for src in zones])
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(len(zones), 1 / len(zones))
            for row in flows
        ]
    )
    scores = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transition_matrix.T,
        np.full(len(zones), 0.15 / len(zones)),
    )
    return list(
        zip(
            zones,
            scores.tolist(),
            flows.sum(1).tolist(),
            flows.sum(0).tolist(),
            strict=True,
        )
    )


def searched_times(data_dir: str) -> list[tuple]:
    durations = defaultdict(list)
    for route, row in read_trips_with_routes(data_dir):
        if (
            row[PICKUP]
            and row[DROPOFF]
            and (seconds := (row[DROPOFF] - row[PICKUP]) // timedelta(seconds=1)) >= 1
        ):
            durations[route].append(seconds)
    zones = sorted({zone for route in durations for zone in route})
    # Encode cost as seconds * 1000 + hops, so one number orders paths by duration, then by hop count.
    min_costs = np.full((len(zones), len(zones)), np.inf)
    for (src, dst), seconds in durations.items():
        min_costs[zones.index(src), zones.index(dst)] = (
            sorted(seconds)[(len(seconds) - 1) // 2] * 1000 + 1
        )
    for via in range(len(zones)):
        min_costs = np.minimum(min_costs, min_costs[:, [via]] + min_costs[[via], :])
    reachable = zip(*np.nonzero(np.isfinite(min_costs)), strict=True)
    return [
        (zones[i], zones[j], *divmod(int(min_costs[i, j]), 1000))
        for i, j in reachable
        if i != j
    ]


@pytest.mark.parametrize(
    ("query", "solution"),
    [(zone_flow_rank, solved_ranks), (zone_travel_times, searched_times)],
)
class TestRouteNetwork:
    def test_matches_reference_on_full_tables(self, spark, data_dir, query, solution):
        assert_rows_equal(query(spark, data_dir), solution(data_dir))

    def test_matches_reference_on_long_chain(self, spark, chain_dir, query, solution):
        assert_rows_equal(query(spark, chain_dir), solution(chain_dir))

    def test_rejects_graph_exceeding_max_edges(
        self, spark, chain_dir, monkeypatch, query, solution
    ):
        monkeypatch.setattr("tripdock.operators.graphs.MAX_EDGES", 3)
        with pytest.raises(ValueError, match="edges"):
            query(spark, chain_dir)
