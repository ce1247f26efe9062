"""Zone shares against a dense matrix, components against a plain union, and range summaries against exact answers."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.conftest import duck_for
from tidepool.jobs import trips
from tidepool.operators.graphs import connected_components, walk_shares
from tidepool.operators.summaries import daily_summaries, range_summaries
from tidepool.session import read_table


def dense_shares(moves: list[tuple]) -> dict:
    nodes = sorted({x for a, b, _ in moves for x in (a, b)})
    ways = np.zeros((len(nodes), len(nodes)))
    for a, b, n in moves:
        ways[nodes.index(a), nodes.index(b)] += n
    total = ways.sum(axis=1, keepdims=True)
    steps = np.where(total > 0, ways / np.maximum(total, 1), 1 / len(nodes))
    jump = np.eye(len(nodes)) - 0.85 * steps.T
    return dict(zip(nodes, np.linalg.solve(jump, np.full(len(nodes), 0.15 / len(nodes)))))


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_zone_shares_of_the_given_trips(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    moves = duck_for(folder).execute("SELECT DOLocationID, PULocationID, count(*) FROM trips GROUP BY ALL").fetchall()
    found = {r.zone: r.feed_share for r in trips.zone_flow_rank(spark, folder).collect()}
    expected = dense_shares(moves)
    assert found.keys() == expected.keys() and abs(sum(found.values()) - 1) < 1e-9
    assert all(abs(found[k] - expected[k]) < 1e-10 for k in expected)


def test_walk_with_dead_ends_and_cycles(spark):
    moves = [(1, 2, 3), (2, 1, 1), (1, 1, 1), (2, 3, 5), (4, 3, 2), (5, 6, 1), (6, 5, 1)]
    found = {r.node: r.share for r in walk_shares(spark.createDataFrame(moves, "a int, b int, n long")).collect()}
    assert found == pytest.approx(dense_shares(moves), abs=1e-9)
    assert walk_shares(spark.createDataFrame([], "a int, b int, n long")).count() == 0


def test_components_match_a_plain_union(spark):
    draw = random.Random(2)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 460)]
    group = {x: x for edge in edges for x in edge}
    for a, b in edges:
        low, high = sorted((group[a], group[b]))
        group = {x: low if g == high else g for x, g in group.items()}
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {x: g for x, g in group.items() if any(a != b and x in (a, b) for a, b in edges)}


def check_ranges(con, found) -> None:
    assert found
    days = {}
    for day, pickup, dropoff, distance in con.execute(
        "SELECT CAST(tpep_pickup_datetime AS DATE), PULocationID, DOLocationID, trip_distance FROM trips"
    ).fetchall():
        days.setdefault(day, []).append(((pickup, dropoff), distance))
    assert {(r.first_date, r.last_date) for r in found} == {(a, b) for a in days for b in days if a <= b}
    for r in found:
        rows = [row for day, of_day in days.items() if r.first_date <= day <= r.last_date for row in of_day]
        routes = len({route for route, _ in rows})
        distances = np.sort([d for _, d in rows if d is not None and d == d])
        assert r.trips == len(rows) and abs(r.routes - routes) <= 0.05 * routes + 1
        if not len(distances):
            assert r.median_distance is None
            continue
        low, high = np.searchsorted(distances, r.median_distance, "left") + 1, np.searchsorted(distances, r.median_distance, "right")
        slack, half = 0.01 * len(distances) + 1, len(distances) / 2
        assert low <= high and low - slack <= half <= high + slack


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_ranges_of_the_given_trips(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    check_ranges(duck_for(folder), trips.trip_range_summaries(spark, folder).collect())


def test_days_are_added_without_older_trips(spark, sf001, tmp_path):
    """Summaries stored in three parts, late trips of known days included."""
    rows, path = read_table(spark, sf001, "trips"), str(tmp_path / "summaries")
    for part in range(3):
        daily_summaries(rows.where(f"pmod(hash(tpep_pickup_datetime), 3) = {part}")).write.mode("append").parquet(path)
    check_ranges(duck_for(sf001), range_summaries(spark.read.parquet(path)).collect())
    assert range_summaries(daily_summaries(rows.limit(0))).count() == 0
