"""Hardness of challenges against a dense solution, and the demand forecast against later pickups."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_for
from tidepool.jobs import hackers, trips
from tidepool.operators import ratings
from tidepool.operators.forecast import demand_forecast, forecast_errors, zone_hours
from tidepool.operators.ratings import solve_ratings
from tidepool.session import read_table

PAIRS_SQL = """
SELECT s.hacker_id, s.challenge_id, max(CASE WHEN s.score = d.score THEN 1 ELSE 0 END)
FROM submissions s JOIN challenges c ON c.challenge_id = s.challenge_id JOIN difficulty d ON d.difficulty_level = c.difficulty_level GROUP BY 1, 2
"""


def dense_hardness(pairs: list[tuple]) -> dict:
    """Newton's method on all values at once."""
    people, tasks = sorted({p for p, _, _ in pairs}), sorted({t for _, t, _ in pairs})
    design = np.zeros((len(pairs), len(people) + len(tasks)))
    for row, (p, t, _) in enumerate(pairs):
        design[row, people.index(p)], design[row, len(people) + tasks.index(t)] = 1, -1
    solved, values = np.array([s for _, _, s in pairs]), np.zeros(design.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-design @ values))
        bend = design.T @ (design * (chance * (1 - chance))[:, None]) + np.eye(len(values))
        values += np.linalg.solve(bend, design.T @ (solved - chance) - values)
    return dict(zip(tasks, values[len(people) :]))


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_hardness_of_the_given_challenges(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    pairs = duck_for(folder).execute(PAIRS_SQL).fetchall()
    expected = dense_hardness(pairs)
    found = {r.challenge_id: r for r in hackers.challenge_difficulty_review(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for challenge, row in found.items():
        tried = [s for _, c, s in pairs if c == challenge]
        assert (row.hackers, row.solved) == (len(tried), sum(tried))
        assert abs(row.solve_chance - 1 / (1 + np.exp(expected[challenge]))) < 1e-7


def test_a_task_that_everybody_solved_and_one_that_nobody_did(spark):
    pairs = [(p, 1, 1) for p in range(300)] + [(p, 2, 0) for p in range(300)] + [(0, 3, 1), (500, 4, 0)]
    _, tasks = solve_ratings(spark.createDataFrame(pairs, "person int, task int, solved int"), "person", "task")
    found, expected = dict(tasks.collect()), dense_hardness(pairs)
    assert all(abs(found[t] - expected[t]) < 1e-6 for t in expected)
    nobody = spark.createDataFrame([], "person int, task int, solved int")
    assert [part.count() for part in solve_ratings(nobody, "person", "task")] == [0, 0]


def test_rounds_leave_the_pairs_where_they_are(spark, monkeypatch):
    """Without small tables to broadcast, a round shuffles strengths and sums per task, but not the pairs."""
    plans, write = {}, ratings.written

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(ratings, "written", noted)
    pairs = [(p, t, (p * t) % 2) for p in range(40) for t in range(p % 5 + 1)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        solve_ratings(spark.createDataFrame(pairs, "person int, task int, solved int"), "person", "task")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {name: plans[name].count("ENSURE_REQUIREMENTS") for name in ("strengths", "hardnesses")} == {"strengths": 1, "hardnesses": 2}


def test_forecast_beats_last_week_and_sees_no_later_trips(spark, sf001):
    rows = read_table(spark, sf001, "trips")
    counts, start = zone_hours(rows), trips.FORECAST_START
    forecast = demand_forecast(counts, start)
    errors = forecast_errors(forecast, counts).first()
    assert errors.forecast_error <= 0.75 * errors.plain_error
    zones = rows.where(F.col("tpep_pickup_datetime") < F.lit(start)).select("PULocationID").distinct().count()
    assert forecast.count() == forecast.select("PULocationID", "hour_start").distinct().count() == 168 * zones
    assert forecast.where("expected_trips IS NULL OR isnan(expected_trips) OR expected_trips < 0").count() == 0
    early = demand_forecast(zone_hours(rows.where(F.col("tpep_pickup_datetime") < F.lit(start))), start)
    assert early.exceptAll(forecast).count() == 0


def test_zone_without_recent_trips_and_no_trips_at_all(spark):
    start = dt.datetime(2031, 3, 25, tzinfo=dt.timezone.utc)
    old = spark.createDataFrame([(5, dt.datetime(2003, 1, 1, 5))], "PULocationID int, tpep_pickup_datetime timestamp")
    forecast = demand_forecast(zone_hours(old), start)
    assert forecast.count() == 168 and forecast.agg(F.sum("expected_trips")).first()[0] == 0
    assert demand_forecast(zone_hours(old.limit(0)), start).count() == 0
