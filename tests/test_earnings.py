"""Nightly earnings runs: days one by one equal one first load, and repeats change nothing."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tidepool.jobs import trips
from tidepool.plans.earnings import fold_arrivals, read_restatements
from tidepool.session import work_dir

ROWS = [
    ("2031-03-01 08:00:00", "2031-03-01 07:00:00", 1, 10.0), ("2031-03-01 09:00:00", "2031-03-01 09:00:00", None, None),
    ("2031-03-02 00:00:00", "2031-03-01 23:00:00", 1, 2.5), ("2031-03-02 10:00:00", "2031-03-02 10:00:00", 1, -4.0),
    ("2031-03-03 01:00:00", "2031-03-01 07:00:00", 1, 10.0), ("2031-03-03 01:00:00", "2031-03-01 09:00:00", None, 3.0),
    (None, "2031-03-01 09:00:00", 1, 99.0),
]
EXPECTED = {
    ("2031-03-01", "2031-03-01", 1): (1, 1, None, 10.0), ("2031-03-01", "2031-03-01", None): (1, 1, None, None),
    ("2031-03-02", "2031-03-01", 1): (1, 2, 10.0, 12.5), ("2031-03-02", "2031-03-02", 1): (1, 1, None, -4.0),
    ("2031-03-03", "2031-03-01", 1): (1, 3, 12.5, 22.5), ("2031-03-03", "2031-03-01", None): (1, 2, None, 3.0),
}


def report(spark, path):
    rows = read_restatements(spark, path).collect()
    found = {(str(r.load_date), str(r.pickup_date), r.VendorID): (r.new_trips, r.trips, r.previous_earnings, r.TotalEarnings) for r in rows}
    assert len(found) == len(rows)
    return found


def test_nightly_runs_and_repeats_give_the_same_restatements(spark):
    arrivals = spark.createDataFrame(ROWS, "arrived_at string, tpep_pickup_datetime string, VendorID int, total_amount double")
    arrivals = arrivals.withColumns({c: F.to_timestamp(c) for c in ("arrived_at", "tpep_pickup_datetime")})
    run = uuid.uuid4().hex[:8]
    together, nightly = [(f"totals_{name}_{run}", work_dir(spark, "log")) for name in "ab"]
    fold_arrivals(spark, arrivals, *together)
    assert report(spark, together[1]) == EXPECTED
    for day in ("2031-03-01", "2031-03-02", "2031-03-02", "2031-03-03", "2031-03-03"):
        fold_arrivals(spark, arrivals.where(F.to_date("arrived_at") == day), *nightly)
    fold_arrivals(spark, arrivals.limit(0), *nightly)
    assert report(spark, nightly[1]) == EXPECTED
    with pytest.raises(ValueError, match="only the latest day"):
        fold_arrivals(spark, arrivals, *nightly)


def test_load_dates_do_not_depend_on_the_session_time_zone(spark, odd):
    expected = sorted(map(str, trips.daily_earnings_restatement(spark, odd).select("load_date", "pickup_date", "new_trips", "trips").collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = trips.daily_earnings_restatement(spark, odd).select("load_date", "pickup_date", "new_trips", "trips").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(str, found)) == expected
