"""Batch trip reports over the trips table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import utc_date
from tidepool.operators import trips as ops
from tidepool.operators.forecast import demand_forecast, forecast_errors, zone_hours
from tidepool.operators.graphs import walk_shares
from tidepool.operators.summaries import daily_summaries, range_summaries
from tidepool.plans.earnings import fold_arrivals, read_restatements
from tidepool.session import read_table, work_dir, written
from tidepool.sources.catalog import replace_table

REPORT_DATE = "2031-03-15"
FORECAST_START = dt.datetime(2031, 3, 25, tzinfo=dt.timezone.utc)


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips")


def trip_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip's money columns and its Revenue."""
    return ops.trip_revenue(_trips(spark, tables_dir))


TRIP_REVENUE_SQL = """
SELECT fare_amount, extra, mta_tax, improvement_surcharge, tip_amount, tolls_amount, total_amount,
       fare_amount + extra + mta_tax + improvement_surcharge + tip_amount + tolls_amount + total_amount AS Revenue
FROM trips
"""


def passengers_by_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total passengers per pickup zone, largest first."""
    return ops.group_totals(_trips(spark, tables_dir))


PASSENGERS_BY_PICKUP_ZONE_SQL = """
SELECT PULocationID, CAST(sum(passenger_count) AS BIGINT) AS TotalPassengers
FROM trips GROUP BY PULocationID ORDER BY TotalPassengers DESC NULLS LAST, PULocationID
"""


def top_vendors_on_date(spark: SparkSession, tables_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """The two highest-revenue vendors on one UTC pickup date."""
    return ops.top_vendors_on_date(_trips(spark, tables_dir), day)


_VENDOR_SUMS = """
  SELECT VendorID, CAST(sum(passenger_count) AS BIGINT) AS TotalPassengers, sum(trip_distance) AS TotalTripDistance,
         sum(fare_amount + extra + mta_tax + improvement_surcharge + tip_amount + tolls_amount + total_amount)
           AS TotalRevenue
"""

TOP_VENDORS_ON_DATE_SQL = f"""
{_VENDOR_SUMS}
FROM trips WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '{REPORT_DATE}'
GROUP BY VendorID
ORDER BY TotalRevenue DESC NULLS LAST, VendorID NULLS LAST
LIMIT 2
"""


def top_vendors_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two highest-revenue vendors for every UTC pickup date."""
    return ops.top_vendors_per_date(_trips(spark, tables_dir))


TOP_VENDORS_PER_DATE_SQL = """
WITH s AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, VendorID,
         CAST(sum(passenger_count) AS BIGINT) AS TotalPassengers, sum(trip_distance) AS TotalTripDistance,
         sum(fare_amount + extra + mta_tax + improvement_surcharge + tip_amount + tolls_amount + total_amount)
           AS TotalRevenue
  FROM trips GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY pickup_date
                     ORDER BY TotalRevenue DESC NULLS LAST, VendorID NULLS LAST) AS INTEGER) AS rank FROM s)
SELECT pickup_date, rank, VendorID, TotalPassengers, TotalTripDistance, TotalRevenue FROM r WHERE rank <= 2
"""


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten directed zone pairs with the most passengers."""
    return ops.top_routes(_trips(spark, tables_dir))


TOP_ROUTES_SQL = """
SELECT PULocationID, DOLocationID, CAST(sum(passenger_count) AS BIGINT) AS TotalPassengers
FROM trips GROUP BY 1, 2
ORDER BY TotalPassengers DESC NULLS LAST, PULocationID, DOLocationID
LIMIT 10
"""


def trip_distance_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median trip distance, to four places."""
    return ops.distance_median(_trips(spark, tables_dir))


TRIP_DISTANCE_MEDIAN_SQL = "SELECT round(median(trip_distance), 4) AS median_trip_distance FROM trips"


def trip_distance_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: exact count, approximate median and 90th percentile of trip distance."""
    return ops.distance_quantiles(_trips(spark, tables_dir))


def trip_calendar_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC pickup date: trips, leap-year, Saturday and last-Saturday flags."""
    return ops.calendar_flags(_trips(spark, tables_dir))


TRIP_CALENDAR_FLAGS_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM trips GROUP BY 1)
SELECT pickup_date, CAST(trips AS BIGINT) AS trips,
       (year(pickup_date) % 4 = 0 AND year(pickup_date) % 100 <> 0) OR year(pickup_date) % 400 = 0 AS is_leap_year,
       dayofweek(pickup_date) = 6 AS is_saturday,
       dayofweek(pickup_date) = 6 AND month(pickup_date + INTERVAL 7 DAY) <> month(pickup_date) AS is_last_saturday
FROM d
"""


def vendor_distinct_fare_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor, the mean of its distinct fares, to three places."""
    return ops.distinct_average(_trips(spark, tables_dir), ["VendorID"], "fare_amount", "avg_distinct_fare")


VENDOR_DISTINCT_FARE_AVG_SQL = """
SELECT VendorID, round(avg(DISTINCT fare_amount), 3) AS avg_distinct_fare FROM trips GROUP BY VendorID
"""


def refund_sample_hit_probability(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per vendor, the chance that k trips drawn without replacement include a refund (negative fare)."""
    trips = _trips(spark, tables_dir).where(F.col("VendorID").isNotNull())
    return ops.sample_hit_probability(trips, ["VendorID"], F.col("fare_amount") < 0, k)


REFUND_SAMPLE_HIT_PROBABILITY_SQL = """
WITH g AS (
  SELECT VendorID, count(*) AS n, count(*) FILTER (WHERE fare_amount < 0) AS m
  FROM trips WHERE VendorID IS NOT NULL GROUP BY VendorID)
SELECT VendorID, CAST(n AS BIGINT) AS n, CAST(m AS BIGINT) AS m,
       CASE WHEN n >= 10 THEN round(1 - (SELECT product((g.n - g.m - i)::DOUBLE / (g.n - i)) FROM range(0, 10) t(i)), 4)
       END AS hit_probability
FROM g
"""


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trips break each data-quality rule, and how many repeat an earlier row exactly."""
    return ops.quality_report(_trips(spark, tables_dir))


TRIP_QUALITY_REPORT_SQL = """
WITH t AS (SELECT * FROM trips),
n AS (SELECT count(*) AS rows FROM t),
r AS (
  SELECT 'missing_vendor' AS rule, count(*) FILTER (WHERE VendorID IS NULL) AS violations FROM t
  UNION ALL SELECT 'missing_passenger_count', count(*) FILTER (WHERE passenger_count IS NULL) FROM t
  UNION ALL SELECT 'zero_passengers', count(*) FILTER (WHERE passenger_count = 0) FROM t
  UNION ALL SELECT 'non_positive_distance', count(*) FILTER (WHERE trip_distance <= 0) FROM t
  UNION ALL SELECT 'huge_distance', count(*) FILTER (WHERE trip_distance > 200) FROM t
  UNION ALL SELECT 'dropoff_before_pickup', count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) FROM t
  UNION ALL SELECT 'refund', count(*) FILTER (WHERE fare_amount < 0 AND total_amount < 0) FROM t
  UNION ALL SELECT 'total_mismatch', count(*) FILTER (WHERE abs(total_amount - (fare_amount + extra + mta_tax + tip_amount
      + tolls_amount + improvement_surcharge + congestion_surcharge)) > 0.01) FROM t
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM t) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)))
SELECT rule, CAST(violations AS BIGINT) AS violations, CAST(rows AS BIGINT) AS rows,
       round(violations / rows, 6) AS share
FROM r, n
"""


def trip_zone_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, passengers and mean distance per pickup zone and UTC hour of day."""
    return ops.zone_hourly_profile(_trips(spark, tables_dir))


TRIP_ZONE_HOURLY_PROFILE_SQL = """
SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers, avg(trip_distance) AS avg_distance
FROM trips GROUP BY 1, 2
"""


def zone_vehicle_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour by hour, how many vehicles have gathered in or drained from each zone, to plan where to send empty ones."""
    return ops.zone_vehicle_balance(_trips(spark, tables_dir))


ZONE_VEHICLE_BALANCE_SQL = """
WITH e AS (
  SELECT PULocationID AS zone, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS d, 0 AS a FROM trips
  UNION ALL SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM trips),
h AS (SELECT zone, hour_start, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals FROM e GROUP BY 1, 2)
SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY zone ORDER BY hour_start) AS BIGINT) AS balance FROM h
"""


def late_trip_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date, trips that arrived after the streams had closed their windows, to size the streaming delays."""
    return ops.late_arrivals(read_table(spark, tables_dir, "trip_arrivals"))


LATE_TRIP_ARRIVALS_SQL = """
WITH m AS (
  SELECT tpep_pickup_datetime AS p,
         max(CASE WHEN tpep_pickup_datetime <= arrived_at THEN tpep_pickup_datetime END) OVER (
           ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest
  FROM trip_arrivals)
SELECT CAST(p AS DATE) AS pickup_date, count(*) AS trips,
       count(*) FILTER (WHERE date_trunc('minute', p) + INTERVAL 5 MINUTE <= newest - INTERVAL 10 MINUTE) AS late_10_minutes,
       count(*) FILTER (WHERE date_trunc('minute', p) + INTERVAL 5 MINUTE <= newest - INTERVAL 20 MINUTE) AS late_20_minutes,
       count(*) FILTER (WHERE time_bucket(INTERVAL 5 SECOND, p) + INTERVAL 10 SECOND <= newest - INTERVAL 20 SECOND) AS late_20_seconds
FROM m GROUP BY 1
"""


def daily_earnings_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's arrivals change the vendor earnings per pickup date, late trips included.

    Loads the days up to the last one together, as a first load does, and then the last day as a night's run.
    """
    arrivals = read_table(spark, tables_dir, "trip_arrivals")
    totals, restatements = f"vendor_totals_{uuid.uuid4().hex[:8]}", work_dir(spark, "earnings-restatements")
    day = utc_date("arrived_at")
    last_day = F.lit(arrivals.agg(F.max(day)).first()[0]).cast("date")
    for days in (arrivals.where(day < last_day), arrivals.where(day == last_day)):
        fold_arrivals(spark, days, totals, restatements)
    return read_restatements(spark, restatements)


DAILY_EARNINGS_RESTATEMENT_SQL = """
WITH days AS (
  SELECT CAST(arrived_at AS DATE) AS load_date, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, VendorID,
         count(*) AS new_trips, sum(total_amount) AS new_earnings
  FROM trip_arrivals WHERE arrived_at IS NOT NULL GROUP BY ALL)
SELECT load_date, pickup_date, VendorID, new_trips, CAST(sum(new_trips) OVER so_far AS BIGINT) AS trips,
       sum(new_earnings) OVER (PARTITION BY pickup_date, VendorID ORDER BY load_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_earnings,
       sum(new_earnings) OVER so_far AS TotalEarnings
FROM days WINDOW so_far AS (PARTITION BY pickup_date, VendorID ORDER BY load_date)
"""


def trip_range_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, distinct routes and median distance for every range of dates, from one stored summary per date."""
    return range_summaries(written(daily_summaries(_trips(spark, tables_dir)), "daily-summaries"))


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each zone feeds the rest of the network: its share of a walk that follows random trips backwards."""
    backwards = _trips(spark, tables_dir).groupBy(F.col("DOLocationID").alias("a"), F.col("PULocationID").alias("b")).agg(F.count("*").alias("n"))
    return walk_shares(backwards).select(F.col("node").alias("zone"), F.col("share").alias("feed_share"))


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected pickups per zone and hour of the coming week, stored as a table next to one with the forecast's errors."""
    counts = written(zone_hours(_trips(spark, tables_dir)), "zone-hours")
    table = f"zone_demand_{uuid.uuid4().hex[:8]}"
    forecast = replace_table(demand_forecast(counts, FORECAST_START), table)
    replace_table(forecast_errors(forecast, counts), f"{table}_errors")
    return forecast
