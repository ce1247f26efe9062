"""Hourly demand per zone: counting it, forecasting it, and judging a forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 168


def hour_number(at: dt.datetime) -> int:
    """Hours from 1970 to a moment with a time zone."""
    return int(at.timestamp() // 3600)


def zone_hours(trips: DataFrame) -> DataFrame:
    """``PULocationID, hour, n``: pickups per zone and UTC hour, numbered from 1970."""
    hour = F.floor(F.unix_seconds("tpep_pickup_datetime") / 3600)
    return trips.where("PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL").groupBy("PULocationID", hour.alias("hour")).agg(F.count("*").alias("n"))


def demand_forecast(counts: DataFrame, start: dt.datetime, weeks: int = 4, prior_days: int = 32) -> DataFrame:
    """``PULocationID, hour_start, expected_trips`` for the seven days from ``start``, for every zone with an earlier pickup.

    A zone's usual count at an hour of the day is drawn towards what its size and
    the network's daily rhythm suggest, as if that had been seen on
    ``prior_days`` days: single zones are too quiet for a rhythm of their own.
    The network's weekly rhythm then scales each day. Only the last ``weeks``
    weeks before ``start`` count, and of those only days on which the network had trips.
    """
    first = hour_number(start)
    before = counts.where(F.col("hour") < first)
    recent = before.where(F.col("hour") >= first - weeks * WEEK).withColumns(
        {"day": F.floor(F.col("hour") / 24), "of_day": F.col("hour") % 24}
    )
    daily = recent.groupBy("day").agg(F.sum("n").alias("n"))
    days, total = daily.agg(F.count("*"), F.sum("n")).first()
    days, total = max(days, 1), total or 1
    rhythm = recent.groupBy("of_day").agg((F.sum("n") * 24 / total).alias("of_hour"))
    weekdays = daily.groupBy((F.col("day") % 7).alias("weekday")).agg((F.avg("n") * days / total).alias("of_weekday"))
    levels = recent.groupBy("PULocationID").agg((F.sum("n") / (24 * days)).alias("level"))
    usual = recent.groupBy("PULocationID", "of_day").agg(F.sum("n").alias("seen"))

    coming = before.select("PULocationID").distinct().select("PULocationID", F.explode(F.sequence(F.lit(first), F.lit(first + WEEK - 1))).alias("hour"))
    coming = coming.withColumns({"of_day": F.col("hour") % 24, "weekday": F.floor(F.col("hour") / 24) % 7})
    joined = coming.join(levels, "PULocationID", "left").join(usual, ["PULocationID", "of_day"], "left").join(rhythm, "of_day", "left").join(weekdays, "weekday", "left")

    def known(column: str, otherwise: float = 0.0):
        return F.coalesce(column, F.lit(otherwise))

    hourly = (known("seen") + prior_days * known("level") * known("of_hour")) / (days + prior_days)
    return joined.select(
        F.col("PULocationID").cast("int").alias("PULocationID"), F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        (hourly * known("of_weekday", 1.0)).alias("expected_trips"),
    )


def forecast_errors(forecast: DataFrame, counts: DataFrame) -> DataFrame:
    """One row with the summed squared errors of a forecast and of the plain guess that repeats the hour a week earlier."""
    hours = forecast.select("PULocationID", F.floor(F.unix_seconds("hour_start") / 3600).alias("hour"), "expected_trips")
    actual = counts.withColumnRenamed("n", "actual")
    earlier = counts.select("PULocationID", (F.col("hour") + WEEK).alias("hour"), F.col("n").alias("plain"))
    joined = hours.join(actual, ["PULocationID", "hour"], "left").join(earlier, ["PULocationID", "hour"], "left").na.fill(0, ["actual", "plain"])
    return joined.agg(
        F.sum(F.pow(F.col("expected_trips") - F.col("actual"), 2)).alias("forecast_error"),
        F.sum(F.pow(F.col("plain") - F.col("actual"), 2)).alias("plain_error"),
    )
