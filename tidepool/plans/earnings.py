"""Nightly vendor earnings: running totals per pickup date, and what late trips change in days already reported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import utc_date
from tidepool.session import work_dir
from tidepool.sources.catalog import replace_table

GROUP = ["pickup_date", "VendorID"]
TOTALS = "pickup_date date, VendorID int, as_of date, trips bigint, earnings double, trips_before bigint, earnings_before double"
RESTATEMENTS = (
    "load_date date, pickup_date date, VendorID int, new_trips bigint, trips bigint, "
    "previous_earnings double, TotalEarnings double"
)


def read_restatements(spark: SparkSession, path: str) -> DataFrame:
    """The log that ``fold_arrivals`` keeps, one row per load date, pickup date and vendor."""
    names = [column.split()[0] for column in RESTATEMENTS.split(", ")]
    return spark.read.schema(RESTATEMENTS).parquet(path).select(names)


def totals_before(totals: DataFrame, first_day: dt.date) -> DataFrame:
    """Trips and earnings of each group as they were before ``first_day`` was loaded."""
    redone = F.coalesce(F.col("as_of") >= F.lit(first_day), F.lit(False))
    return totals.select(
        F.lit(None).cast("date").alias("load_date"), *GROUP,
        F.when(redone, F.col("trips_before")).otherwise(F.col("trips")).alias("new_trips"),
        F.when(redone, F.col("earnings_before")).otherwise(F.col("earnings")).alias("new_earnings"),
    ).where("new_trips > 0")


def fold_arrivals(spark: SparkSession, arrivals: DataFrame, totals: str, restatements: str) -> None:
    """Add one or more whole days of arrivals to the table ``totals`` and log each changed group.

    The log is a Parquet folder, ``restatements``, with one partition per load date.

    A night's run passes that day's arrivals; a first load may pass many days at
    once, with the same result. Each load date must hold all of its arrivals.
    The totals remember what they were before the last day that changed them,
    and they are replaced last: a run that failed, or the latest day's, can be
    repeated without counting a trip twice. Days before the latest one can't be
    loaded again. Rows without an arrival time are left out.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {totals} ({TOTALS}) USING parquet")
    days = (
        arrivals.where("arrived_at IS NOT NULL")
        .groupBy(utc_date("arrived_at").alias("load_date"), utc_date("tpep_pickup_datetime").alias("pickup_date"), "VendorID")
        .agg(F.count(F.lit(1)).alias("new_trips"), F.sum("total_amount").alias("new_earnings"))
    )
    folder = work_dir(spark, "arrived-days")
    days.write.parquet(folder)
    days = spark.read.schema(days.schema).parquet(folder)
    first_day = days.agg(F.min("load_date")).first()[0]
    latest = spark.table(totals).agg(F.max("as_of")).first()[0]
    if first_day is None:
        return
    if latest and first_day < latest:
        raise ValueError(f"arrivals of {first_day} come after {latest} was loaded; only the latest day can be loaded again")

    in_order = Window.partitionBy(*GROUP).orderBy(F.col("load_date").asc_nulls_first())
    before, so_far = (in_order.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.currentRow))
    states = totals_before(spark.table(totals), first_day).unionByName(days).select(
        "load_date", *GROUP, "new_trips",
        F.sum("new_trips").over(so_far).alias("trips"),
        F.sum("new_trips").over(before).alias("trips_before"),
        F.sum("new_earnings").over(before).alias("previous_earnings"),
        F.sum("new_earnings").over(so_far).alias("TotalEarnings"),
        F.lead("new_trips").over(in_order).isNull().alias("is_last"),
    )
    changed = states.where("load_date IS NOT NULL").drop("trips_before", "is_last").repartition("load_date")
    changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(restatements)
    replace_table(states.where("is_last").select(
        *GROUP, F.col("load_date").alias("as_of"), "trips", F.col("TotalEarnings").alias("earnings"),
        "trips_before", F.col("previous_earnings").alias("earnings_before"),
    ), totals)
