"""Small daily summaries of trips that can be merged to answer questions about any range of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import utc_date

#: Sizes of the sketches: a route count is off by about 1%, a median's rank by about 0.4% of all trips.
ROUTE_BITS, RANK_ITEMS = 14, 800


def daily_summaries(trips: DataFrame) -> DataFrame:
    """One row per UTC pickup date: ``day, trips``, a sketch of its routes and one of its distances; about 25 KB in all."""
    distance = F.when(~F.isnan("trip_distance"), F.col("trip_distance"))
    return trips.groupBy(utc_date("tpep_pickup_datetime").alias("day")).agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg(F.xxhash64("PULocationID", "DOLocationID"), F.lit(ROUTE_BITS)).alias("routes"),
        F.kll_sketch_agg_double(distance, F.lit(RANK_ITEMS)).alias("distances"),
    )


def range_summaries(summaries: DataFrame) -> DataFrame:
    """Trips, distinct routes and median distance for every pair of dates that both have trips.

    Several summaries of one day, as after late trips, count together. For each
    first date the days after it are merged one by one, so every range costs one
    merge. The dates themselves, one per day of data, pass through the driver.
    """
    days = sorted(r[0] for r in summaries.select("day").distinct().collect())
    merged = summaries.groupBy("day").agg(
        F.sum("trips").alias("trips"), F.hll_union_agg("routes").alias("routes"), F.kll_merge_agg_double("distances").alias("distances")
    )
    firsts = F.explode(F.filter(F.array(*map(F.lit, days)).cast("array<date>"), lambda first: first <= F.col("day")))
    until = Window.partitionBy("first_date").orderBy("day")
    ranges = merged.withColumn("first_date", firsts).select(
        "first_date", F.col("day").alias("last_date"), F.sum("trips").over(until).alias("trips"),
        F.hll_union_agg("routes").over(until).alias("routes"), F.kll_merge_agg_double("distances").over(until).alias("distances"),
    )
    known = F.kll_sketch_get_n_double("distances") > 0
    return ranges.select(
        "first_date", "last_date", "trips", F.hll_sketch_estimate("routes").alias("routes"),
        F.when(known, F.kll_sketch_get_quantile_double("distances", F.lit(0.5))).alias("median_distance"),
    )
