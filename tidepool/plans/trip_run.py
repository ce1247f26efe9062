"""The monthly trip run: load the month's CSV, keep a Parquet copy, run the batch reports and the streams.

Every later step reads the Parquet copy, not the CSV, so each report scans
only the columns it needs.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import trips as ops
from tidepool.schemas import TRIP_SCHEMA
from tidepool.session import settings
from tidepool.sources.exports import parquet_export
from tidepool.sources.files import csv_typed_scan
from tidepool.sources.catalog import replace_table
from tidepool.streaming import trips as streams
from tidepool.streaming.publish import SMALL_SCANS, published, state_partitions_for

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def load_trip_month(spark: SparkSession, csv_path: str, parquet_path: str) -> tuple[DataFrame, int]:
    """Read the trip CSV with the declared schema, count it, and replace the Parquet copy.

    The count is observed while the copy is written, so the CSV is parsed once.
    Returns the Parquet copy and the number of rows read.
    """
    from pyspark.sql import Observation

    obs = Observation("trip_rows")
    raw = csv_typed_scan(spark, csv_path, TRIP_SCHEMA, timestamp_format=CSV_TIMESTAMP_FORMAT)
    parquet_export(raw.observe(obs, F.count(F.lit(1)).alias("rows")), parquet_path)
    return spark.read.parquet(parquet_path), int(obs.get["rows"])


def run_trip_analytics(spark: SparkSession, csv_folder: str, work_folder: str, report_date: dt.date | str,
                       prefix: str = "trips", trigger: str = "available_now") -> DataFrame:
    """Load and copy the month, publish the four batch reports and the three streams as tables.

    The reports are independent jobs over the Parquet copy and are written
    concurrently; the three streams also run side by side. Returns one row per
    published table with its row count.
    """
    trips, n = load_trip_month(spark, csv_folder, f"{work_folder}/parquet")
    reports = {
        f"{prefix}_revenue": ops.trip_revenue(trips),
        f"{prefix}_passengers_by_zone": ops.group_totals(trips),
        f"{prefix}_top_vendors_on_date": ops.top_vendors_on_date(trips, report_date),
        f"{prefix}_top_routes": ops.top_routes(trips),
    }
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        list(pool.map(lambda item: replace_table(item[1], item[0]), reports.items()))
    stream = streams.stream_parquet(spark, f"{work_folder}/parquet")
    partitions = spark.sparkContext.defaultParallelism
    with settings(spark, SMALL_SCANS):
        queries = [
            streams.start_vendor_fare_totals(stream, f"{prefix}_vendor_fare_totals", f"{work_folder}/ck_vendor", trigger,
                                             state_partitions=partitions),
            streams.start_payment_window_counts(stream, f"{prefix}_payment_windows", f"{work_folder}/payment_windows",
                                                f"{work_folder}/ck_payment", trigger,
                                                state_partitions=partitions),
            streams.start_pickup_window_ranking(stream, f"{prefix}_pickup_totals", f"{prefix}_pickup_ranking",
                                                f"{work_folder}/pickup_totals", f"{work_folder}/ck_pickup", trigger,
                                                state_partitions=state_partitions_for(spark, n)),
        ]
        for q in queries:
            q.awaitTermination()
    names = [f"{prefix}_copy_rows"] + list(reports) + [
        f"{prefix}_vendor_fare_totals", f"{prefix}_payment_windows", f"{prefix}_pickup_ranking"
    ]
    spark.catalog.refreshTable(f"{prefix}_pickup_totals")
    counts = [(names[0], n)] + [(t, published(spark, t).count()) for t in names[1:]]
    return spark.createDataFrame(counts, "table_name string, rows bigint")
