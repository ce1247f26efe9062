"""Reports that put account records next to the customers they belong to, and keep each account's newest record."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import utc_date
from tidepool.operators.history import as_of
from tidepool.plans.landed import customer_history
from tidepool.plans.upsert import merge_newest
from tidepool.session import read_table, written


def records_with_customer_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source record with its customer's name and city as they were when the record was last modified."""
    history = written(customer_history(read_table(spark, tables_dir, "landing_files")), "customer-history")
    records = read_table(spark, tables_dir, "source_records").select("record_id", "account_id", "status", "amount", "LastModifiedDate")
    return as_of(records, history, ("account_id", "CustomerID"), utc_date("LastModifiedDate"), "valid_from", ["version", "Name", "City"])


def account_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's newest record: all days but the last are merged into a new table at once, then the last by itself."""
    records = read_table(spark, tables_dir, "source_records")
    day = utc_date("LastModifiedDate")
    last = records.selectExpr("max(LastModifiedDate) LastModifiedDate").select(day).first()[0]
    table = f"account_latest_{uuid.uuid4().hex[:8]}"
    for changes in (records.where(day < last), records.where(day == last)):
        merge_newest(spark, changes, table)
    return spark.table(table).select("account_id", "record_id", "status", "amount", "note", "LastModifiedDate", "created_on")


ACCOUNT_LATEST_UPSERT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY LastModifiedDate DESC, record_id DESC) AS n,
         min(LastModifiedDate) OVER (PARTITION BY account_id) AS first_time
  FROM source_records WHERE LastModifiedDate IS NOT NULL)
SELECT account_id, record_id, status, amount, note, LastModifiedDate, CAST(first_time AS DATE) AS created_on FROM r WHERE n = 1
"""


def customer_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per customer from the master file, the landed feed and the account records.

    The feed's current name and city count before those of the master file, nulls included.
    """
    both = F.coalesce(F.concat("FirstName", F.lit(" "), "LastName"), "FirstName", "LastName")
    master = read_table(spark, tables_dir, "customers").select(
        "CustomerID", F.lit(True).alias("in_master"), both.alias("master_name"), F.col("City").alias("master_city"), "Email", "Phone"
    )
    feed = customer_history(read_table(spark, tables_dir, "landing_files")).where("valid_to IS NULL").select(
        "CustomerID", F.lit(True).alias("in_feed"), F.col("Name").alias("feed_name"), F.col("City").alias("feed_city")
    )
    order = F.when(F.col("LastModifiedDate").isNotNull(), F.struct("LastModifiedDate", "record_id"))
    accounts = read_table(spark, tables_dir, "source_records").groupBy(F.col("account_id").alias("CustomerID")).agg(
        F.lit(True).alias("in_accounts"), F.count("*").alias("records"),
        F.max_by(F.struct("status", "amount", "LastModifiedDate"), order).alias("newest"),
    )
    joined = master.join(feed, "CustomerID", "full").join(accounts, "CustomerID", "full")

    def current(name: str):
        return F.when(F.col("in_feed"), F.col(f"feed_{name}")).otherwise(F.col(f"master_{name}"))

    return joined.select(
        "CustomerID", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("in_master", "in_feed", "in_accounts")],
        current("name").alias("Name"), current("city").alias("City"), "Email", "Phone",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "newest.status", "newest.amount", "newest.LastModifiedDate",
    )
