"""Merging changed records into a table that holds the newest record of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import utc_date
from tidepool.sources.catalog import replace_partitions

PART = "part"


def merge_newest(
    spark: SparkSession, changes: DataFrame, table: str, key: str = "account_id", at: str = "LastModifiedDate", tie: str = "record_id",
    parts: int = 16,
) -> DataFrame:
    """Merge whole days of ``changes`` into ``table``, created if missing, and return its rows.

    The newest record of a key, by ``at`` and then by the greatest ``tie``,
    replaces the stored one as a whole, nulls included. ``created_on`` is the UTC
    date of the day that first brought the key. Records without a time are never merged.

    Keys are dealt to ``parts`` partitions, and only those with changed keys are
    read and written. Merging a day again changes nothing, and a failure leaves
    the table as it was. Several days at once give the same table as one after the other.
    """
    record = F.struct(at, tie, *[c for c in changes.columns if c not in (key, at, tie)])
    fresh = changes.where(F.col(at).isNotNull()).select(key, record.alias("record"), utc_date(at).alias("day"))
    rows = fresh.groupBy(key).agg(F.max_by("record", F.struct(f"record.{at}", f"record.{tie}")).alias("record"), F.min("day").alias("day"))
    rows = rows.select(key, "record", "day", F.lit(None).cast("date").alias("created_on"), F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(PART))
    if spark.catalog.tableExists(table):
        touched = [r[0] for r in rows.select(PART).distinct().collect()]
        stored = spark.table(table).where(F.col(PART).isin(touched))
        rows = rows.unionByName(stored.select(key, record.alias("record"), F.lit(None).cast("date").alias("day"), "created_on", PART))
    merged = rows.groupBy(key, PART).agg(
        F.max_by("record", F.struct(f"record.{at}", f"record.{tie}")).alias("record"),
        F.coalesce(F.max("created_on"), F.min("day")).alias("created_on"),
    )
    return replace_partitions(merged.select(key, "record.*", "created_on", PART), table, PART).drop(PART)
