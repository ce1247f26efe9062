"""Incremental copies of a source table into a target table, driven by a modification timestamp.

Timestamps cross the driver only as integer microseconds (a cursor value), and
come back into plans as timestamp literals, so filters still reach the Parquet
scan of the source. Targets and the cursor table are catalog tables.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.schemas import CURSOR_SCHEMA
from tidepool.sources.catalog import replace_table

LOAD_PARTITION = "load_lo"


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


def _at(micros: int) -> Column:
    """A timestamp literal for an instant given in microseconds."""
    return F.timestamp_micros(F.lit(int(micros)))


def newest_micros(df: DataFrame, ts: str) -> int | None:
    """Largest timestamp of a table, in microseconds since the epoch (None when there is none)."""
    return df.agg(F.max(_micros(ts))).first()[0]


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, matching columns by name."""
    target = df.sparkSession.table(table)
    df.select(*[F.col(f"`{c}`") for c in target.columns]).write.insertInto(table, overwrite=False)


def incremental_by_target_max(spark: SparkSession, source: DataFrame, target: str,
                              ts: str = "LastModifiedDate") -> DataFrame:
    """Append source rows modified strictly after the newest timestamp already in the target.

    Rows with a null time are never copied; with an empty target every timed row
    is copied. Rerunning copies nothing. Rows modified at or before that newest
    time after an earlier load are not picked up.
    """
    newest = newest_micros(spark.table(target), ts)
    rows = source.where(F.col(ts).isNotNull())
    if newest is not None:
        rows = rows.where(F.col(ts) > _at(newest))
    append_rows(rows, target)
    return spark.table(target)


def ensure_cursor_table(spark: SparkSession, cursor_table: str) -> None:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CURSOR_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {cursor_table} ({cols}) USING parquet")


def read_cursor(spark: SparkSession, cursor_table: str, name: str) -> int | None:
    """The stored load cursor of one source table, in microseconds, or None."""
    ensure_cursor_table(spark, cursor_table)
    return (
        spark.table(cursor_table).where(F.col("TableName") == name)
        .agg(F.max(_micros("LastProcessedTime"))).first()[0]
    )


def write_cursor(spark: SparkSession, cursor_table: str, name: str, micros: int) -> None:
    """Add one row with a source's new cursor; the newest row of a source counts.

    Nothing is rewritten, so a failed write or another source's load can't lose or rewind a cursor.
    """
    ensure_cursor_table(spark, cursor_table)
    fresh = spark.createDataFrame([(name, int(micros))], "TableName string, us bigint").select(
        "TableName", F.timestamp_micros("us").alias("LastProcessedTime")
    )
    fresh.coalesce(1).write.insertInto(cursor_table, overwrite=False)


def _window(source: DataFrame, ts: str, lo: int | None, hi: int) -> DataFrame:
    rows = source.where(F.col(ts) <= _at(hi))
    if lo is not None:
        rows = rows.where(F.col(ts) > _at(lo))
    return rows


def incremental_by_watermark(spark: SparkSession, source: DataFrame, target: str, cursor_table: str, name: str,
                             ts: str = "LastModifiedDate") -> DataFrame:
    """Append source rows with cursor < time <= newest source time, then move the cursor.

    The upper bound is fixed before copying. The cursor moves only after the
    write succeeds, and only when rows were copied. It is an append, not an upsert.

    The target is this load's alone. If it holds rows newer than the cursor, a
    run stopped between its write and the cursor's; the next one goes on from those.
    """
    lo = read_cursor(spark, cursor_table, name)
    hi = newest_micros(source, ts)
    if hi is None or (lo is not None and hi <= lo):
        return spark.table(target)
    copied = newest_micros(spark.table(target), ts)
    start = max((at for at in (lo, copied) if at is not None), default=None)
    if start is None or start < hi:
        append_rows(_window(source, ts, start, hi), target)
    write_cursor(spark, cursor_table, name, hi)
    return spark.table(target)


def ensure_replay_target(spark: SparkSession, target: str, schema: StructType) -> None:
    """Create a target partitioned by load batch, so a batch can be rewritten as a whole."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {target} ({cols}, `{LOAD_PARTITION}` string) USING parquet "
        f"PARTITIONED BY (`{LOAD_PARTITION}`)"
    )


def incremental_replay(spark: SparkSession, source: DataFrame, target: str, cursor_table: str, name: str,
                       ts: str = "LastModifiedDate", attempts: int = 3, wait_seconds: float = 5.0,
                       before_commit: Callable[[int], None] | None = None) -> DataFrame:
    """Cursor-based copy that is safe to retry.

    Each load writes one target partition keyed by its lower bound, replacing
    that partition entirely, so a rerun after a failure between the data write
    and the cursor commit rewrites the same rows instead of duplicating them.
    The upper bound is fixed before the first attempt and the cursor is
    committed last. ``before_commit(attempt)`` runs between the two steps; if it
    raises, the attempt fails and is retried, up to ``attempts`` tries spaced
    ``wait_seconds`` apart. Returns the target's rows without the partition column.
    """
    ensure_replay_target(spark, target, source.schema)
    lo = read_cursor(spark, cursor_table, name)
    hi = newest_micros(source, ts)
    columns = [c for c in spark.table(target).columns if c != LOAD_PARTITION]
    if hi is None or (lo is not None and hi <= lo):
        return spark.table(target).select(*columns)
    partition = "initial" if lo is None else str(lo)
    batch = _window(source, ts, lo, hi)
    for attempt in range(1, attempts + 1):
        try:
            view = f"__replay_{abs(hash((target, partition))) % 10**9}"
            batch.select(*[F.col(f"`{c}`") for c in columns]).createOrReplaceTempView(view)
            cols = ", ".join(f"`{c}`" for c in columns)
            spark.sql(
                f"INSERT OVERWRITE TABLE {target} PARTITION (`{LOAD_PARTITION}` = '{partition}') "
                f"SELECT {cols} FROM {view}"
            )
            spark.catalog.dropTempView(view)
            if before_commit is not None:
                before_commit(attempt)
            write_cursor(spark, cursor_table, name, hi)
            break
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(wait_seconds)
    return spark.table(target).select(*columns)


def purge_and_append(spark: SparkSession, source: DataFrame, target: str, cutoff: dt.datetime,
                     ts: str = "LastModifiedDate") -> DataFrame:
    """Retention load: drop target rows older than ``cutoff``, then add source rows newer than it.

    Target rows at the cutoff or with a null time stay; source rows at the cutoff
    or with a null time are not copied. Rows kept and copied again appear twice.
    In a table filled by :func:`incremental_replay` the added rows get a partition of their own.
    The result is written beside the old rows before the table is pointed at it.
    """
    if cutoff is None:
        raise ValueError("purge_and_append needs a cutoff")
    limit = F.lit(cutoff)
    kept = spark.table(target).where(F.col(ts).isNull() | (F.col(ts) >= limit))
    added = source.where(F.col(ts) > limit)
    columns = spark.table(target).columns
    if LOAD_PARTITION in columns and LOAD_PARTITION not in source.columns:
        added = added.withColumn(LOAD_PARTITION, F.lit("retention"))
    return replace_table(kept.select(*columns).unionByName(added.select(*columns)), target)


def is_last_saturday_of_month(day: dt.date) -> bool:
    """A Saturday whose date one week later falls in the next month."""
    return day.weekday() == 5 and (day + dt.timedelta(days=7)).month != day.month


def last_saturday_purge_load(spark: SparkSession, source: DataFrame, target: str, cutoff: dt.datetime,
                             run_date: dt.date, ts: str = "LastModifiedDate") -> DataFrame:
    """Run :func:`purge_and_append` only when ``run_date`` is the last Saturday of its month."""
    if is_last_saturday_of_month(run_date):
        return purge_and_append(spark, source, target, cutoff, ts)
    return spark.table(target)
