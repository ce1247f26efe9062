"""Drop files kept whole in a table: parsing them, loading them night by night, and the history of the customers that they carry."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.plans.loads import ensure_table, target_schema, truncate_load
from tidepool.session import work_dir
from tidepool.sources.dated import CUST_MSTR, DatedFeed

#: Files whose lines one task holds at a time.
FILES_AT_ONCE = 64


def parse_lines(content: str | None, columns: list[str]) -> list[tuple] | None:
    """Number and cells of each line, ordered like ``columns``; None if the file is empty or a line outgrows its header.

    Columns go by header name, and those the file lacks are null, as are empty cells. Blank lines are skipped.
    """
    csv.field_size_limit(sys.maxsize)
    lines = (line for line in csv.reader(io.StringIO(content or "", newline="")) if "".join(line).strip() or len(line) > 1)
    header = [name.lstrip("﻿").strip() for name in next(lines, [])]
    places = [header.index(name) if name in header else sys.maxsize for name in columns]
    found = []
    for number, line in enumerate(lines):
        if len(line) > len(header):
            return None
        found.append((number, *(line[place] or None if place < len(line) else None for place in places)))
    return found if header else None


def read_landed(files: DataFrame, feed: DatedFeed) -> DataFrame:
    """The feed's files with a good name: the columns of ``files``, ``file_date``, and typed ``lines``, null if the file can't be loaded.

    ``files(file_path, content, ...)`` holds one file per row. A file fails if it
    is empty, has a line with more cells than its header, or a cell that doesn't
    parse as its type. One that holds only a header has no lines.
    """
    names, kept = feed.schema.fieldNames(), [c for c in files.columns if c != "content"]
    cells = ", ".join(f"`{name}`: string" for name in names)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), FILES_AT_ONCE):
                part = batch.iloc[first : first + FILES_AT_ONCE]
                yield part[kept].assign(lines=[parse_lines(text, names) for text in part.content])

    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in files.select(*kept).dtypes), f"lines array<struct<line_no: int, {cells}>>"])
    parsed = files.where(feed.file_date("file_path").isNotNull()).mapInPandas(parse, schema)

    def unreadable(line):
        return F.array_contains(F.array(*[line[f.name].isNotNull() & line[f.name].try_cast(f.dataType).isNull() for f in feed.schema]), True)

    def typed(line):
        return F.struct(line["line_no"].alias("line_no"), *[line[f.name].try_cast(f.dataType).alias(f.name) for f in feed.schema])

    lines = F.when(~F.exists("lines", unreadable), F.transform("lines", typed))
    return parsed.select(*kept, feed.file_date("file_path").alias("file_date"), lines.alias("lines"))


def landed_rows(files: DataFrame, feed: DatedFeed) -> DataFrame:
    """Typed lines of the feed's files that load, with ``file_path``, ``file_date`` and ``line_no``."""
    lines = read_landed(files.select("file_path", "content"), feed).select("file_path", "file_date", F.explode("lines").alias("line"))
    return lines.select("file_path", "file_date", "line.*")


def load_nights(files: DataFrame, targets: Mapping[DatedFeed, str]) -> tuple[DataFrame, DataFrame]:
    """Run the nightly truncate-and-load of each feed for all nights in ``files(file_path, landed_on, content)``.

    Every night replaces a feed's target table with the lines of the files that
    landed then and load; a night on which none does leaves the target as it
    was. So only the last night that loads anything has to be written, and nights
    before the first such one still see the rows that the target had. Running
    night by night gives the same reports and tables, and running a night again
    changes nothing. Rows without a night are left out.

    Returns one row per night and feed, ``landed_on, feed, files_loaded,
    files_failed, target_rows, target_ids``, and one per file of each feed,
    ``landed_on, feed, file_path, status``: loaded, failed or, for a bad name, skipped.
    """
    spark = files.sparkSession
    files = files.select("file_path", "landed_on", "content").where("landed_on IS NOT NULL")
    reports, statuses = [], []
    for feed, target in targets.items():
        folder = work_dir(spark, f"landed_{feed.name}")
        read_landed(files, feed).write.parquet(folder)
        read = spark.read.parquet(folder)
        lines = read.select("landed_on", "file_date", F.explode("lines").alias("line")).select("landed_on", "file_date", "line.*")
        ensure_table(spark, target, target_schema(feed))
        key = feed.schema.fieldNames()[0]
        before = spark.table(target).agg(F.count("*"), F.countDistinct(key)).first()

        nights = files.select("landed_on").distinct()
        loads = read.groupBy("landed_on").agg(
            F.count_if(F.col("lines").isNotNull()).alias("files_loaded"), F.count_if(F.col("lines").isNull()).alias("files_failed")
        )
        sizes = lines.groupBy("landed_on").agg(F.count("*").alias("n"), F.countDistinct(key).alias("ids"))
        joined = nights.join(loads, "landed_on", "left").join(sizes, "landed_on", "left")
        until = Window.partitionBy("feed").orderBy("landed_on")

        def carried(column: str, start: int, until=until):
            of_night = F.when(F.col("files_loaded") > 0, F.coalesce(column, F.lit(0)))
            return F.coalesce(F.last(of_night, ignorenulls=True).over(until), F.lit(start)).cast("long")

        report = joined.withColumn("feed", F.lit(feed.name)).select(
            "landed_on", "feed", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("files_loaded", "files_failed")],
            carried("n", before[0]).alias("target_rows"), carried("ids", before[1]).alias("target_ids"),
        )
        report_folder = work_dir(spark, f"nights_{feed.name}")
        report.write.parquet(report_folder)
        reports.append(spark.read.schema(report.schema).parquet(report_folder))
        named = F.contains(F.lower(feed.base_name("file_path")), F.lit(feed.name.lower()))
        skipped = files.where(named & feed.file_date("file_path").isNull()).select("landed_on", "file_path", F.lit("skipped").alias("status"))
        tried = read.select("landed_on", "file_path", F.when(F.col("lines").isNull(), "failed").otherwise("loaded").alias("status"))
        statuses.append(tried.unionByName(skipped).select("landed_on", F.lit(feed.name).alias("feed"), "file_path", "status"))

        last = loads.where("files_loaded > 0").agg(F.max("landed_on")).first()[0]
        if last is not None:
            truncate_load(spark, with_file_dates(lines.where(F.col("landed_on") == F.lit(last)), feed), target)
    return reduce(DataFrame.unionByName, reports), reduce(DataFrame.unionByName, statuses)


def with_file_dates(lines: DataFrame, feed: DatedFeed) -> DataFrame:
    """Lines with the date columns that the feed's target has."""
    tagged = lines.withColumn("FileDate", F.date_format("file_date", "yyyy-MM-dd"))
    return tagged.withColumn("FileDateKey", F.date_format("file_date", "yyyyMMdd")) if feed.add_date_key else tagged


def customer_history(files: DataFrame) -> DataFrame:
    """One row per version of a customer's name and city, with the file dates from and until which it held.

    Of several lines for one date the last counts: the greatest path, then the
    line furthest down. A customer whom a date's files leave out stays as before.
    """
    lines = landed_rows(files, CUST_MSTR).where("CustomerID IS NOT NULL")
    daily = lines.groupBy("CustomerID", "file_date").agg(
        F.max_by(F.struct("Name", "City"), F.struct("file_path", "line_no")).alias("state")
    )
    by_date = Window.partitionBy("CustomerID").orderBy("file_date")
    begins = daily.withColumn("same", F.col("state").eqNullSafe(F.lag("state").over(by_date))).where("NOT same")
    return begins.select(
        "CustomerID", F.row_number().over(by_date).alias("version"), "state.Name", "state.City",
        F.col("file_date").alias("valid_from"), F.lead("file_date").over(by_date).alias("valid_to"),
    )
