"""Erasing customers from tables and from drop files that are kept whole."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import written
from tidepool.sources.catalog import replace_table


def closed_accounts(records: DataFrame) -> DataFrame:
    """``CustomerID`` of every account whose newest dated record has the status closed, in any case."""
    newest = records.where("LastModifiedDate IS NOT NULL").groupBy("account_id").agg(
        F.max_by("status", F.struct("LastModifiedDate", "record_id")).alias("status")
    )
    return newest.where(F.lower(F.trim("status")) == "closed").select(F.col("account_id").alias("CustomerID"))


def file_records(content: str | None, column: str) -> Iterator[tuple[str, str | None]]:
    """Each record of a CSV file as it stands, line end included, with its cell in ``column``: None for the header and where there is none."""
    csv.field_size_limit(sys.maxsize)
    lines = list(io.StringIO(content or "", newline=""))
    reader, start, place = csv.reader(lines), 0, None
    for cells in reader:
        text, start = "".join(lines[start : reader.line_num]), reader.line_num
        if place is None and (len(cells) > 1 or "".join(cells).strip()):
            header = [name.lstrip("﻿").strip() for name in cells]
            place = header.index(column) if column in header else sys.maxsize
            yield text, None
        else:
            yield text, cells[place] if place is not None and place < len(cells) else None


def erase_from_files(files: DataFrame, customers: DataFrame, column: str = "CustomerID") -> DataFrame:
    """``files`` without the records of ``customers(CustomerID)``, and with ``removed``, the number of records that went.

    ``files(file_path, content, ...)`` holds one file per row. A record goes with
    the line end that closes it; everything else keeps its exact text. Files
    without the column, or with none of these customers, stay as they are.

    Only cells travel to find the customers, so their number doesn't matter;
    each file is then sent the cells that name one.
    """

    @F.pandas_udf("array<string>")
    def cells(contents: pd.Series) -> pd.Series:
        return pd.Series([sorted({cell for _, cell in file_records(content, column) if cell}) for content in contents], dtype=object)

    @F.pandas_udf("content string, removed bigint")
    def cut(contents: pd.Series, gone: pd.Series) -> pd.DataFrame:
        left, removed = [], []
        for content, cells in zip(contents, gone, strict=True):
            named = None if cells is None else set(cells)
            records = list(file_records(content, column)) if named is not None else []
            kept = [text for text, cell in records if cell not in named]
            left.append("".join(kept) if records else content)
            removed.append(len(records) - len(kept))
        return pd.DataFrame({"content": pd.Series(left, dtype=object), "removed": pd.Series(removed, dtype="int64")})

    found = files.select(F.col("file_path").alias("path"), F.explode(cells("content")).alias("cell"))
    named = found.withColumn("CustomerID", F.col("cell").try_cast("bigint")).join(customers, "CustomerID", "left_semi")
    gone = named.groupBy("path").agg(F.collect_set("cell").alias("gone"))
    joined = files.join(gone, F.col("file_path").eqNullSafe(F.col("path")), "left").withColumn("cut", cut("content", "gone"))
    return joined.select(*[F.col("cut.content").alias(c) if c == "content" else F.col(f"`{c}`") for c in files.columns], "cut.removed")


def erase_from_tables(spark: SparkSession, customers: DataFrame, tables: Mapping[str, str], pending: str) -> DataFrame:
    """Erase ``customers(CustomerID)`` from tables, given with the column that names the customer; returns ``table, removed``.

    The customers are added to the table ``pending`` first. Whoever is in it is
    erased, so a run that stopped halfway can be repeated even if the rows that
    told whom to erase are gone already. Each table is replaced at once or not at
    all, and one that holds none of the customers isn't written. ``pending``
    stays, and keeps customers from coming back with a later load.
    """
    known = customers.select(F.col("CustomerID").cast("bigint").alias("CustomerID"))
    if spark.catalog.tableExists(pending):
        known = known.unionByName(spark.table(pending))
    erased = replace_table(written(known.where("CustomerID IS NOT NULL").distinct(), "erased-customers"), pending)
    report = []
    for table, column in tables.items():
        rows = spark.table(table)
        match = rows[column] == erased["CustomerID"]
        removed = rows.join(erased, match, "left_semi").count()
        if removed:
            replace_table(rows.join(erased, match, "left_anti"), table)
        report.append((table, removed))
    return spark.createDataFrame(report, "table string, removed bigint")
