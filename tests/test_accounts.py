"""The newest record of each account, merged day by day, and records with their customer's version at the time."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import SparkSession

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for
from tidepool.jobs import accounts
from tidepool.plans.upsert import merge_newest

RECORDS = "account_id long, record_id long, LastModifiedDate timestamp, status string"


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_newest_records_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    expected = rows_of_duck(duck_for(folder), accounts.ACCOUNT_LATEST_UPSERT_SQL)
    assert_same_rows(rows_of_spark(accounts.account_latest_upsert(spark, folder)), expected, ordered=False)


def at(day, hour=0):
    return dt.datetime(2031, 3, day, hour)


def test_days_merge_into_the_stored_table(spark, monkeypatch):
    """Made-up records: a tie in time, values that become null, an account of its own on the second day."""
    table = f"newest_{uuid.uuid4().hex[:8]}"
    days = [[(1, 1, at(1), "a"), (2, 2, at(1), "b"), (3, 3, at(1), "c"), (4, 4, None, "never")],
            [(1, 9, at(2, 5), None), (1, 8, at(2, 5), "tie"), (5, 5, at(2), "new")], [(2, 7, at(3), "later")]]
    frames = [spark.createDataFrame(rows, RECORDS) for rows in days]
    expected = {(1, 9, None, 1), (2, 7, "later", 1), (3, 3, "c", 1), (5, 5, "new", 2)}

    def rows():
        return {(r.account_id, r.record_id, r.status, r.created_on.day) for r in spark.table(table).collect()}

    def files():
        return {r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()}

    merge_newest(spark, frames[0], table, parts=50)
    merge_newest(spark, frames[1], table, parts=50)
    before = files()
    merge_newest(spark, frames[2], table, parts=50)
    assert rows() == expected and len(before - files()) == 1
    for frame in frames:
        merge_newest(spark, frame, table, parts=50)
        assert rows() == expected
    plain = SparkSession.sql
    for step in range(4):
        said = []

        def sql(self, text, *args, said=said, step=step, **more):
            said.append(text)
            if len(said) == step + 1:
                raise RuntimeError("the catalog is away")
            return plain(self, text, *args, **more)

        monkeypatch.setattr(SparkSession, "sql", sql)
        with pytest.raises(RuntimeError):
            merge_newest(spark, spark.createDataFrame([(1, 99, at(9), "lost")], RECORDS), table, parts=50)
        monkeypatch.setattr(SparkSession, "sql", plain)
        spark.catalog.refreshTable(table)
        assert rows() == expected
