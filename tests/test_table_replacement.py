"""Replacing tables: partitioned ones, changed columns, and steps that fail half-way."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import SparkSession

from tidepool.plans import incremental as inc
from tidepool.sources.catalog import replace_table
from tidepool.streaming.publish import replace_each_batch

UTC = dt.timezone.utc
SOURCE = "record_id long, LastModifiedDate timestamp"


def name(base: str) -> str:
    return f"{base}_{uuid.uuid4().hex[:8]}"


def ids(df) -> list:
    return sorted(r[0] for r in df.collect())


def test_purging_a_table_that_replays_have_filled(spark):
    days = [dt.datetime(2031, 3, day, tzinfo=UTC) for day in (1, 2, 3, 4)]
    source = spark.createDataFrame(list(enumerate(days)), SOURCE)
    target, cursor = name("replayed"), name("cursor")
    inc.incremental_replay(spark, source.where("record_id < 2"), target, cursor, "src")
    inc.incremental_replay(spark, source.where("record_id < 3"), target, cursor, "src")
    assert ids(inc.purge_and_append(spark, source.where("record_id = 3"), target, days[1])) == [1, 2, 3]
    assert ids(inc.incremental_replay(spark, source, target, cursor, "src")) == [1, 2, 3, 3]


@pytest.mark.parametrize("partitioned", [True, False])
def test_a_failure_at_any_step_keeps_the_old_rows(spark, monkeypatch, partitioned):
    table = name("kept")
    writer = spark.range(3).selectExpr("id", "id % 2 p").write
    (writer.partitionBy("p") if partitioned else writer).saveAsTable(table)
    new = spark.range(7, 9).selectExpr("id", "0L p") if partitioned else spark.range(7, 9).selectExpr("id", "'x' added")
    plain, failed = SparkSession.sql, 0
    for step in range(20):
        said = []

        def sql(self, text, *args, said=said, step=step, **more):
            said.append(text)
            if len(said) == step + 1 and not text.startswith("DROP"):
                raise RuntimeError("the catalog is away")
            return plain(self, text, *args, **more)

        monkeypatch.setattr(SparkSession, "sql", sql)
        try:
            replace_table(new, table)
        except RuntimeError:
            failed += 1
            monkeypatch.setattr(SparkSession, "sql", plain)
            spark.catalog.refreshTable(table)
            assert ids(spark.table(table)) == [0, 1, 2]
        else:
            break
    monkeypatch.setattr(SparkSession, "sql", plain)
    assert failed == (4 if partitioned else 3) and ids(spark.table(table)) == [7, 8]
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith(table)] == [table]


def test_refreshing_results_leave_few_folders(spark, tmp_path):
    table = name("refreshed")
    write = replace_each_batch(table, str(tmp_path / "results"), keep=3)
    for batch in range(20):
        before = spark.table(table) if batch else None
        write(spark.range(batch, batch + 2), batch)
        assert ids(spark.table(table)) == [batch, batch + 1]
        assert before is None or ids(before) == [batch - 1, batch]
    assert len(os.listdir(tmp_path / "results")) == 3
