"""Streams, exports, catalog copies and binary landing on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid

from tidepool.schemas import TRIP_SCHEMA
from tidepool.sources import catalog
from tidepool.plans.trip_run import run_trip_analytics
from tidepool.streaming import publish
from tidepool.streaming.markers import start_export_on_marker
from tidepool.streaming.publish import published

UTC = dt.timezone.utc
HEADER = ",".join(f.name for f in TRIP_SCHEMA.fields)


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def name(base: str) -> str:
    return f"{base}_{uuid.uuid4().hex[:8]}"


def trip_line(vendor, pickup, passengers, pu, payment, fare, total) -> str:
    cells = [vendor, pickup, pickup, passengers, 1.5, 1, "N", pu, 7, payment, fare, 0, 0.5, 0, 0, 0.3, total, 2.5]
    return ",".join("" if c is None else str(c) for c in cells)


def write_trips(folder: str, name_: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name_), "w") as fh:
        fh.write(HEADER + "\n" + "\n".join(lines) + "\n")


def test_markers_fire_once_each_including_empty_ones(spark):
    root = fresh_dir()
    watched, runs = f"{root}/watched", name("runs")
    os.makedirs(f"{watched}/sub")
    calls = []

    def export() -> int:
        calls.append(1)
        return 64

    with open(f"{watched}/a.trigger", "w") as fh:
        fh.write("go")
    start_export_on_marker(spark, watched, export, runs, f"{root}/ck", trigger="available_now").awaitTermination()
    open(f"{watched}/b.trigger", "w").close()
    for path in ("notes.txt", "sub/c.trigger", "A.TRIGGER"):
        with open(f"{watched}/{path}", "w") as fh:
            fh.write("x")
    start_export_on_marker(spark, watched, export, runs, f"{root}/ck", trigger="available_now").awaitTermination()
    start_export_on_marker(spark, watched, export, runs, f"{root}/ck", trigger="available_now").awaitTermination()
    assert sorted(tuple(r) for r in published(spark, runs).collect()) == [("a.trigger", 64), ("b.trigger", 64)]
    assert len(calls) == 2


def test_copy_all_tables_and_reconcile(spark):
    src, dst = name("src"), name("dst")
    spark.sql(f"CREATE DATABASE {src}")
    spark.createDataFrame([(1, None), (1, None), (2, "b")], "k int, v string").write.saveAsTable(f"{src}.one")
    spark.range(5).write.saveAsTable(f"{src}.two")
    report = {r["table_name"]: (r["source_rows"], r["copied_rows"], r["same_content"])
              for r in catalog.copy_all_tables(spark, src, dst).collect()}
    assert report == {"one": (3, 3, True), "two": (5, 5, True)}
    swapped = spark.createDataFrame([(1, "x"), (None, "x")], "a string, b string")
    assert not catalog.same_multiset(swapped, spark.createDataFrame([("x", "1"), ("x", None)], "a string, b string"))
    sel = {r["table_name"]: (r["columns"], r["rows_copied"]) for r in
           catalog.copy_selected_columns(spark, {"one": ["v", "k"]}, src, dst).collect()}
    assert sel == {"one": ("v, k", 3)} and spark.table(f"{dst}.one").columns == ["v", "k"]
    base = spark.createDataFrame([(1, "a", None), (2, "b", 3), (3, "c", 4)], "id int, n string, age int")
    copy = spark.createDataFrame([(1, "a", None), (2, "b", 4), (9, "z", 1)], "id int, n string, age int")
    assert sorted(tuple(r) for r in catalog.reconcile(base, copy, "id").collect()) == [
        (2, "changed"), (3, "missing_in_copy"), (9, "extra_in_copy")]


def test_trip_run_deals_pickup_windows_by_the_number_of_trips(spark, monkeypatch):
    monkeypatch.setattr(publish, "STATE_PARTITION_ROWS", 2)
    root, prefix = fresh_dir(), name("run")
    lines = [trip_line(1, f"2031-03-01 10:{m:02}:00", 1, m, 1, 10.0, 12.0) for m in range(22)]
    write_trips(f"{root}/in", "a.csv", lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows = dict(run_trip_analytics(spark, f"{root}/in", f"{root}/run", "2031-03-01", prefix=prefix).collect())
    assert rows[f"{prefix}_copy_rows"] == 22 and rows[f"{prefix}_pickup_ranking"] == 42
    assert len([f for f in os.listdir(f"{root}/run/ck_pickup/state/0") if f.isdigit()]) == 11
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_spread_only_splits_single_partition_inputs(spark):
    from tidepool.session import spread

    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(many).rdd.getNumPartitions() == many.rdd.getNumPartitions()
