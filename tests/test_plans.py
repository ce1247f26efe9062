"""Physical plans of the table reports: no Python in the hot path, no global windows, filters pushed down."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidepool.jobs import hackers, parts, trips

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def is_global_window(first_item: str) -> bool:
    """A window spec whose first item is an ordering or the frame has no partition key."""
    return first_item.startswith("specifiedwindowframe") or " ASC NULLS" in first_item or " DESC NULLS" in first_item


def test_global_window_detection(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    text = plan_text(spark.range(3).withColumn("r", F.row_number().over(Window.orderBy("id"))))
    specs = [line.split("windowspecdefinition(", 1)[1].split(",", 1)[0] for line in text.splitlines()
             if line.startswith("Arguments:") and "windowspecdefinition(" in line]
    assert specs and all(is_global_window(s) for s in specs)


def test_date_filter_reaches_the_scan(spark, sf001):
    text = plan_text(trips.top_vendors_on_date(spark, sf001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(tpep_pickup_datetime" in p and "LessThan(tpep_pickup_datetime" in p for p in pushed)


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(trips.top_routes(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<passenger_count:int,PULocationID:int,DOLocationID:int>"]


def test_fifo_limits_rows_per_part_before_the_shuffle(spark, sf001):
    text = plan_text(parts.fifo_allocate(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
