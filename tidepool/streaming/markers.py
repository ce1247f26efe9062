"""Marker-driven exports: each new marker file in a folder runs one export.

A checkpointed ``binaryFile`` stream over ``<folder>/<glob>`` (top level only)
drives the triggers and remembers which files it has seen. Zero-byte markers
produce no rows, so each micro-batch names its markers from the folder's file
index instead: every listed marker that no earlier batch recorded in the runs
table is exported once and recorded. A replayed batch ignores its own earlier
records and rewrites its own partition, so no marker is exported twice and
none is lost across restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.streaming.publish import BATCH_COLUMN, append_by_batch, trigger_options

MARKER_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def marker_name(uri: str) -> str:
    """Base name of a file URI as listed by the file index."""
    return unquote(urlsplit(uri).path).rsplit("/", 1)[-1]


def marker_stream(spark: SparkSession, folder: str, glob: str = "*.trigger") -> DataFrame:
    """New files directly in ``folder`` whose names match ``glob`` (case-sensitive, no recursion)."""
    return (
        spark.readStream.format("binaryFile").schema(MARKER_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .load(f"{folder.rstrip('/')}/{glob}")
        .select("path")
    )


def listed_markers(spark: SparkSession, folder: str, glob: str = "*.trigger") -> list[str]:
    """Names of the marker files now in the folder, empty files included (file metadata only)."""
    try:
        files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{glob}").inputFiles()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return []
    return sorted(marker_name(f) for f in files)


def fresh_markers(spark: SparkSession, markers: list[str], runs_table: str, before_batch: int) -> list[str]:
    """Those of ``markers`` that no batch before ``before_batch`` recorded; the runs table is searched where it lies."""
    if not markers or not spark.catalog.tableExists(runs_table):
        return markers
    done = spark.table(runs_table).where(F.col(BATCH_COLUMN) < before_batch)
    listed = spark.createDataFrame([(m,) for m in markers], "marker string")
    return sorted(r["marker"] for r in listed.join(done, "marker", "left_anti").collect())


def start_export_on_marker(spark: SparkSession, folder: str, export: Callable[[], int], runs_table: str,
                           checkpoint: str, glob: str = "*.trigger", trigger: str = "5 seconds") -> StreamingQuery:
    """Run ``export()`` once per new marker and record (marker, rows_exported) in ``runs_table``.

    ``export`` returns the number of rows it wrote. The export runs once per
    marker, never once per row of the exported data.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_markers(spark, listed_markers(spark, folder, glob), runs_table, batch_id)
        results = [(m, int(export())) for m in fresh]
        runs = spark.createDataFrame(results, "marker string, rows_exported bigint")
        append_by_batch(runs_table)(runs, batch_id)

    return (
        marker_stream(spark, folder, glob).writeStream
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )
