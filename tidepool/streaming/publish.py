"""Publishing micro-batches to catalog tables so a replayed batch never doubles rows.

Structured Streaming may re-run the last batch after a failure. Append-style
results are written into a table partition named by the batch id with
INSERT OVERWRITE, so a replay replaces its own earlier output; complete-mode
results replace the whole table each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import settings
from tidepool.sources.catalog import replace_table

BATCH_COLUMN = "_batch"


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def trigger_options(trigger: str) -> dict:
    """'available_now' drains what is there and stops; 'once' runs one batch; anything else is an interval."""
    if trigger == "available_now":
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


#: Input rows for each state partition, where every row may leave a state row or more.
STATE_PARTITION_ROWS = 500_000
#: For streams whose windows slide in seconds: each task reads so few rows that those of all their windows fit its memory.
SMALL_SCANS = {"spark.sql.files.maxPartitionBytes": "16m"}


def state_partitions_for(spark: SparkSession, rows: int) -> int:
    """State partitions for a query whose state grows with its input: one per core, and more where a batch brings many rows."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // STATE_PARTITION_ROWS))


def start_with_state_partitions(spark: SparkSession, writer, state_partitions: int | None = None):
    """Start a stream writer; a new query's state gets ``state_partitions`` partitions when given.

    Spark fixes a stateful query's partition count from ``spark.sql.shuffle.partitions``
    when the query first starts (it is then kept in the checkpoint). The session
    is cloned at ``start()``, so the setting is applied only around that call.
    Where state follows a few keys and long windows, it needs fewer than the batch
    shuffles of the same session; where it follows the rows, see :func:`state_partitions_for`.
    """
    if state_partitions is None:
        return writer.start()
    with settings(spark, {"spark.sql.shuffle.partitions": str(state_partitions)}):
        return writer.start()


def file_sink_table(spark: SparkSession, stream: DataFrame, table: str, location: str, checkpoint: str,
                    trigger: str, output_mode: str = "append", state_partitions: int | None = None):
    """Start ``stream`` into a Parquet file sink at ``location`` and expose it as catalog table ``table``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(stream)}) USING parquet LOCATION '{location}'")
    writer = (
        stream.writeStream.format("parquet").outputMode(output_mode)
        .option("path", location).option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
    )
    return start_with_state_partitions(spark, writer, state_partitions)


def append_by_batch(table: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function that writes each batch into partition ``_batch = batch_id`` of ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession
        out = transform(batch) if transform else batch
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(out)}, `{BATCH_COLUMN}` bigint) USING parquet "
            f"PARTITIONED BY (`{BATCH_COLUMN}`)"
        )
        view = f"__batch_{abs(hash(table)) % 10**9}_{batch_id}"
        out.createOrReplaceTempView(view)
        cols = ", ".join(f"`{c}`" for c in out.columns)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{BATCH_COLUMN}` = {int(batch_id)}) SELECT {cols} FROM {view}")
        spark.catalog.dropTempView(view)

    return write


def replace_each_batch(table: str, location: str, transform: Callable[[DataFrame], DataFrame] | None = None, keep: int = 12):
    """foreachBatch function that replaces ``table`` with each batch (for complete-mode results).

    Results take turns in ``keep`` folders below ``location``, which should be
    new for each start of the stream. So a stream that refreshes for months
    leaves no more than those, and a reader has ``keep - 1`` refreshes to finish.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        replace_table(out, table, f"{location}/result-{batch_id % keep}")

    return write


def published(spark: SparkSession, table: str) -> DataFrame:
    """A published table's current rows, without the batch partition column.

    The table is refreshed first: a session caches a table's file listing, and
    a stream keeps adding files after the table was first read.
    """
    spark.catalog.refreshTable(table)
    df = spark.table(table)
    return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df
