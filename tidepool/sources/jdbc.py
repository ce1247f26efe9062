"""JDBC: parallel range reads of a database table and batched writes into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_ROWS = 10_000


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple:
    """Smallest and largest key, asked of the database itself (one row comes back)."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds",
                             properties=properties or {}).first()
    return bounds[0], bounds[1]


def jdbc_scan(spark: SparkSession, url: str, table: str, key: str | None = None, num_partitions: int = 8,
              lower: int | None = None, upper: int | None = None, properties: dict | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a table (or a parenthesised query) with ``num_partitions`` parallel range reads on an integer key.

    Spark's range split sends the first range ``key < b1 OR key IS NULL`` and the
    last ``key >= bn``, so no row is lost or read twice at a boundary. Bounds
    default to the key's min and max.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if key is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        lo, hi = key_bounds(spark, url, table, key, props)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lower), upperBound=int(upper) + 1,
                           numPartitions=num_partitions, properties=props)


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_rows: int = DEFAULT_BATCH_ROWS,
               properties: dict | None = None, truncate: bool = False) -> None:
    """Replace (``overwrite``) or extend (``append``) a database table, sending ``batch_rows`` per batch.

    Each task writes its partition in its own transaction; with ``truncate``
    an overwrite keeps the table definition instead of dropping it.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_rows)
    if truncate:
        props["truncate"] = "true"
    df.write.jdbc(url, table, mode=mode, properties=props)
