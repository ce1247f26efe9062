"""Catalog tables: replace, copy all or selected tables, compare a table with its copy."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def qualified(database: str | None, table: str) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def replace_table(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Replace all rows of a Parquet table, or create it, and return the table.

    The rows are written to a folder of their own before the table is pointed at
    it, so a failed write leaves the old rows in place, ``df`` may read the table
    it replaces, and readers see the old rows or the new ones. Earlier folders
    stay next to the table for readers that still use them; expire them as the
    warehouse's retention rules say. A caller that replaces a table again and
    again can name the ``folder``, which is then overwritten.

    A partitioned table keeps its partitioning. Such a table, and one whose
    columns change, is built under another name first and then takes the old
    table's place; if that fails, the old table is put back.
    """
    spark = df.sparkSession
    *database, table = (part.strip("`") for part in name.split("."))
    home = spark.catalog.getDatabase(database[0] if database else spark.catalog.currentDatabase()).locationUri
    run = uuid.uuid4().hex[:12]
    exists = spark.catalog.tableExists(name)
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition] if exists else []
    rows = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in partitions], *[F.col(f"`{c}`") for c in partitions])
    target = folder or f"{home.rstrip('/')}/{table}-{run}"
    rows.write.mode("overwrite" if folder else "errorifexists").partitionBy(*partitions).parquet(target)

    fields = [(f.name, f.dataType) for f in rows.schema.fields]
    columns = ", ".join(f"`{column}` {kind.simpleString()}" for column, kind in fields)
    if not exists or not partitions and fields == [(f.name, f.dataType) for f in spark.table(name).schema.fields]:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
    else:
        new, old = (qualified(database[0] if database else None, f"{table}_{part}_{run}") for part in ("new", "old"))
        by = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partitions)})" if partitions else ""
        spark.sql(f"CREATE TABLE {new} ({columns}) USING parquet {by} LOCATION '{target}'")
        try:
            if partitions:
                spark.sql(f"MSCK REPAIR TABLE {new}")
            take_place(spark, new, name, old)
        except Exception:
            spark.sql(f"DROP TABLE IF EXISTS {new}")
            raise
    spark.catalog.refreshTable(name)
    return spark.table(name)


def take_place(spark: SparkSession, new: str, name: str, old: str) -> None:
    """Give table ``new`` the name of an existing one, which is called ``old`` meanwhile and dropped at the end."""
    spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
    try:
        spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    except Exception:
        spark.sql(f"ALTER TABLE {old} RENAME TO {name}")
        raise
    spark.sql(f"DROP TABLE {old}")


def replace_partitions(rows: DataFrame, name: str, by: str) -> DataFrame:
    """Replace those partitions of a table that occur in ``rows``, all at once, or create the table partitioned by ``by``.

    The other partitions' files stay where they are. A new table is put together
    from old and new partitions before it takes the old one's place, so a
    failure leaves the table as it was. The table must have been made by this
    function: dropping its old version then leaves all files alone.
    """
    spark = rows.sparkSession
    *database, table = (part.strip("`") for part in name.split("."))
    home = spark.catalog.getDatabase(database[0] if database else spark.catalog.currentDatabase()).locationUri
    run, exists = uuid.uuid4().hex[:12], spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} owns its files; its partitions can't be shared with a new version")
    folder = f"{home.rstrip('/')}/{table}-{run}"
    ordered = rows.select(*[c for c in rows.columns if c != by], by)
    ordered.hint("rebalance", by).write.partitionBy(by).parquet(folder)

    places = {}
    if exists:
        part_folder = F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1)
        places = {r[0]: unquote(r[1]) for r in spark.table(name).select(by, part_folder).distinct().collect()}
    written = spark.read.schema(ordered.schema).parquet(folder).select(by).distinct().collect()
    places |= {r[0]: f"{folder}/{by}={r[0]}" for r in written}
    new, old = (qualified(database[0] if database else None, f"{table}_{part}_{run}") for part in ("new", "old"))
    target = new if exists else name
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema.fields)
    spark.sql(f"CREATE TABLE {target} ({columns}) USING parquet PARTITIONED BY (`{by}`) LOCATION '{folder}'")
    try:
        if places:
            parts = " ".join(f"PARTITION (`{by}` = '{value}') LOCATION '{place}'" for value, place in places.items())
            spark.sql(f"ALTER TABLE {target} ADD {parts}")
        if exists:
            take_place(spark, new, name, old)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {target}")
        raise
    spark.catalog.refreshTable(name)
    return spark.table(name)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the permanent tables in a catalog database (metadata only)."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def row_hashes(df: DataFrame) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a whole row, null-aware and position-sensitive.

    Each column contributes a null flag and its value, so nulls compare as equal
    and values cannot shift between columns unnoticed.
    """
    parts: list[Column] = []
    for c in df.columns:
        parts += [F.col(f"`{c}`").isNull(), F.col(f"`{c}`")]
    return F.xxhash64(*parts), F.xxhash64(F.lit("second"), *parts)


def checksum_columns(df: DataFrame) -> list[Column]:
    """Aggregates for a row checksum: count and two order-independent sums of :func:`row_hashes`.

    The sums combine map-side, so comparing two tables costs one scan each and no shuffle.
    """
    h1, h2 = row_hashes(df)
    return [F.count(F.lit(1)).alias("rows"), F.sum(h1.cast("decimal(38,0)")).alias("h1"),
            F.sum(h2.cast("decimal(38,0)")).alias("h2")]


def row_checksum(df: DataFrame) -> DataFrame:
    """One row: the checksum aggregates of :func:`checksum_columns`."""
    return df.agg(*checksum_columns(df))


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows with the same multiplicities (checksum comparison)."""
    x, y = row_checksum(a).first(), row_checksum(b).first()
    return x["rows"] == y["rows"] and (x["h1"] or 0) == (y["h1"] or 0) and (x["h2"] or 0) == (y["h2"] or 0)


def copy_table(spark: SparkSession, source: str, target: str) -> tuple[int, int, bool]:
    """Replace ``target`` with a full copy of ``source``; returns source rows, copied rows and whether they match.

    The source checksum is observed while the copy is written, so the source is
    read once; the copy is then checksummed from what was written.
    """
    src = spark.table(source)
    seen = Observation(f"copied_{abs(hash((source, target))) % 10**9}")
    replace_table(src.observe(seen, *checksum_columns(src)), target)
    a = seen.get
    b = row_checksum(spark.table(target)).first()
    same = a["rows"] == b["rows"] and (a["h1"] or 0) == (b["h1"] or 0) and (a["h2"] or 0) == (b["h2"] or 0)
    return int(a["rows"]), int(b["rows"]), bool(same)


def copy_all_tables(spark: SparkSession, source_db: str, target_db: str, parallel: int = 4) -> DataFrame:
    """Replace every table of the source database with a full copy in the target database.

    The job discovers the tables itself. Keys and indexes are not copied. Up
    to ``parallel`` tables are copied at once (Spark runs jobs from separate
    driver threads concurrently), which keeps a cluster busy when a catalog
    holds many small tables. Returns one row per table: source and copied row
    counts and whether the contents match.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target_db}`")
    names = list_tables(spark, source_db)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(
            lambda t: copy_table(spark, qualified(source_db, t), qualified(target_db, t)), names
        ))
    report = [(name, *result) for name, result in zip(names, results)]
    return spark.createDataFrame(report, "table_name string, source_rows bigint, copied_rows bigint, same_content boolean")


def copy_selected_columns(spark: SparkSession, columns_by_table: Mapping[str, Sequence[str]], source_db: str | None,
                          target_db: str) -> DataFrame:
    """Copy listed columns of listed tables into the target database, replacing those tables.

    The row count is observed while writing, so each table is read once.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target_db}`")
    report = []
    for name, cols in columns_by_table.items():
        obs = Observation(f"copy_{name}")
        src = spark.table(qualified(source_db, name)).select(*[F.col(f"`{c}`") for c in cols])
        replace_table(src.observe(obs, F.count(F.lit(1)).alias("rows")), qualified(target_db, name))
        report.append((name, ", ".join(cols), int(obs.get["rows"])))
    return spark.createDataFrame(report, "table_name string, columns string, rows_copied bigint")


def reconcile(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Ids whose rows differ between a table and its copy: missing_in_copy, extra_in_copy or changed.

    Each side is reduced to (key, 128-bit hash of the other columns) before a
    full outer join on the key, so the shuffle carries about 24 bytes per row
    rather than whole rows. Nulls compare as equal; a change goes unnoticed
    only on a double 64-bit hash collision. Unchanged ids do not appear.
    """
    others = [c for c in source.columns if c != key]
    sh1, sh2 = row_hashes(source.select(*others))
    ch1, ch2 = row_hashes(copy.select(*others))
    s = source.select(F.col(key).alias("__k"), F.struct(sh1.alias("a"), sh2.alias("b")).alias("__s"))
    c = copy.select(F.col(key).alias("__k"), F.struct(ch1.alias("a"), ch2.alias("b")).alias("__c"))
    joined = s.join(c, "__k", "full_outer")
    status = (
        F.when(F.col("__c").isNull(), "missing_in_copy")
        .when(F.col("__s").isNull(), "extra_in_copy")
        .when(F.col("__s") != F.col("__c"), "changed")
    )
    return joined.select(F.col("__k").alias(key), status.alias("status")).where(F.col("status").isNotNull())
