"""Values as they were at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_of(rows: DataFrame, history: DataFrame, key: tuple[str, str], at: Column, since: str, values: list[str]) -> DataFrame:
    """``rows`` with the ``values`` that ``history`` held for their key at ``at``: those of the latest ``since`` until then.

    ``key`` names the column in ``rows`` and the one in ``history``. A key's
    versions travel together, as one array, so the tables are joined on equal
    keys alone: no row meets all versions, and none is lost or doubled. Rows
    without a key, a time or a version by then get nulls.
    """
    own, other = key
    versions = history.where(F.col(other).isNotNull()).groupBy(F.col(other).alias("__key")).agg(
        F.collect_list(F.struct(since, *values)).alias("__versions")
    )
    joined = rows.withColumn("__at", at).join(versions, F.col(own) == F.col("__key"), "left")
    version = F.array_max(F.filter("__versions", lambda v: v[since] <= F.col("__at")))
    return joined.withColumn("__version", version).select(*rows.columns, *[F.col(f"__version.{v}").alias(v) for v in values])
