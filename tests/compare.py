"""Compare a Spark result with a DuckDB result as multisets of rows (or as ordered lists)."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("num", float(f"{float(v):.9g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(f"{v:.9g}")) if abs(v) > 2**53 else ("num", v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, dt.date):
        return ("date", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    return ("str", str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "num" and b[0] == "num":
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-6)
    return False


def _key(row):
    return tuple((t[0], str(t[1:])) for t in row)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False) -> None:
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}"
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        duck_rows = sorted(duck_rows, key=_key)
    for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
        assert len(a) == len(b), f"column counts differ at row {i}: {a} vs {b}"
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i} differs: spark {a} vs duckdb {b}"
