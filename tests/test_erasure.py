"""Erasing customers from whole drop files and from tables."""

from __future__ import annotations

import uuid

import pytest

from tidepool.plans import erasure
from tidepool.plans.erasure import closed_accounts, erase_from_files, erase_from_tables
from tidepool.session import read_table

#: Made-up drop files with quoted cells, odd line ends and broken lines, and what is left of them without customers 1 and 7.
FILES = [
    ("a", 'CustomerID,Name\n1,"Ann ""A"",\nof Rome"\n2,Bo\n', "CustomerID,Name\n2,Bo\n", 1),
    ("b", "\nName,CustomerID\r\nAnn, 1 \r\n\r\nBo,12\r\nCy,7", "\nName,CustomerID\r\n\r\nBo,12\r\n", 2),
    ("c", "CustomerID\n1\n7\n1\n", "CustomerID\n", 3),
    ("d", "MasterID,Name\n1,Ann\n", "MasterID,Name\n1,Ann\n", 0),
    ("e", 'CustomerID,Name\n"1",Ann,more\nx,1\n,7\n11,"1\n1"\n', 'CustomerID,Name\nx,1\n,7\n11,"1\n1"\n', 1),
    ("f", "", "", 0), ("g", None, None, 0), (None, "CustomerID\n7\n8", "CustomerID\n8", 1), ("i", "1\n1\n", "1\n1\n", 0),
]


def test_only_the_customers_records_leave_a_file(spark):
    files = spark.createDataFrame([(path, k, content) for k, (path, content, _, _) in enumerate(FILES)], "file_path string, k int, content string")
    customers = spark.createDataFrame([(1,), (7,), (99,)], "CustomerID long")
    cleaned = erase_from_files(files, customers)
    assert [tuple(r) for r in cleaned.orderBy("k").collect()] == [(path, k, left, n) for k, (path, _, left, n) in enumerate(FILES)]
    again = erase_from_files(cleaned.drop("removed"), customers)
    assert [(r.content, r.removed) for r in again.orderBy("k").collect()] == [(left, 0) for _, _, left, _ in FILES]
    assert erase_from_files(files.limit(0), customers).count() == 0 and erase_from_files(files, customers.limit(0)).agg({"removed": "sum"}).first()[0] == 0


def test_closed_is_judged_by_the_newest_record(spark):
    rows = [(1, 1, " Closed ", "2031-03-02"), (1, 2, "active", "2031-03-01"), (2, 3, "closed", "2031-03-01"), (2, 4, None, "2031-03-01"), (3, 5, "closed", None)]
    records = spark.createDataFrame(rows, "account_id long, record_id long, status string, day string").selectExpr("*", "CAST(day AS timestamp) LastModifiedDate")
    assert [r[0] for r in closed_accounts(records).collect()] == [1]


def test_a_stopped_run_is_repeated_to_the_same_end(spark, sf001, monkeypatch):
    run = uuid.uuid4().hex[:8]
    names = {"source_records": "account_id", "customers": "CustomerID"}
    tables = {f"{name}_{run}": key for name, key in names.items()}
    for table, name in zip(tables, names):
        read_table(spark, sf001, name).write.saveAsTable(table)
    records, customers = tables
    closed = {r[0] for r in closed_accounts(spark.table(records)).collect()}
    replace = erasure.replace_table

    def fail_at_customers(rows, table):
        if table == customers:
            raise OSError("made-up failure")
        return replace(rows, table)

    monkeypatch.setattr(erasure, "replace_table", fail_at_customers)
    with pytest.raises(OSError):
        erase_from_tables(spark, closed_accounts(spark.table(records)), tables, f"pending_{run}")
    monkeypatch.setattr(erasure, "replace_table", replace)
    report = dict(erase_from_tables(spark, closed_accounts(spark.table(records)), tables, f"pending_{run}").collect())
    everyone = {r[0] for r in read_table(spark, sf001, "customers").select("CustomerID").collect()}
    assert report == {records: 0, customers: len(everyone & closed)} and report[customers] > 0
    assert {r[0] for r in spark.table(customers).select("CustomerID").collect()} == everyone - closed
    assert not {r[0] for r in spark.table(records).select("account_id").collect()} & closed
