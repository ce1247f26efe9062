"""JDBC reader and writer arguments, checked against a recording stand-in for Spark's JDBC calls.

No database is started: the stand-in only records what would be sent.
"""

from __future__ import annotations

from tidepool.sources.jdbc import jdbc_scan, jdbc_write


class Recorder:
    def __init__(self, bounds=(1, 500)):
        self.calls = []
        self.bounds = bounds

    def jdbc(self, url, table, **kwargs):
        self.calls.append((url, table, kwargs))
        recorder = self

        class Result:
            def first(self):
                return recorder.bounds

        return Result()


class FakeSession:
    def __init__(self, recorder):
        self.read = recorder


def test_scan_reads_bounds_then_splits_key_ranges():
    rec = Recorder(bounds=(3, 900))
    jdbc_scan(FakeSession(rec), "jdbc:test://db", "customers", key="CustomerID", num_partitions=4)
    (_, bounds_query, _), (url, table, kwargs) = rec.calls
    assert "MIN(CustomerID)" in bounds_query and "MAX(CustomerID)" in bounds_query and "FROM customers" in bounds_query
    assert (url, table) == ("jdbc:test://db", "customers")
    assert kwargs["column"] == "CustomerID" and kwargs["lowerBound"] == 3 and kwargs["upperBound"] == 901
    assert kwargs["numPartitions"] == 4 and kwargs["properties"]["fetchsize"] == "10000"


def test_scan_with_given_bounds_skips_the_bounds_query_and_empty_tables_read_plainly():
    rec = Recorder()
    jdbc_scan(FakeSession(rec), "jdbc:test://db", "t", key="id", lower=0, upper=99, num_partitions=2)
    assert len(rec.calls) == 1 and rec.calls[0][2]["upperBound"] == 100
    empty = Recorder(bounds=(None, None))
    jdbc_scan(FakeSession(empty), "jdbc:test://db", "t", key="id")
    assert "column" not in empty.calls[-1][2]


class FakeWriter:
    def __init__(self):
        self.calls = []

    def jdbc(self, url, table, mode, properties):
        self.calls.append((url, table, mode, properties))


class FakeFrame:
    def __init__(self):
        self.write = FakeWriter()


def test_write_sends_batches_of_ten_thousand_rows():
    df = FakeFrame()
    jdbc_write(df, "jdbc:test://db", "submissions", mode="overwrite")
    jdbc_write(df, "jdbc:test://db", "submissions", mode="append", truncate=True)
    (_, _, mode1, props1), (_, _, mode2, props2) = df.write.calls
    assert (mode1, props1["batchsize"]) == ("overwrite", "10000")
    assert (mode2, props2["batchsize"], props2["truncate"]) == ("append", "10000", "true")
