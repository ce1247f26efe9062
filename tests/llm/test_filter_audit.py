"""The filter audit against SQL on given tables and against a plain walk through all orders on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import duckdb
import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tidepool.llm.filter_audit import DOCUMENT_FILTER_AUDIT_SQL, audit_orders, document_filter_audit, failed_filters

DOCS = "doc_id long, text string, lang string, part string, failed int"


def plain_audit(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    """Applies the filters one after the other, in every order."""
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    fails = []
    for doc_id, text, lang, *_ in docs:
        text, words = text or "", (text or "").encode().split()
        of_text = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and any(d[0] is not None and d[0] < doc_id and (d[1] or "") == text for d in docs),
        }
        fails.append((doc_id, lang or "", {k for k, failed in of_text.items() if failed}))
    rows, shapley = [], Counter()
    for part in {p for _, p, _ in fails}:
        own = [(d, f) for d, p, f in fails if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                out = [(d, f) for d, f in left if letter in f]
                left = [(d, f) for d, f in left if letter not in f]
                shapley[part, letter] += len(out)
                late = sum(letter in f for _, f in own) - len(out)
                alone = sum(f == {letter} for _, f in own)
                rows.append((part, "".join(order), step, len(left), len(out), late, alone, sum(d in good for d, _ in out), sum(d in toxic for d, _ in out)))
    return [(*r, shapley[r[0], r[1][r[2] - 1]]) for r in rows]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_given_tables_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    found = rows_of_spark(document_filter_audit(spark, folder))
    assert len(found) % 600 == 0
    assert_same_rows(found, rows_of_duck(con, DOCUMENT_FILTER_AUDIT_SQL), ordered=False)


def test_made_up_rows_match_a_plain_walk(spark):
    draw = random.Random(9)
    texts = [None, "", "A", "é " * 250, "#" + " x" * 300, *(" ".join(draw.choice(["a", "Bc", "d\n", "é|"]) + str(draw.randrange(k)) for _ in range(k)) for k in (5, 199, 200, 400))]
    docs = [(k, draw.choice(texts), draw.choice([None, "", "en", "de"]), "x", 1) for k in range(300)]
    docs += [docs[5], (None, docs[5][1], "en", "x", 1), (None, "A", None, "x", 1)]
    labels = [(k, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for k in range(250)]
    found = audit_orders(failed_filters(spark.createDataFrame(docs, DOCS)), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_audit(docs, labels))


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert audit_orders(failed_filters(none), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
