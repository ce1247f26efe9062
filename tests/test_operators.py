"""Operators on small hand-built tables, checked against brute-force models and hand-derived answers."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.operators import relational as rel
from tidepool.operators import text


def runs_model(rows):
    out = []
    by_key = {}
    for k, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((o, v))
    for k, items in by_key.items():
        start, prev, n = None, object(), 0
        for o, v in items:
            if v != prev:
                if start is not None:
                    out.append((k, start, prev, n))
                start, prev, n = o, v, 0
            n += 1
        out.append((k, start, prev, n))
    return sorted(out)


def test_cheapest_per_group_keeps_ties_and_drops_nulls(spark):
    rows = [(1, "g", 5.0), (2, "g", 5.0), (3, "g", 7.0), (4, "g", None), (5, None, 1.0)]
    df = spark.createDataFrame(rows, "id int, grp string, cost double")
    assert sorted(r["id"] for r in rel.cheapest_per_group(df, ["grp"], "cost").collect()) == [1, 2]


def test_leaderboard_and_full_scores(spark):
    hackers = spark.createDataFrame([(1, "ann"), (2, "bob"), (3, None)], "hacker_id long, name string")
    subs = spark.createDataFrame(
        [(1, 10, 10), (1, 10, 30), (1, 11, 5), (2, 10, 0), (3, 12, 20), (3, 12, 20), (3, 13, 40), (9, 10, 50)],
        "hacker_id long, challenge_id long, score int")
    board = [tuple(r) for r in rel.best_score_leaderboard(hackers, subs).collect()]
    assert board == [(3, None, 60), (1, "ann", 35)]
    challenges = spark.createDataFrame([(10, 1), (11, 2), (12, 1), (13, 2), (14, 8)], "challenge_id long, difficulty_level int")
    levels = spark.createDataFrame([(1, 20), (2, 40)], "difficulty_level int, score int")
    full = [tuple(r) for r in rel.full_score_entrants(hackers, subs, challenges, levels).collect()]
    assert full == [(3, None, 2)]


def test_band_report_masks_and_orders(spark):
    students = spark.createDataFrame([("cy", 69), ("al", 70), ("bo", 75), ("dee", 12), ("ed", 100)], "Name string, Marks int")
    bands = spark.createDataFrame([(g, 10 * (g - 1), 100 if g == 10 else 10 * g - 1) for g in range(1, 11)],
                                  "Grade int, Min_Mark int, Max_Mark int")
    got = [tuple(r) for r in rel.band_report(students, bands).collect()]
    assert got == [("ed", 10, 100), ("al", 8, 70), ("bo", 8, 75), ("NULL", 7, 69), ("NULL", 2, 12)]


def test_range_join_bucketed_path_equals_broadcast_path(spark):
    rnd = random.Random(7)
    facts = spark.createDataFrame([(i, rnd.randint(0, 500)) for i in range(300)], "id int, v int")
    ranges = spark.createDataFrame([(j, s, s + rnd.randint(0, 40)) for j, s in enumerate(rnd.sample(range(0, 480), 60))],
                                   "rid int, lo int, hi int")
    small = sorted(tuple(r) for r in rel.range_join(facts, ranges, "v", "lo", "hi").select("id", "rid").collect())
    bucketed = sorted(tuple(r) for r in rel.range_join(facts, ranges, "v", "lo", "hi", broadcast_max_rows=5)
                      .select("id", "rid").collect())
    assert small == bucketed and small


def test_exact_median_histogram_path(spark):
    rnd = random.Random(3)
    values = [round(rnd.expovariate(0.3), 2) for _ in range(4001)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "x double")
    expected = round(statistics.median(v for v in values if v is not None), 4)
    for slice_rows in (50, 200_000):
        assert rel.exact_median(df, "x", slice_rows=slice_rows, buckets=16, accuracy=50).first()[0] == expected
    even = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    assert rel.exact_median(even, "x", slice_rows=1, buckets=2).first()[0] == 3.0
    same = spark.createDataFrame([(5.0,)] * 10, "x double")
    assert rel.exact_median(same, "x", slice_rows=1).first()[0] == 5.0
    empty = spark.createDataFrame([(None,)], "x double")
    assert rel.exact_median(empty, "x").first()[0] is None


def test_small_aggregates(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("aa",), ("Ab",)], "n string")
    assert rel.duplicate_count(df, "n").first()[0] == 1
    ext = {r["which"]: (r["Name"], r["name_length"]) for r in rel.length_extremes(df, "n").collect()}
    assert ext == {"shortest": ("a", 1), "longest": ("Ab", 2)}
    assert sorted(r[0] for r in rel.filter_edge_letters(
        spark.createDataFrame([("Ana",), ("ana ",), ("Éve",), ("o",), (None,), ("Ana",)], "n string"), "n").collect()) == ["Ana", "o"]


def test_term_counts_and_wrap_rows(spark):
    docs = spark.createDataFrame([(2, "b a b"), (1, " x\tb "), (3, None)], "doc_id long, text string")
    got = {r["word"]: (r["count"], r["first_doc_id"], r["first_position"]) for r in text.term_first_seen_counts(docs).collect()}
    assert got == {"b": (3, 1, 2), "a": (1, 2, 2), "x": (1, 1, 1)}
    lines = [tuple(r) for r in text.wrap_documents(docs, width=3).orderBy("doc_id", "line_no").collect()]
    assert lines == [(1, 1, "x b"), (2, 1, "b a"), (2, 2, "b")]


@settings(max_examples=15, deadline=None)
@given(values=st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False, width=32)),
                       min_size=1, max_size=80),
       slice_rows=st.integers(1, 5), buckets=st.integers(2, 6))
def test_exact_median_matches_statistics_median(spark, values, slice_rows, buckets):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = rel.exact_median(df, "x", slice_rows=slice_rows, buckets=buckets, accuracy=20).first()[0]
    assert got == pytest.approx(statistics.median(values), rel=1e-9, abs=1.0001e-4)


def removals_model(rows):
    """Direct simulation: per user, first-seen members from non-error rows, drop error values, evict the oldest."""
    out = {}
    for user in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == user), key=lambda r: r[1])
        members = []
        for _, _, is_error, k in mine:
            if not is_error and k not in members:
                members.append(k)
        removed = {k for _, _, is_error, k in mine if is_error}
        kept = [k for k in members if k not in removed]
        out[user] = sum(kept[1:])
    return out


@settings(max_examples=15, deadline=None)
@given(docs=st.lists(st.lists(st.sampled_from(["a", "B", "a.", "é", " ", "\t", "\n", "\x0b", "\x0c", "\r", "𝟕"]),
                              max_size=25).map("".join), min_size=1, max_size=5))
def test_term_counts_match_model(spark, docs):
    import re as regex

    rows = list(enumerate(docs, start=10))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["word"]: (r["count"], r["first_doc_id"], r["first_position"]) for r in text.term_first_seen_counts(df).collect()}
    expected = {}
    for doc_id, body in rows:
        for pos, word in enumerate(regex.split(r"[ \t\n\r\f\v]+", body.strip(" \t\n\r\f\v")), start=1):
            if not word:
                continue
            n, d, p = expected.get(word, (0, doc_id, pos))
            expected[word] = (n + 1, d, p)
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(names=st.lists(st.one_of(st.none(), st.text(alphabet="aAbé 𝟕", max_size=4)), min_size=1, max_size=20))
def test_length_extremes_match_model(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["which"]: (r["Name"], r["name_length"]) for r in rel.length_extremes(df, "n").collect()}
    present = [n for n in names if n is not None]
    if not present:
        assert got == {}
        return
    shortest = min(present, key=lambda n: (len(n), n))
    longest = min(present, key=lambda n: (-len(n), n))
    assert got == {"shortest": (shortest, len(shortest)), "longest": (longest, len(longest))}


@settings(max_examples=15, deadline=None)
@given(items=st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.one_of(st.none(), st.integers(0, 4))),
                      min_size=1, max_size=30))
def test_cheapest_per_group_matches_model(spark, items):
    rows = [(i, g, None if c is None else float(c)) for i, (g, c) in enumerate(items)]
    df = spark.createDataFrame(rows, "id int, grp int, cost double")
    got = sorted(r["id"] for r in rel.cheapest_per_group(df, ["grp"], "cost").collect())
    valid = [r for r in rows if r[1] is not None and r[2] is not None]
    mins = {}
    for _, g, c in valid:
        mins[g] = min(mins.get(g, c), c)
    assert got == sorted(i for i, g, c in valid if c == mins[g])


@settings(max_examples=10, deadline=None)
@given(students=st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["ann", "Bob", "cy", "ann"])),
                                   st.one_of(st.none(), st.integers(0, 100))), min_size=1, max_size=25))
def test_band_report_matches_model(spark, students):
    bands = spark.createDataFrame([(g, 10 * (g - 1), 100 if g == 10 else 10 * g - 1) for g in range(1, 11)],
                                  "Grade int, Min_Mark int, Max_Mark int")
    df = spark.createDataFrame(students, "Name string, Marks int")
    got = [tuple(r) for r in rel.band_report(df, bands).collect()]
    rows = []
    for name, marks in students:
        if marks is None:
            continue
        grade = min(marks // 10 + 1, 10)
        rows.append(("NULL" if grade < 8 else name, grade, marks))

    def order(r):
        shown, grade, marks = r
        by_name = (shown is not None, shown or "") if grade >= 8 else (False, "")
        return (-grade, by_name, marks if grade < 8 else 0)

    expected = sorted(rows, key=order)
    def shown_key(rows_):
        return [(g, m) if g < 8 else (g, n) for n, g, m in rows_]

    assert shown_key(got) == shown_key(expected)
    assert sorted(got, key=str) == sorted(expected, key=str)
