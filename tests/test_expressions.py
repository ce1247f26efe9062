"""Column expressions against small hand-built rows and plain-Python models."""

from __future__ import annotations

import datetime as dt
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.functions import columns as C


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_revenue_null_term_gives_null(spark):
    cols = list(C.REVENUE_COLUMNS)
    rows = [tuple([2.0] * 6 + [12.0]), tuple([2.0, 2.0, 2.0, 2.0, None, 2.0, 12.0])]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    assert [r[0] for r in df.select(C.revenue()).collect()] == [24.0, None]


def test_age_labels_follow_parity_and_ranges(spark):
    df = one_col(spark, [-3, 0, 4, 20, 22, 7, None, -2], "a int")
    got = [r[0] for r in df.select(C.age_label("a")).collect()]
    assert got == ["Weird", None, "Not Weird", "Weird", "Not Weird", "Weird", None, None]


def test_floor_mean_rounds_down_exactly(spark):
    assert one_col(spark, [-1, -2, None], "v long").agg(C.floor_mean("v")).first()[0] == -2
    big = 9_000_000_000_000_000_000 // 3
    assert one_col(spark, [big, big, big + 1], "v long").agg(C.floor_mean("v")).first()[0] == big
    assert one_col(spark, [None], "v long").agg(C.floor_mean("v")).first()[0] is None


def test_floor_divide_and_errors(spark):
    rows = [("-7", "2"), ("1", "0"), ("x", "0"), (" １２ ", "-5"), (None, "1"), ("7", "-2"), ("+8", "3"), ("1_0", "1")]
    df = spark.createDataFrame(rows, "a string, b string")
    q, e = C.safe_floor_divide("a", "b")
    got = [(r[0], r[1]) for r in df.select(q, e).collect()]
    assert got == [(-4, None), (None, "zero_divisor"), (None, "parse_error"), (-3, None), (None, "parse_error"),
                   (-4, None), (2, None), (None, "parse_error")]


def test_checked_arithmetic_fails_on_overflow(spark):
    df = spark.createDataFrame([(2**63 - 1, 1)], "a long, b long")
    ops = C.checked_arithmetic("a", "b")
    with pytest.raises(Exception, match="overflow"):
        df.select(ops["plus"]).collect()
    ok = spark.createDataFrame([(5, None), (3, -4)], "a long, b long").select(*ops.values()).collect()
    assert [tuple(r) for r in ok] == [(None, None, None), (-1, 7, -12)]


def test_ascii_parsers_reject_other_text(spark):
    vals = ["12", " 3 ", "two", "1e3", "$12.50", "1,299.00", "N/A", "３", "-4", "12.5", "12.", None]
    df = one_col(spark, vals, "t string")
    longs = [r[0] for r in df.select(C.parse_ascii_long("t")).collect()]
    doubles = [r[0] for r in df.select(C.parse_ascii_double("t")).collect()]
    assert longs == [12, 3, None, None, None, None, None, None, -4, None, None, None]
    assert doubles == [12.0, 3.0, None, None, None, None, None, None, -4.0, 12.5, None, None]


def test_capitalize_keeps_everything_but_word_starts(spark):
    df = one_col(spark, ["mcDonald o-neil 1st", "ßtraße  x ", None, "", " a"], "n string")
    got = [r[0] for r in df.select(C.capitalize_words("n")).collect()]
    assert got == ["McDonald O-neil 1st", "SStraße  X ", None, "", " A"]


def test_calendar_flags(spark):
    days = [dt.date(1900, 3, 1), dt.date(2000, 3, 1), dt.date(2024, 1, 20), dt.date(2024, 1, 27)]
    df = one_col(spark, days, "d date")
    got = [tuple(r) for r in df.select(C.is_leap_year("d"), C.is_saturday("d"), C.is_last_saturday("d")).collect()]
    assert got == [(False, False, False), (True, False, False), (True, True, False), (True, True, True)]


def test_fingerprint_laws(spark):
    rows = [("a", "b", None), ("a", "b", None), ("b", "a", None), ("a", "b", ""), ("a", "b", "NULL")]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    fp = [r[0] for r in df.select(C.row_fingerprint(["x", "y", "z"])).collect()]
    assert fp[0] == fp[1]
    assert len({fp[0], fp[2], fp[3], fp[4]}) == 4


def test_utc_text_fraction_only_when_non_zero(spark):
    ts = [dt.datetime(2031, 3, 1, 5, 6, 7, tzinfo=dt.timezone.utc),
          dt.datetime(2031, 3, 1, 5, 6, 7, 63450, tzinfo=dt.timezone.utc)]
    df = one_col(spark, ts, "t timestamp")
    assert [r[0] for r in df.select(C.utc_text("t", "UTC")).collect()] == [
        "2031-03-01 05:06:07", "2031-03-01 05:06:07.063450"]


def chunk_model(text: str, k: int) -> list[str]:
    out = []
    for i in range(0, len(text), k):
        seen = []
        for ch in text[i:i + k]:
            if ch not in seen:
                seen.append(ch)
        out.append("".join(seen))
    return out


def wrap_model(text: str, width: int) -> list[str]:
    """Greedy wrap: collapsed white space, words joined by one space, long words start a line and are cut."""
    ws = [w for w in text.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\f", " ")
          .replace("\x0b", " ").split(" ") if w]
    lines, cur = [], ""
    queue = list(ws)
    while queue:
        w = queue.pop(0)
        if len(w) > width:
            if cur:
                lines.append(cur)
                cur = ""
            lines.append(w[:width])
            queue.insert(0, w[width:])
            continue
        if not cur:
            cur = w
        elif len(cur) + 1 + len(w) <= width:
            cur += " " + w
        else:
            lines.append(cur)
            cur = w
    if cur:
        lines.append(cur)
    return lines


def test_chunks_and_wrap_on_fixed_cases(spark):
    df = one_col(spark, ["XXYZYZQ"], "t string")
    assert df.select(C.chunk_distinct("t", 3)).first()[0] == ["XY", "ZY", "Q"]
    text = "aa " + "b" * 170 + " cc dd"
    assert wrap_model(text, 80) == ["aa", "b" * 80, "b" * 80, "b" * 10 + " cc dd"]


WORDS = st.lists(st.sampled_from(["a", "bb", "ccc", "Δé", "x" * 12, "𝟕", "", " ", "\t", "\n", "yy-z"]), max_size=30)


@settings(max_examples=25, deadline=None)
@given(texts=st.lists(WORDS.map(" ".join), min_size=1, max_size=6), width=st.integers(min_value=2, max_value=14),
       k=st.integers(min_value=1, max_value=4))
def test_wrap_words_and_chunks_match_models(spark, texts, width, k):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(C.wrap_lines("t", width), C.words("t"), C.chunk_distinct("t", k)).collect()
    for text, (lines, ws, chunks) in zip(texts, rows):
        assert lines == wrap_model(text, width)
        assert ws == [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        assert chunks == chunk_model(text, k)


def test_wrap_matches_library_wrap_on_plain_text(spark):
    text = " ".join(["lorem", "ipsum", "dolor", "sit", "amet", "consectetur"] * 40)
    got = one_col(spark, [text], "t string").select(C.wrap_lines("t", 80)).first()[0]
    assert got == textwrap.wrap(text, 80)


def test_json_long_field(spark):
    df = one_col(spark, ['{"k": 7}', '{"k": "7"}', '{"k": 7.5}', None, '{"j": 1}', "not json"], "p string")
    assert [r[0] for r in df.select(C.json_long_field("p", "k")).collect()] == [7, None, None, None, None, None]


def test_utc_date_ignores_session_zone(spark):
    df = one_col(spark, [dt.datetime(2031, 3, 15, 23, 30, tzinfo=dt.timezone.utc)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(C.utc_date("t")).first()[0] == dt.date(2031, 3, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert df.select(F.to_date("t")).first()[0] == dt.date(2031, 3, 15)


@settings(max_examples=20, deadline=None)
@given(pairs=st.lists(st.tuples(
    st.text(alphabet="0123456789-+ \t 　x１５١٥१", max_size=6),
    st.text(alphabet="0123-+ ０２٠", max_size=3)), min_size=1, max_size=15))
def test_safe_floor_divide_matches_python(spark, pairs):
    def parse(text):
        core = text.strip(" \t 　")
        if not re.fullmatch(r"[+-]?\d+", core):
            return None
        return int(core)

    df = spark.createDataFrame(pairs, "a string, b string")
    q, e = C.safe_floor_divide("a", "b")
    got = [(r[0], r[1]) for r in df.select(q, e).collect()]
    for (a, b), pair in zip(pairs, got):
        x, y = parse(a), parse(b)
        if x is None or y is None:
            assert pair == (None, "parse_error")
        elif y == 0:
            assert pair == (None, "zero_divisor")
        else:
            assert pair == (x // y, None)
