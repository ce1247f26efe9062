"""Relational operators: filters, lookups, joins, aggregates and sorts over DataFrames.

Column names are parameters, so one operator serves many tables. Joins are
left to Spark's join selection: the static size estimate and adaptive execution
broadcast a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffle-join otherwise. The only
explicit broadcast is in :func:`range_join`, behind a row-count check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import floor_mean

# The ten ASCII letters that count as vowels at the edges of a name, lower then upper case.
VOWELS = ("a", "e", "i", "o", "u", "A", "E", "I", "O", "U")


# ---------------------------------------------------------------- projections and filters


def lookup_rows(df: DataFrame, matchers: Mapping[str, Column], label: str = "matched_by") -> DataFrame:
    """Rows matching any of several predicates, each row once, tagged with what matched.

    With two matchers the tag is a matcher's name, or 'both' when both match.
    """
    names = list(matchers)
    hit = None
    for name in names:
        cond = F.coalesce(matchers[name], F.lit(False))
        hit = cond if hit is None else hit | cond
    flags = [F.coalesce(matchers[n], F.lit(False)) for n in names]
    if len(names) == 2:
        tag = F.when(flags[0] & flags[1], "both").when(flags[0], names[0]).otherwise(names[1])
    else:
        tag = F.concat_ws("+", *[F.when(f, F.lit(n)) for n, f in zip(names, flags)])
    return df.where(hit).withColumn(label, tag)


def distinct_by_modulo(df: DataFrame, key: str, column: str, modulus: int = 2, remainder: int = 0) -> DataFrame:
    """Distinct values of ``column`` among rows whose key is ``remainder`` modulo ``modulus``.

    A null value is one distinct value, as SQL DISTINCT treats it.
    """
    return df.where(F.pmod(F.col(key), F.lit(modulus)) == remainder).select(column).distinct()


def filter_edge_letters(df: DataFrame, column: str, letters: Sequence[str] = VOWELS) -> DataFrame:
    """Distinct non-null strings whose first and last characters are both among ``letters``."""
    c = F.col(column)
    first = F.substring(c, 1, 1)
    last = F.substring(c, -1, 1)
    return df.where(c.isNotNull() & first.isin(*letters) & last.isin(*letters)).select(column).distinct()


# ---------------------------------------------------------------- joins


def join_filter(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, predicate: Column) -> DataFrame:
    """Fact rows whose dimension row (exact key equality) satisfies the predicate.

    The predicate is applied to the dimension before the join so it is pushed into
    the dimension scan, and the join is a semi join: fact rows keep their
    multiplicity and no dimension columns are carried.
    """
    keys = dim.where(predicate).select(F.col(dim_key).alias("__key")).distinct()
    return fact.join(keys, fact[fact_key] == keys["__key"], "left_semi")


def join_floor_avg(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, group: str, value: str,
                   name: str = "avg_population") -> DataFrame:
    """Floor of the mean of a fact value per dimension group, over exact-key matches only."""
    joined = fact.select(fact_key, value).join(dim.select(dim_key, group), F.col(fact_key) == F.col(dim_key), "inner")
    return joined.groupBy(group).agg(floor_mean(value).alias(name))


def range_join(facts: DataFrame, ranges: DataFrame, value: str, lo: str, hi: str,
               broadcast_max_rows: int = 10_000) -> DataFrame:
    """Join each fact to every range with ``lo <= value <= hi`` (inclusive both ends).

    If the ranges table has at most ``broadcast_max_rows`` rows (checked with a
    bounded count), it is broadcast and the join is a nested loop against the
    small side. Otherwise both sides are keyed by value buckets and equi-joined,
    so no side is broadcast and no cartesian product is formed.
    """
    n = ranges.limit(broadcast_max_rows + 1).count()
    condition = facts[value].between(ranges[lo], ranges[hi])
    if n <= broadcast_max_rows:
        return facts.join(F.broadcast(ranges), condition, "inner")
    width = ranges.agg(F.avg(F.col(hi) - F.col(lo))).first()[0] or 1.0
    width = max(float(width), 1.0)
    bucketed = ranges.withColumn(
        "__bucket",
        F.explode(F.sequence(F.floor(F.col(lo) / width).cast("long"), F.floor(F.col(hi) / width).cast("long"))),
    )
    keyed = facts.withColumn("__bucket", F.floor(F.col(value) / width).cast("long"))
    joined = keyed.join(bucketed, (keyed["__bucket"] == bucketed["__bucket"]) & (keyed[value].between(bucketed[lo], bucketed[hi])))
    return joined.drop(keyed["__bucket"]).drop(bucketed["__bucket"])


def band_report(students: DataFrame, bands: DataFrame, name: str = "Name", marks: str = "Marks",
                grade: str = "Grade", lo: str = "Min_Mark", hi: str = "Max_Mark",
                threshold: int = 8, token: str = "NULL") -> DataFrame:
    """Grade report: each student joined to every band containing their marks.

    Names below ``threshold`` are replaced by ``token``. Sorted by grade
    descending, then name for grades at or above the threshold and marks below it.
    """
    joined = range_join(students.select(name, marks), bands.select(grade, lo, hi), marks, lo, hi)
    shown = F.when(F.col(grade) < threshold, F.lit(token)).otherwise(F.col(name))
    out = joined.select(shown.alias("Name"), F.col(grade).alias("Grade"), F.col(marks).alias("Marks"))
    return out.orderBy(
        F.col("Grade").desc(),
        F.when(F.col("Grade") >= threshold, F.col("Name")).asc(),
        F.when(F.col("Grade") < threshold, F.col("Marks")).asc(),
    )


def cheapest_per_group(items: DataFrame, group: Sequence[str], cost: str) -> DataFrame:
    """Every item whose cost equals the minimum cost of its group; all ties kept.

    The per-group minimum is a map-side-combined aggregate; items are then
    semi-joined on (group, cost), so no group is ever gathered into one task.
    Rows with a null cost or group key never match, as in SQL equality.
    """
    valid = items
    for c in list(group) + [cost]:
        valid = valid.where(F.col(c).isNotNull())
    mins = valid.groupBy(*group).agg(F.min(cost).alias(cost))
    return valid.join(mins, on=list(group) + [cost], how="left_semi")


def best_score_leaderboard(entrants: DataFrame, submissions: DataFrame, entrant: str = "hacker_id",
                           challenge: str = "challenge_id", score: str = "score", name: str = "name",
                           total: str = "total_score") -> DataFrame:
    """Best score per (entrant, challenge), summed per entrant; totals above zero only.

    Both aggregations combine map-side before their shuffle, so a prolific
    entrant costs one partial row per task rather than all of their rows.
    """
    best = (
        submissions.where(F.col(score).isNotNull())
        .groupBy(entrant, challenge)
        .agg(F.max(score).alias("__best"))
    )
    totals = best.groupBy(entrant).agg(F.sum("__best").cast("bigint").alias(total)).where(F.col(total) > 0)
    named = totals.join(entrants.select(entrant, name), entrant, "inner")
    return named.select(entrant, name, total).orderBy(F.col(total).desc(), F.col(entrant).asc())


def full_score_entrants(entrants: DataFrame, submissions: DataFrame, challenges: DataFrame, levels: DataFrame,
                        entrant: str = "hacker_id", challenge: str = "challenge_id", score: str = "score",
                        level: str = "difficulty_level", full: str = "score", name: str = "name",
                        count_name: str = "full_score_challenges") -> DataFrame:
    """Entrants with a full score on more than one distinct challenge, by that count.

    Challenges are first resolved to their full score (a small table), then
    submissions are equi-joined on (challenge, score), which keeps only the hits.
    The distinct count is merged on (entrant, challenge) first and then counted
    per entrant, both combined per task before their shuffles, so an entrant's
    rows after the second shuffle are bounded by the number of challenges.
    """
    full_scores = challenges.select(challenge, level).join(
        levels.select(level, F.col(full).alias("__full")), level, "inner"
    )
    hits = submissions.select(entrant, challenge, score).join(
        full_scores, (submissions[challenge] == full_scores[challenge]) & (submissions[score] == full_scores["__full"]),
        "left_semi",
    )
    per_entrant = (
        hits.groupBy(entrant).agg(F.count_distinct(challenge).alias(count_name))
        .where(F.col(count_name) > 1)
    )
    named = per_entrant.join(entrants.select(entrant, name), entrant, "inner")
    return named.select(entrant, name, count_name).orderBy(F.col(count_name).desc(), F.col(entrant).asc())


# ---------------------------------------------------------------- aggregates


def floor_avg(df: DataFrame, column: str, name: str = "avg_population") -> DataFrame:
    """One row: floor of the exact mean of the non-null values."""
    return df.agg(floor_mean(column).alias(name))


def duplicate_count(df: DataFrame, column: str, name: str = "duplicates") -> DataFrame:
    """One row: the non-null count minus the distinct non-null count."""
    return df.agg((F.count(column) - F.count_distinct(column)).cast("bigint").alias(name))


def value_range(df: DataFrame, column: str, name: str = "population_range") -> DataFrame:
    """One row: maximum minus minimum of the non-null values."""
    return df.agg((F.max(column) - F.min(column)).alias(name))


def bbox_diagonal(df: DataFrame, x: str, y: str, name: str = "diagonal", places: int = 4) -> DataFrame:
    """One row: length of the bounding box diagonal, rounded half away from zero."""
    dx = (F.max(x) - F.min(x)).cast("double")
    dy = (F.max(y) - F.min(y)).cast("double")
    return df.agg(F.round(F.sqrt(dx * dx + dy * dy), places).alias(name))


def length_extremes(df: DataFrame, column: str, name: str = "Name", length_name: str = "name_length") -> DataFrame:
    """Two rows: the shortest and the longest non-null string, ties to the first in binary order.

    Both come from one aggregation over (length, value) structs, so there is no
    sort of the table.
    """
    c = F.col(column)
    n = F.length(c)
    agg = df.where(c.isNotNull()).agg(
        F.min(F.struct(n.alias("l"), c.alias("v"))).alias("s"),
        F.min(F.struct((-n).alias("l"), c.alias("v"))).alias("g"),
    )
    rows = F.array(
        F.struct(F.lit("shortest").alias("which"), F.col("s.v").alias(name), F.col("s.l").alias(length_name)),
        F.struct(F.lit("longest").alias("which"), F.col("g.v").alias(name), (-F.col("g.l")).alias(length_name)),
    )
    return agg.where(F.col("s").isNotNull()).select(F.inline(rows))


# ---------------------------------------------------------------- exact order statistics


def _rank_values(df: DataFrame, column: str, ranks: Sequence[int], below: int, lo, hi) -> DataFrame:
    """Values at 1-based ranks among the values in [lo, hi], with ``below`` values under lo.

    The slice is small by construction: it is grouped to distinct values, and a
    running count over them picks the ranks.
    """
    from pyspark.sql import Window

    x = F.col(column)
    slice_ = df.where(x.isNotNull() & (x >= F.lit(lo)) & (x <= F.lit(hi))).groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = slice_.withColumn("__cum", F.sum("__n").over(w) + F.lit(below))
    picks = [
        F.min(F.when(F.col("__cum") >= F.lit(r), F.col(column))).alias(f"r{i}") for i, r in enumerate(ranks)
    ]
    return cum.agg(*picks)


def exact_median(df: DataFrame, column: str, name: str = "median", places: int = 4,
                 slice_rows: int = 200_000, buckets: int = 4096, accuracy: int = 100_000) -> DataFrame:
    """One row: the exact median of the non-null values, rounded half away from zero.

    No single task ever holds all values. A quantile sketch brackets the two
    middle ranks; equal-width histograms over the bracket narrow it, each pass
    cutting the value range by ``buckets``, until at most ``slice_rows`` values
    remain, which are then ranked exactly. When the two middle ranks fall in
    different buckets they are the last value of one and the first of the next,
    so one more min/max pass over the gap between them finishes. Every step is a
    distributed aggregate; the driver only sees bracket bounds and bucket counts.
    """
    x = F.col(column)
    values = df.select(column).where(x.isNotNull())
    eps = 3.0 / accuracy
    plo, phi = max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)
    n, lo, hi, bracket = values.agg(
        F.count(F.lit(1)), F.min(column), F.max(column), F.percentile_approx(column, [plo, phi], accuracy)
    ).first()
    if not n:
        return df.sparkSession.range(1).select(F.lit(None).cast("double").alias(name))
    k1, k2 = (n - 1) // 2 + 1, n // 2 + 1
    qlo, qhi = bracket
    below, inside = values.agg(
        F.count(F.when(x < F.lit(qlo), 1)), F.count(F.when((x >= F.lit(qlo)) & (x <= F.lit(qhi)), 1))
    ).first()
    if below < k1 and below + inside >= k2:
        lo, hi = qlo, qhi
    else:
        below, inside = 0, n

    def middle(r0: Column, r1: Column) -> Column:
        return F.round((r0.cast("double") + r1.cast("double")) / 2, places).alias(name)

    while inside > slice_rows and lo != hi:
        span = float(hi) - float(lo)
        in_range = values.where((x >= F.lit(lo)) & (x <= F.lit(hi)))
        bucket = F.least(F.floor((x.cast("double") - F.lit(float(lo))) / F.lit(span) * buckets), F.lit(buckets - 1))
        hist = sorted(
            in_range.groupBy(bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi"))
            .collect()
        )
        seen, first, last, first_below = below, None, None, below
        for row in hist:
            if first is None and seen + row["n"] >= k1:
                first, first_below = row, seen
            if last is None and seen + row["n"] >= k2:
                last = row
            seen += row["n"]
        if first["b"] != last["b"]:
            gap = values.where((x >= F.lit(first["hi"])) & (x <= F.lit(last["lo"])))
            return gap.agg(middle(F.min(column), F.max(column)))
        lo, hi, below, inside = first["lo"], first["hi"], first_below, first["n"]
    picked = _rank_values(values, column, [k1, k2], below, lo, hi)
    return picked.select(middle(F.col("r0"), F.col("r1")))


# ---------------------------------------------------------------- row-wise columns


def classify_by_rules(df: DataFrame, column: str, name: str = "label", rules=None) -> DataFrame:
    """Add a label column from a rule expression (default: the parity-and-range age rules).

    ``rules`` is a function from the input column to a label column; values that
    no rule matches get null.
    """
    from tidepool.functions.columns import age_label

    rule = rules or age_label
    return df.withColumn(name, rule(F.col(column)))


def with_arithmetic(df: DataFrame, a: str, b: str) -> DataFrame:
    """Add exact 64-bit a_plus_b, a_minus_b and a_times_b columns; the job fails on overflow."""
    from tidepool.functions.columns import checked_arithmetic

    ops = checked_arithmetic(a, b)
    return df.withColumns({"a_plus_b": ops["plus"], "a_minus_b": ops["minus"], "a_times_b": ops["times"]})


def with_calendar_flags(df: DataFrame, date: str) -> DataFrame:
    """Add leap-year, Saturday and last-Saturday-of-month flags for a date column."""
    from tidepool.functions.columns import is_last_saturday, is_leap_year, is_saturday

    d = F.col(date)
    return df.withColumns({
        "is_leap_year": is_leap_year(d), "is_saturday": is_saturday(d), "is_last_saturday": is_last_saturday(d),
    })


def orphan_counts(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: a child table's rows, those without a key, and the rows and keys that no parent row has.

    Rows are counted per key before the join, so a frequent key moves as one row a task.
    """
    keys = child.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("n"))
    known = parent.select(F.col(parent_key).alias("known")).distinct()
    missing, orphan = F.col("key").isNull(), F.col("key").isNotNull() & F.col("known").isNull()

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return keys.join(known, F.col("key") == F.col("known"), "left").agg(
        rows(F.lit(True)).alias("child_rows"), rows(missing).alias("null_rows"), rows(orphan).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    )
