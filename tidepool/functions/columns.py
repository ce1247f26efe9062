"""Column expressions built only from Spark's built-in functions.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# The six charge columns of a trip; revenue adds total_amount on top of them.
TRIP_CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
)
REVENUE_COLUMNS = TRIP_CHARGE_COLUMNS + ("total_amount",)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_columns(columns: Sequence[str | Column]) -> Column:
    """Row-wise sum; null as soon as any term is null."""
    terms = [col_of(c) for c in columns]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def revenue(columns: Sequence[str | Column] = REVENUE_COLUMNS) -> Column:
    """Trip revenue: the six charges plus total_amount, so the total counts twice.

    Callers that want a different definition pass their own components.
    """
    return sum_columns(columns)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_text(ts: str | Column, session_time_zone: str) -> Column:
    """UTC text 'yyyy-MM-dd HH:mm:ss', followed by six fraction digits only when the fraction is non-zero."""
    shifted = F.from_utc_timestamp(F.to_utc_timestamp(col_of(ts), session_time_zone), "UTC")
    base = F.date_format(shifted, "yyyy-MM-dd HH:mm:ss")
    fraction = F.date_format(shifted, "SSSSSS")
    return F.when(fraction == "000000", base).otherwise(F.concat(base, F.lit("."), fraction))


def floor_mean(c: str | Column) -> Column:
    """Floor of the mean of non-null integers, exact for 64-bit sums (aggregate expression).

    The sum is kept as a 38-digit decimal and divided with integer arithmetic, so no
    floating-point rounding can push the mean across an integer boundary.
    """
    value = col_of(c).cast("decimal(38,0)")
    total = F.sum(value)
    n = F.count(value).cast("decimal(38,0)")
    whole = (total - F.pmod(total, n)) / n
    return F.when(n > 0, whole.cast("bigint"))


def checked_arithmetic(a: str | Column, b: str | Column) -> dict[str, Column]:
    """Exact 64-bit sum, difference and product that fail the job on overflow.

    Uses the ``try_`` forms plus an explicit error, so the result does not depend
    on whether ANSI mode is on.
    """
    x, y = col_of(a).cast("bigint"), col_of(b).cast("bigint")
    both = x.isNotNull() & y.isNotNull()

    def guarded(result: Column, what: str) -> Column:
        return F.when(both & result.isNull(), F.raise_error(F.lit(f"64-bit overflow in {what}"))).otherwise(result)

    return {
        "plus": guarded(F.try_add(x, y), "a + b").cast("bigint"),
        "minus": guarded(F.try_subtract(x, y), "a - b").cast("bigint"),
        "times": guarded(F.try_multiply(x, y), "a * b").cast("bigint"),
    }


@lru_cache(maxsize=1)
def _script_digits() -> tuple[str, str]:
    """Every non-ASCII decimal digit (Unicode category Nd) and its ASCII value, from the Unicode tables."""
    source, target = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


def script_digits(text: str | Column) -> Column:
    """Optional sign and digits of an integer written in digits of any script, as ASCII text; null for other text.

    White space around it is dropped, and so are leading zeros.
    """
    digits = F.regexp_extract(col_of(text), r"(?U)^\s*([+-]?\d+)\s*$", 1)
    source, target = _script_digits()
    return F.when(digits != "", F.regexp_replace(F.translate(digits, source, target), r"^([+-]?)0+(?=\d)", "$1"))


def parse_script_integer(text: str | Column) -> Column:
    """BIGINT from an integer written in digits of any script; null for other text and for numbers out of range."""
    return script_digits(text).try_cast("bigint")


def parse_ascii_long(text: str | Column) -> Column:
    """BIGINT from text that is, after trimming spaces, an optional sign and ASCII digits; else null."""
    t = F.trim(col_of(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def parse_ascii_double(text: str | Column) -> Column:
    """DOUBLE from text that is, after trimming spaces, an optional sign, ASCII digits and an optional fraction."""
    t = F.trim(col_of(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), t.try_cast("double"))


def floor_divide(a: str | Column, b: str | Column) -> Column:
    """Floor division of integers (rounds toward minus infinity); null when b is 0 or null.

    Works on 38-digit decimals so the quotient is exact, then returns BIGINT, or null for a quotient out of range.
    """
    x = col_of(a).cast("decimal(38,0)")
    y = col_of(b).cast("decimal(38,0)")
    remainder = x % y
    truncated = (x - remainder) / y
    adjust = F.when((remainder != 0) & ((x < 0) != (y < 0)), 1).otherwise(0)
    return F.when(y != 0, (truncated - adjust).try_cast("bigint"))


def capitalize_words(name: str | Column) -> Column:
    """Upper-case each letter at the start or right after a space; keep every other character.

    Unlike ``initcap`` it leaves the rest of each word alone, keeps repeated and
    edge spaces, and applies the full upper-case mapping ('ß' becomes 'SS').
    """

    def cap(word: Column) -> Column:
        head = F.substring(word, 1, 1)
        rest = word.substr(F.lit(2), F.lit(1 << 30))
        return F.concat(F.when(head.rlike(r"^\p{L}$"), F.upper(head)).otherwise(head), rest)

    return F.array_join(F.transform(F.split(col_of(name), " ", -1), cap), " ")


def age_label(age: str | Column) -> Column:
    """'Weird' for odd ages and even ages 6..20, 'Not Weird' for even 2..5 and above 20, else null."""
    a = col_of(age)
    return (
        F.when(a % 2 != 0, "Weird")
        .when(a.between(2, 5), "Not Weird")
        .when(a.between(6, 20), "Weird")
        .when(a > 20, "Not Weird")
    )


def is_leap_year(d: str | Column) -> Column:
    y = F.year(col_of(d))
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def is_saturday(d: str | Column) -> Column:
    return F.dayofweek(col_of(d)) == 7


def is_last_saturday(d: str | Column) -> Column:
    """A Saturday whose date one week later lies in another month."""
    day = col_of(d)
    return is_saturday(day) & (F.month(F.date_add(day, 7)) != F.month(day))


def row_fingerprint(columns: Sequence[str | Column]) -> Column:
    """Order-sensitive SHA-256 of a row's values.

    Each value is written with a presence tag and its length, so a null, an empty
    string and the text 'NULL' differ, and swapping values between columns changes
    the hash.
    """
    parts = []
    for c in columns:
        text = col_of(c).cast("string")
        parts.append(F.coalesce(F.concat(F.lit("v"), F.length(text).cast("string"), F.lit(":"), text), F.lit("n")))
    return F.sha2(F.concat_ws("|", *parts), 256)


WHITESPACE = r"[ \t\n\r\f\x0B]"


def words(text: str | Column) -> Column:
    """Array of maximal runs of characters other than space, tab, LF, CR, FF and VT."""
    stripped = F.regexp_replace(col_of(text), rf"^{WHITESPACE}+", "")
    return F.filter(F.split(stripped, rf"{WHITESPACE}+", -1), lambda w: w != "")


def wrap_lines(text: str | Column, width: int = 80) -> Column:
    """Greedy word wrap into lines of at most ``width`` code points, as an array.

    White-space runs collapse to one space; a word longer than the width starts a
    new line and is cut every ``width`` characters.
    """
    if width < 1:
        raise ValueError("width must be positive")
    collapsed = F.trim(F.regexp_replace(col_of(text), rf"{WHITESPACE}+", " "))
    if width == 1:
        pattern = r"\S"
    else:
        pattern = rf"(?s)\S(?:.{{0,{width - 2}}}\S)?(?= |\z)|\S{{{width}}}"
    return F.regexp_extract_all(collapsed, F.lit(pattern), 0)


def code_points(text: str | Column) -> Column:
    """Array of the Unicode code points of a string, as one-character strings."""
    return F.regexp_extract_all(col_of(text), F.lit("(?s)."), 0)


def chunk_distinct(text: str | Column, k: int) -> Column:
    """Chunks of ``k`` code points, each keeping only first occurrences of its characters.

    Empty or null text gives an empty array or null.
    """
    chars = code_points(text)
    n = F.size(chars)
    n_chunks = F.ceil(n / F.lit(k)).cast("int")
    starts = F.sequence(F.lit(0), n_chunks - 1)
    chunks = F.transform(starts, lambda i: F.array_join(F.array_distinct(F.slice(chars, i * k + 1, F.lit(k))), ""))
    return F.when(n > 0, chunks).otherwise(F.array().cast("array<string>"))


def json_long_field(text: str | Column, field: str) -> Column:
    """Integer field of a JSON object held as text; null when absent or not an integer."""
    return F.from_json(col_of(text), f"`{field}` BIGINT", {"mode": "PERMISSIVE"})[field]


def safe_floor_divide(dividend_text: str | Column, divisor_text: str | Column) -> tuple[Column, Column]:
    """Floor quotient and per-row error code of two integer texts.

    The error is 'parse_error' when either text is not an integer (see
    :func:`script_digits`), else 'zero_divisor' for a zero divisor, else
    null; the quotient is null on error, and where it doesn't fit BIGINT or a
    text has more than 38 digits. Rows never fail the job.
    """
    a = script_digits(dividend_text).try_cast("decimal(38,0)")
    b = script_digits(divisor_text).try_cast("decimal(38,0)")
    parsed = script_digits(dividend_text).isNotNull() & script_digits(divisor_text).isNotNull()
    error = F.when(~parsed, F.lit("parse_error")).when(b == 0, F.lit("zero_divisor"))
    quotient = F.when(error.isNull(), floor_divide(a, b))
    return quotient, error
