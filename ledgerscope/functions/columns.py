"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payment formats of the feed, in their canonical spelling.
PAYMENT_FORMATS = ["ACH", "Cheque", "Credit Card", "Wire", "Cash", "Bitcoin",
                   "Reinvestment"]

_EPOCH = _dt.datetime(1970, 1, 1)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_account(c: str | Column) -> Column:
    """Account number compared trimmed and case-insensitively, upper-cased."""
    return F.upper(F.trim(col_(c)))


def squeeze_spaces(c: str | Column) -> Column:
    """Trim and collapse inner runs of spaces to one."""
    return F.regexp_replace(F.trim(col_(c)), " +", " ")


def clean_payment_format(c: str | Column) -> Column:
    """Trimmed, spaces squeezed, and known formats in canonical spelling."""
    squeezed = squeeze_spaces(c)
    lowered = F.lower(squeezed)
    expr = squeezed
    for name in reversed(PAYMENT_FORMATS):
        expr = F.when(lowered == F.lit(name.lower()), F.lit(name)).otherwise(expr)
    return expr


def format_key(c: str | Column) -> Column:
    """Payment format for grouping: spaces squeezed and lower-cased."""
    return F.lower(squeeze_spaces(c))


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970 of a zone-free timestamp (no zone shift)."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"),
                            col_(c))


def weekday_iso(c: str | Column) -> Column:
    """Weekday with Monday = 1 and Sunday = 7."""
    return F.weekday(col_(c)) + 1


def first_digit(c: str | Column) -> Column:
    """First non-zero decimal digit of abs(x); NULL for 0 and NULL.

    Spark prints doubles in their shortest round-trip form (scientific for
    large and small magnitudes); the first digit 1-9 of that text is the
    leading significant digit, the exponent coming after it.
    """
    text = F.abs(col_(c)).cast("string")
    digit = F.regexp_extract(text, "[1-9]", 0)
    return F.when(digit == "", F.lit(None)).otherwise(digit).cast("int")


def is_multiple(c: str | Column, n: float) -> Column:
    """1 when the double is an exact multiple of n, else 0; NULL stays NULL."""
    return (F.pmod(col_(c), F.lit(float(n))) == 0).cast("tinyint")


def is_whole(c: str | Column) -> Column:
    x = col_(c)
    return x == F.floor(x)


def finite_or_null(c: str | Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    x = col_(c)
    bad = F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))
    return F.when(bad, F.lit(None).cast("double")).otherwise(x)


def is_gap(c: str | Column) -> Column:
    """True for NULL, NaN and infinities."""
    x = col_(c)
    return (x.isNull() | F.isnan(x) | (x == F.lit(float("inf")))
            | (x == F.lit(float("-inf"))))


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 (ANSI mode would raise)."""
    return F.try_divide(a, b)


def uniform_hash(seed: int | str, key: str | Column) -> Column:
    """Deterministic uniform number in [0, 1) from a seed and a key.

    Uses the first 13 hex digits of MD5(seed ':' key), so any SQL engine with
    MD5 can repeat the draw and the result ignores partitioning.
    """
    text = F.concat(F.lit(f"{seed}:"), col_(key).cast("string"))
    head = F.substring(F.md5(text), 1, 13)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(16 ** 13))
