"""Features computed from one transfer row alone.

All are narrow projections of built-in expressions: no shuffle beyond the
feed's de-duplication, and they fuse into one whole-stage-codegen span.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import first_digit, is_gap, is_multiple, norm_account, weekday_iso
from ..sources.transfers import feed

_T = "WITH t AS (SELECT DISTINCT * FROM transfers)"
_TT = "WITH t AS (SELECT DISTINCT * FROM transfers WHERE ts IS NOT NULL)"

TWO_PI = 2 * math.pi


def cyclical_time(df: DataFrame) -> DataFrame:
    """Hour (24), weekday (7, Monday = 1) and day of month (31) on the circle."""
    h = F.hour("ts")
    w = weekday_iso("ts")
    m = F.dayofmonth("ts")
    return df.withColumns({
        "hour_sin": F.sin(TWO_PI * h / 24), "hour_cos": F.cos(TWO_PI * h / 24),
        "day_of_week_sin": F.sin(TWO_PI * w / 7), "day_of_week_cos": F.cos(TWO_PI * w / 7),
        "day_of_month_sin": F.sin(TWO_PI * m / 31), "day_of_month_cos": F.cos(TWO_PI * m / 31),
    })


CYCLICAL_COLUMNS = ["hour_sin", "hour_cos", "day_of_week_sin", "day_of_week_cos",
                    "day_of_month_sin", "day_of_month_cos"]


def run_cyclical_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return cyclical_time(feed(spark, data_dir, timed=True)).select("txn_id", *CYCLICAL_COLUMNS)


CYCLICAL_TIME_SQL = _TT + """
SELECT txn_id, sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
  sin(2 * pi() * isodow(ts) / 7) AS day_of_week_sin, cos(2 * pi() * isodow(ts) / 7) AS day_of_week_cos,
  sin(2 * pi() * day(ts) / 31) AS day_of_month_sin, cos(2 * pi() * day(ts) / 31) AS day_of_month_cos
FROM t
"""


def benford_digit(df: DataFrame) -> DataFrame:
    return df.withColumn("first_digit", first_digit("amount_paid"))


def run_benford_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    return benford_digit(feed(spark, data_dir)).select("txn_id", "first_digit")


BENFORD_DIGIT_SQL = _T + """
SELECT txn_id, CAST(nullif(regexp_extract(CAST(abs(amount_paid) AS VARCHAR), '[1-9]', 0), '') AS INT) AS first_digit
FROM t
"""


def round_flags(df: DataFrame) -> DataFrame:
    """Exact multiples of 100, 1,000 and 500 on the double amount."""
    return df.withColumns({
        "is_round_100": is_multiple("amount_paid", 100),
        "is_round_1000": is_multiple("amount_paid", 1000),
        "is_multiple_100": is_multiple("amount_paid", 100),
        "is_multiple_500": is_multiple("amount_paid", 500),
    })


def run_round_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_flags(feed(spark, data_dir)).select(
        "txn_id", "is_round_100", "is_round_1000", "is_multiple_100", "is_multiple_500")


ROUND_FLAGS_SQL = _T + """
SELECT txn_id, CAST(amount_paid % 100 = 0 AS TINYINT) AS is_round_100,
  CAST(amount_paid % 1000 = 0 AS TINYINT) AS is_round_1000,
  CAST(amount_paid % 100 = 0 AS TINYINT) AS is_multiple_100,
  CAST(amount_paid % 500 = 0 AS TINYINT) AS is_multiple_500
FROM t
"""


def calendar_parts(df: DataFrame, end_of_day_hour: int = 17) -> DataFrame:
    dow = weekday_iso("ts")
    return df.withColumns({
        "hour_of_day": F.hour("ts"),
        "is_end_of_day_txn": (F.hour("ts") >= end_of_day_hour).cast("tinyint"),
        "day_of_week": dow,
        "is_weekend": (dow > 5).cast("tinyint"),
    })


def run_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_parts(feed(spark, data_dir, timed=True)).select(
        "txn_id", "hour_of_day", "is_end_of_day_txn", "day_of_week", "is_weekend")


CALENDAR_PARTS_SQL = _TT + """
SELECT txn_id, CAST(hour(ts) AS INT) AS hour_of_day, CAST(hour(ts) >= 17 AS TINYINT) AS is_end_of_day_txn,
  CAST(isodow(ts) AS INT) AS day_of_week, CAST(isodow(ts) > 5 AS TINYINT) AS is_weekend
FROM t
"""


def pair_keys(df: DataFrame) -> DataFrame:
    """Directed and undirected sender|receiver keys (upper-cased, trimmed).

    The undirected key puts the smaller account first, so A->B and B->A
    share it. Both keys are NULL when either side is NULL.
    """
    a, b = norm_account("account"), norm_account("counterparty")
    both = a.isNotNull() & b.isNotNull()
    return df.withColumns({
        "account_pair_directed": F.concat(a, F.lit("|"), b),
        "account_pair_undirected": F.when(
            both, F.concat(F.least(a, b), F.lit("|"), F.greatest(a, b))),
    })


def run_pair_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_keys(feed(spark, data_dir)).select(
        "txn_id", "account_pair_directed", "account_pair_undirected")


PAIR_KEYS_SQL = _T + """,
n AS (SELECT txn_id, upper(trim(account)) AS a, upper(trim(counterparty)) AS b FROM t)
SELECT txn_id, a || '|' || b AS account_pair_directed,
  CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN least(a, b) || '|' || greatest(a, b) END AS account_pair_undirected
FROM n
"""


def hash_pii(df: DataFrame, column: str = "account") -> DataFrame:
    """Add ``<column>_hashed``: a seed-42 64-bit xxHash as decimal text."""
    return df.withColumn(f"{column}_hashed", F.xxhash64(column).cast("string"))


def run_hash_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    return hash_pii(feed(spark, data_dir)).select("txn_id", "account", "account_hashed")


DEFAULT_SALT = "ledgerscope"


def hash_pii_salted(df: DataFrame, salt: str = DEFAULT_SALT,
                    columns=("account", "counterparty"), drop_raw: bool = True) -> DataFrame:
    """Replace identifiers with lower-case hex SHA-256 of value + salt.

    Equal text gives equal digests, so sender/receiver pairs and groups
    survive; NULL stays NULL.
    """
    out = df.withColumns({f"{c}_hashed": F.sha2(F.concat(F.col(c), F.lit(salt)), 256)
                          for c in columns})
    return out.drop(*columns) if drop_raw else out


def run_hash_pii_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    return hash_pii_salted(feed(spark, data_dir)).select(
        "txn_id", "account_hashed", "counterparty_hashed")


HASH_PII_SALTED_SQL = _T + f"""
SELECT txn_id, sha256(account || '{DEFAULT_SALT}') AS account_hashed,
  sha256(counterparty || '{DEFAULT_SALT}') AS counterparty_hashed FROM t
"""


SENTINEL = -999.0


def sentinel_fill(df: DataFrame, columns=("amount_paid", "amount_received"),
                  value: float = SENTINEL) -> DataFrame:
    """NULL, NaN and infinities become the sentinel."""
    return df.withColumns({c: F.when(is_gap(c), F.lit(value)).otherwise(F.col(c))
                           for c in columns})


def run_sentinel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentinel_fill(feed(spark, data_dir)).select("txn_id", "amount_paid",
                                                       "amount_received")


SENTINEL_FILL_SQL = _T + """
SELECT txn_id,
  CASE WHEN amount_paid IS NULL OR isnan(amount_paid) OR isinf(amount_paid) THEN -999 ELSE amount_paid END AS amount_paid,
  CASE WHEN amount_received IS NULL OR isnan(amount_received) OR isinf(amount_received) THEN -999 ELSE amount_received END AS amount_received
FROM t
"""
