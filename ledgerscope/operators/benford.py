"""Benford's law: leading digits of natural amounts, and senders that break it.

In amounts that arise by themselves, 1 leads far more often than 9. Invented
amounts, or amounts kept just below a limit, lead with other digits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import first_digit, norm_account
from ..sources.transfers import feed

#: Share of each leading digit from 1 to 9 under the law.
EXPECTED_SHARE = {d: math.log10(1 + 1 / d) for d in range(1, 10)}
#: Expected payments per digit from which on the test's p-value can be relied on.
ENOUGH_PER_DIGIT = 5


def benford_test(transfers: DataFrame) -> DataFrame:
    """Goodness of fit of each sender's leading digits, one row per account.

    ``chi_square`` measures how far the digits of ``amount_paid`` are from the
    law, ``p_value`` how likely natural amounts are to be at least as far.
    ``enough_payments`` is false for accounts with too few payments to judge.
    Amounts that are 0, missing or not finite have no leading digit and are left
    out, and accounts without any other amount have no row. Expects one row per
    ``txn_id``.
    """
    digits = transfers.select(norm_account("account").alias("account"),
                              first_digit("amount_paid").alias("digit")).where("digit IS NOT NULL")
    counted = digits.groupBy("account").agg(
        F.count(F.lit(1)).alias("payments"), *[F.count_if(F.col("digit") == d).alias(f"d{d}") for d in EXPECTED_SHARE])
    n = F.col("payments")
    chi_square = sum((F.col(f"d{d}") - n * share) ** 2 / (n * share) for d, share in EXPECTED_SHARE.items())
    # upper tail of chi-square with 8 degrees of freedom; this sum has no
    # subtraction, so tiny values stay precise
    half = F.col("chi_square") / 2
    p_value = F.exp(-half) * (1 + half + half ** 2 / 2 + half ** 3 / 6)
    return counted.withColumn("chi_square", chi_square).select(
        "account", "payments", "chi_square", p_value.alias("p_value"),
        (n * min(EXPECTED_SHARE.values()) >= ENOUGH_PER_DIGIT).alias("enough_payments"))


def run_benford_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return benford_test(feed(spark, data_dir))


BENFORD_TEST_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
p AS (SELECT upper(trim(account)) AS account,
  CAST(regexp_extract(CAST(abs(amount_paid) AS VARCHAR), '[1-9]') AS INT) AS digit
  FROM t WHERE amount_paid <> 0 AND isfinite(amount_paid)),
n AS (SELECT account, count(*) AS n FROM p GROUP BY 1),
d AS (SELECT account, digit, count(*) AS c FROM p GROUP BY 1, 2),
g AS (SELECT account, n, unnest(range(1, 10)) AS digit FROM n),
x AS (SELECT account, n, sum((coalesce(c, 0) - n * log10(1 + 1 / digit)) ** 2 / (n * log10(1 + 1 / digit))) AS x
  FROM g LEFT JOIN d USING (account, digit) GROUP BY 1, 2)
SELECT account, n AS payments, x AS chi_square,
  exp(-x / 2) * (1 + x / 2 + x ** 2 / 8 + x ** 3 / 48) AS p_value, n >= 110 AS enough_payments FROM x
"""
