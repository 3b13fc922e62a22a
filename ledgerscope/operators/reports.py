"""Investigative reports over the transfer feed.

Each report is a grouped aggregate: Spark computes partial aggregates on the
map side, so a sender or receiver holding a large share of the rows costs one
partial row per task, not a skewed reduce. Reports that rank take the top
rows with ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by a single merge of ``k`` rows per partition.

Account numbers in reports compare trimmed and case-insensitively and print
upper-cased; bank ids compare as exact text (``010`` is not ``10``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import format_key, is_whole, norm_account
from ..functions.quantiles import exact_quantiles
from ..sources.transfers import feed

_T = "WITH t AS (SELECT DISTINCT * FROM transfers)"


def _fraud_count() -> F.Column:
    return F.count_if(F.col("is_laundering") == 1)


# --------------------------------------------------------------------------

def describe_table(transfers: DataFrame,
                   columns=("amount_received", "amount_paid", "is_laundering")) -> DataFrame:
    """Count, NULL count, mean, sample std, min, exact median and max per column."""
    parts = []
    for c in columns:
        x = F.col(c).cast("double")
        parts.append(transfers.agg(
            F.lit(c).alias("column_name"),
            F.count(x).alias("n"),
            F.count_if(x.isNull()).alias("null_count"),
            F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
            F.min(x).alias("min"), F.max(x).alias("max")))
    stats = reduce(DataFrame.unionByName, parts)
    long = reduce(DataFrame.unionByName, [
        transfers.select(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns])
    med = exact_quantiles(long, "value", [0.5], ["column_name"], names=["median"]).drop("n")
    return (stats.join(med, "column_name", "left")
            .select("column_name", "n", "null_count", "mean", "stddev", "min",
                    "median", "max"))


def run_describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_table(feed(spark, data_dir))


DESCRIBE_TABLE_SQL = _T + """,
l AS (SELECT 'amount_received' AS column_name, amount_received AS v FROM t
  UNION ALL SELECT 'amount_paid', amount_paid FROM t
  UNION ALL SELECT 'is_laundering', CAST(is_laundering AS DOUBLE) FROM t)
SELECT column_name, count(v) AS n, count(*) FILTER (WHERE v IS NULL) AS null_count,
  avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, median(v) AS median, max(v) AS max
FROM l GROUP BY column_name
"""


def distinct_parties(transfers: DataFrame) -> DataFrame:
    return transfers.agg(
        F.count_distinct(norm_account("account")).alias("unique_senders"),
        F.count_distinct(norm_account("counterparty")).alias("unique_counters"))


def run_distinct_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_parties(feed(spark, data_dir))


DISTINCT_PARTIES_SQL = _T + """
SELECT count(DISTINCT upper(trim(account))) AS unique_senders,
  count(DISTINCT upper(trim(counterparty))) AS unique_counters FROM t
"""


def class_distribution(transfers: DataFrame) -> DataFrame:
    counts = transfers.groupBy("is_laundering").agg(F.count(F.lit(1)).alias("n"))
    # the window spans the few label rows of the aggregate, never the feed
    everything = Window.partitionBy(F.lit(0))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(everything))


def run_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_distribution(feed(spark, data_dir))


CLASS_DISTRIBUTION_SQL = _T + """
SELECT is_laundering, count(*) AS n, count(*) / (SELECT count(*) FROM t) AS share
FROM t GROUP BY is_laundering
"""


def time_coverage(transfers: DataFrame) -> DataFrame:
    agg = transfers.agg(F.min("ts").alias("start_date"), F.max("ts").alias("end_date"))
    return agg.withColumn("duration_seconds",
                          F.timestamp_diff("SECOND", "start_date", "end_date").cast("bigint"))


def run_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_coverage(feed(spark, data_dir))


TIME_COVERAGE_SQL = _T + """
SELECT min(ts) AS start_date, max(ts) AS end_date,
  CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000) AS BIGINT) AS duration_seconds FROM t
"""


def hourly_risk(transfers: DataFrame) -> DataFrame:
    return (transfers.where(F.col("ts").isNotNull())
            .groupBy(F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("total_txns"), _fraud_count().alias("fraud_txns"))
            .withColumn("fraud_rate_percent",
                        100.0 * F.col("fraud_txns") / F.col("total_txns")))


def run_hourly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_risk(feed(spark, data_dir))


HOURLY_RISK_SQL = _T + """
SELECT CAST(hour(ts) AS INT) AS hour, count(*) AS total_txns,
  count(*) FILTER (WHERE is_laundering = 1) AS fraud_txns,
  100.0 * count(*) FILTER (WHERE is_laundering = 1) / count(*) AS fraud_rate_percent
FROM t WHERE ts IS NOT NULL GROUP BY 1
"""


def riskiest_hour(hourly: DataFrame) -> DataFrame:
    """The hour with the highest non-zero rate (smallest on ties) and its
    multiple of hour 0's rate."""
    agg = hourly.agg(
        F.max_by("hour", F.struct("fraud_rate_percent", -F.col("hour"))).alias("hour"),
        F.max("fraud_rate_percent").alias("fraud_rate_percent"),
        F.max(F.when(F.col("hour") == 0, F.col("fraud_rate_percent"))).alias("_h0"))
    return (agg.where(F.col("fraud_rate_percent") > 0)
            .select(F.col("hour").cast("int").alias("hour"), "fraud_rate_percent",
                    F.when(F.col("_h0") > 0, F.col("fraud_rate_percent") / F.col("_h0"))
                    .alias("ratio_to_hour0")))


def run_riskiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return riskiest_hour(hourly_risk(feed(spark, data_dir)))


RISKIEST_HOUR_SQL = _T + """,
h AS (SELECT CAST(hour(ts) AS INT) AS hour,
  100.0 * count(*) FILTER (WHERE is_laundering = 1) / count(*) AS r
  FROM t WHERE ts IS NOT NULL GROUP BY 1),
b AS (SELECT hour, r FROM h ORDER BY r DESC, hour LIMIT 1)
SELECT hour, r AS fraud_rate_percent,
  CASE WHEN (SELECT r FROM h WHERE hour = 0) > 0 THEN r / (SELECT r FROM h WHERE hour = 0) END AS ratio_to_hour0
FROM b WHERE r > 0
"""


def amount_stats_by_label(transfers: DataFrame,
                          columns=("amount_paid", "amount_received")) -> DataFrame:
    long = reduce(DataFrame.unionByName, [
        transfers.select("is_laundering", F.lit(c).alias("column_name"),
                         F.col(c).cast("double").alias("v")) for c in columns])
    stats = long.groupBy("is_laundering", "column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    med = exact_quantiles(long, "v", [0.5], ["is_laundering", "column_name"],
                          names=["median"]).drop("n")
    return (stats.join(med, ["is_laundering", "column_name"], "left")
            .select("is_laundering", "column_name", "n", "mean", "median", "std",
                    "min", "max"))


def run_amount_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_stats_by_label(feed(spark, data_dir))


AMOUNT_STATS_BY_LABEL_SQL = _T + """,
l AS (SELECT is_laundering, 'amount_paid' AS column_name, amount_paid AS v FROM t
  UNION ALL SELECT is_laundering, 'amount_received', amount_received FROM t)
SELECT is_laundering, column_name, count(v) AS n, avg(v) AS mean, median(v) AS median,
  stddev_samp(v) AS std, min(v) AS min, max(v) AS max
FROM l GROUP BY is_laundering, column_name
"""


# --------------------------------------------------------------------------
# parties

def fan_in(transfers: DataFrame, min_senders: int = 20, min_total: float = 10000,
           top: int = 20) -> DataFrame:
    """Receivers collecting from many distinct senders with large totals."""
    return (transfers.where(F.col("counterparty").isNotNull())
            .groupBy(norm_account("counterparty").alias("counterparty"))
            .agg(F.count_distinct(norm_account("account")).alias("unique_sender_count"),
                 F.sum("amount_received").alias("total_received_amount"),
                 F.max("is_laundering").alias("is_laundering"))
            .where((F.col("unique_sender_count") > min_senders)
                   & (F.col("total_received_amount") > min_total))
            .orderBy(F.desc("unique_sender_count"), "counterparty").limit(top))


def run_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return fan_in(feed(spark, data_dir))


FAN_IN_SQL = _T + """
SELECT upper(trim(counterparty)) AS counterparty,
  count(DISTINCT upper(trim(account))) AS unique_sender_count,
  sum(amount_received) AS total_received_amount, max(is_laundering) AS is_laundering
FROM t WHERE counterparty IS NOT NULL GROUP BY 1
HAVING count(DISTINCT upper(trim(account))) > 20 AND sum(amount_received) > 10000
ORDER BY unique_sender_count DESC, counterparty LIMIT 20
"""


def fan_out(transfers: DataFrame, min_receivers: int = 50, min_total: float = 10000,
            top: int = 20) -> DataFrame:
    """Senders paying many distinct receivers with large totals."""
    return (transfers.groupBy(norm_account("account").alias("account"))
            .agg(F.count_distinct(norm_account("counterparty")).alias("unique_receiver_count"),
                 F.sum("amount_paid").alias("total_paid_amount"),
                 F.max("is_laundering").alias("is_laundering"))
            .where((F.col("unique_receiver_count") > min_receivers)
                   & (F.col("total_paid_amount") > min_total))
            .orderBy(F.desc("unique_receiver_count"), "account").limit(top))


def run_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return fan_out(feed(spark, data_dir))


FAN_OUT_SQL = _T + """
SELECT upper(trim(account)) AS account,
  count(DISTINCT upper(trim(counterparty))) AS unique_receiver_count,
  sum(amount_paid) AS total_paid_amount, max(is_laundering) AS is_laundering
FROM t GROUP BY 1
HAVING count(DISTINCT upper(trim(counterparty))) > 50 AND sum(amount_paid) > 10000
ORDER BY unique_receiver_count DESC, account LIMIT 20
"""


def currency_risk(transfers: DataFrame, min_rows: int = 100) -> DataFrame:
    return (transfers.groupBy("payment_currency")
            .agg(F.count(F.lit(1)).alias("total"), _fraud_count().alias("frauds"))
            .where(F.col("total") > min_rows)
            .withColumn("fraud_rate_percent", 100.0 * F.col("frauds") / F.col("total")))


def run_currency_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return currency_risk(feed(spark, data_dir))


CURRENCY_RISK_SQL = _T + """
SELECT payment_currency, count(*) AS total, count(*) FILTER (WHERE is_laundering = 1) AS frauds,
  100.0 * count(*) FILTER (WHERE is_laundering = 1) / count(*) AS fraud_rate_percent
FROM t GROUP BY 1 HAVING count(*) > 100
"""


def format_risk(transfers: DataFrame, min_rows: int = 50) -> DataFrame:
    return (transfers.where(F.col("payment_format").isNotNull())
            .groupBy(format_key("payment_format").alias("payment_format"))
            .agg(F.count(F.lit(1)).alias("total"), _fraud_count().alias("frauds"))
            .where(F.col("total") > min_rows)
            .withColumn("fraud_rate_percent", 100.0 * F.col("frauds") / F.col("total")))


def run_format_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_risk(feed(spark, data_dir))


FORMAT_RISK_SQL = _T + """
SELECT lower(regexp_replace(trim(payment_format), ' +', ' ', 'g')) AS payment_format,
  count(*) AS total, count(*) FILTER (WHERE is_laundering = 1) AS frauds,
  100.0 * count(*) FILTER (WHERE is_laundering = 1) / count(*) AS fraud_rate_percent
FROM t WHERE payment_format IS NOT NULL GROUP BY 1 HAVING count(*) > 50
"""


def multi_format_accounts(transfers: DataFrame, min_formats: int = 5,
                          top: int = 20) -> DataFrame:
    return (transfers.groupBy(norm_account("account").alias("account"))
            .agg(F.count_distinct(format_key("payment_format")).alias("unique_formats_used"),
                 F.max("is_laundering").alias("is_laundering"))
            .where(F.col("unique_formats_used") >= min_formats)
            .orderBy(F.desc("unique_formats_used"), "account").limit(top))


def run_multi_format_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_format_accounts(feed(spark, data_dir))


MULTI_FORMAT_ACCOUNTS_SQL = _T + """
SELECT upper(trim(account)) AS account,
  count(DISTINCT lower(regexp_replace(trim(payment_format), ' +', ' ', 'g'))) AS unique_formats_used,
  max(is_laundering) AS is_laundering
FROM t GROUP BY 1 HAVING unique_formats_used >= 5
ORDER BY unique_formats_used DESC, account LIMIT 20
"""


# --------------------------------------------------------------------------
# bank corridors

def corridor_totals(transfers: DataFrame) -> DataFrame:
    """Per (from_bank, to_bank): counts, volumes and laundering shares."""
    paid = F.col("amount_paid")
    agg = (transfers.where(F.col("to_bank").isNotNull())
           .groupBy("from_bank", "to_bank")
           .agg(F.count(F.lit(1)).alias("txn_count"), F.sum(paid).alias("total_volume"),
                _fraud_count().alias("fraud_count"),
                F.sum(F.when(F.col("is_laundering") == 1, paid).otherwise(0.0))
                .alias("laundered_volume")))
    return agg.withColumns({
        "txn_fraud_rate": F.col("fraud_count") / F.col("txn_count"),
        "volume_fraud_rate": F.try_divide(F.col("laundered_volume"), F.col("total_volume")),
    })


def corridor_flows(transfers: DataFrame, top: int = 20) -> DataFrame:
    return (corridor_totals(transfers).where(F.col("total_volume") > 0)
            .orderBy(F.desc("laundered_volume"), "from_bank", "to_bank").limit(top))


def run_corridor_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return corridor_flows(feed(spark, data_dir))


_CORRIDORS = _T + """,
c AS (SELECT from_bank, to_bank, count(*) AS txn_count, sum(amount_paid) AS total_volume,
  count(*) FILTER (WHERE is_laundering = 1) AS fraud_count,
  sum(CASE WHEN is_laundering = 1 THEN amount_paid ELSE 0 END) AS laundered_volume
  FROM t WHERE to_bank IS NOT NULL GROUP BY 1, 2)
"""

CORRIDOR_FLOWS_SQL = _CORRIDORS + """
SELECT from_bank, to_bank, txn_count, total_volume, fraud_count, laundered_volume,
  fraud_count / txn_count AS txn_fraud_rate, laundered_volume / total_volume AS volume_fraud_rate
FROM c WHERE total_volume > 0
ORDER BY laundered_volume DESC, from_bank, to_bank LIMIT 20
"""


def top_corridors_by_rate(transfers: DataFrame, top: int = 20) -> DataFrame:
    return (corridor_totals(transfers)
            .where((F.col("total_volume") > 0) & (F.col("fraud_count") > 0))
            .orderBy(F.desc("txn_fraud_rate"), F.desc("txn_count"), "from_bank", "to_bank")
            .limit(top)
            .select("from_bank", "to_bank", "txn_count", "fraud_count", "txn_fraud_rate"))


def run_top_corridors_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_corridors_by_rate(feed(spark, data_dir))


TOP_CORRIDORS_BY_RATE_SQL = _CORRIDORS + """
SELECT from_bank, to_bank, txn_count, fraud_count, fraud_count / txn_count AS txn_fraud_rate
FROM c WHERE total_volume > 0 AND fraud_count > 0
ORDER BY txn_fraud_rate DESC, txn_count DESC, from_bank, to_bank LIMIT 20
"""


# --------------------------------------------------------------------------
# sender activity

def high_velocity_accounts(transfers: DataFrame, min_per_day: float = 50,
                           top: int = 20) -> DataFrame:
    return (transfers.where(F.col("ts").isNotNull())
            .groupBy(norm_account("account").alias("account"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count_distinct(F.to_date("ts")).alias("active_days"))
            .withColumn("avg_txns_per_day", F.col("txn_count") / F.col("active_days"))
            .where(F.col("avg_txns_per_day") > min_per_day)
            .orderBy(F.desc("avg_txns_per_day"), "account").limit(top))


def run_high_velocity_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_velocity_accounts(feed(spark, data_dir))


HIGH_VELOCITY_ACCOUNTS_SQL = _T + """
SELECT upper(trim(account)) AS account, count(*) AS txn_count,
  count(DISTINCT CAST(ts AS DATE)) AS active_days,
  count(*) / count(DISTINCT CAST(ts AS DATE)) AS avg_txns_per_day
FROM t WHERE ts IS NOT NULL GROUP BY 1 HAVING avg_txns_per_day > 50
ORDER BY avg_txns_per_day DESC, account LIMIT 20
"""


def round_number_suspects(transfers: DataFrame, min_rows: int = 50,
                          min_ratio: float = 0.8) -> DataFrame:
    return (transfers.groupBy(norm_account("account").alias("account"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count_if(is_whole("amount_paid")).alias("round_txns"))
            .withColumn("round_txns_ratio", F.col("round_txns") / F.col("txn_count"))
            .where((F.col("txn_count") > min_rows) & (F.col("round_txns_ratio") > min_ratio))
            .orderBy(F.desc("round_txns_ratio"), "account"))


def run_round_number_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_number_suspects(feed(spark, data_dir))


ROUND_NUMBER_SUSPECTS_SQL = _T + """
SELECT upper(trim(account)) AS account, count(*) AS txn_count,
  count(*) FILTER (WHERE amount_paid = floor(amount_paid)) AS round_txns,
  count(*) FILTER (WHERE amount_paid = floor(amount_paid)) / count(*) AS round_txns_ratio
FROM t GROUP BY 1 HAVING count(*) > 50 AND round_txns_ratio > 0.8
ORDER BY round_txns_ratio DESC, account
"""
