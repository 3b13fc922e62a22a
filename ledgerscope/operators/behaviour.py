"""Per-transfer behavioural features over the sender's history.

Each operator takes rows laid out by :func:`history.prepare_rows` (blocks of
a history with context rows, safe for histories of any size) or by
:func:`history.prepare` (one task per history) and adds columns; window sizes
are keyword parameters whose defaults are the feature definitions.
Whole-history totals are grouped aggregates in the block layout, and
time-frame features run through :mod:`time_sums` in either layout. Row frames count rows,
not time, even where a column name says ``_24h`` or ``_28d``: the names are
kept because downstream models know the features by them.

Each ``run_*`` function is the corresponding job over a folder of tables; the
``*_SQL`` constants state the same result in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import epoch_micros, is_multiple, norm_account
from ..sources.transfers import feed, read_transfers
from . import history as H
from .history import OWNER, SENDER, TS_US, full, last_stat, prior, prior_stat
from .time_sums import trailing_stats_at_previous, trailing_sums_at_previous

EPS = 1e-6


def _rows(spark: SparkSession, data_dir: str, normalize: bool = True,
          **layout) -> DataFrame:
    """Timed feed rows in the size-safe layout for row-frame features
    (:func:`history.prepare_rows`; ``layout`` sets its key, look-back and
    look-ahead)."""
    rows = read_transfers(spark, data_dir).where(F.col("ts").isNotNull())
    return H.prepare_rows(rows, layout.pop("key", "account"), normalize, **layout)


def _timed(spark: SparkSession, data_dir: str, normalize: bool = True) -> DataFrame:
    """Timed, de-duplicated feed rows with the history key ``_owner`` and
    ``_ts_us``, in no particular partitioning (for time-frame sums, which
    never exchange on the account alone)."""
    key = norm_account("account") if normalize else F.col("account")
    return (feed(spark, data_dir, timed=True)
            .withColumn(OWNER, key).withColumn(TS_US, epoch_micros("ts")))


# --------------------------------------------------------------------------
# outlier transfers (the flagship report)

def amount_deviation(df: DataFrame, n: int = 20) -> DataFrame:
    """Mean of the sender's previous ``n`` payments and the payment's
    relative deviation from it; NULL until ``n`` previous rows exist."""
    frame = prior(n)
    mean = full(F.avg("amount_paid"), "amount_paid", frame, n)
    return (df.withColumn(f"mean_amount_paid_{n}", mean)
              .withColumn("amount_deviation_from_avg",
                          F.try_divide(F.col("amount_paid") - F.col(f"mean_amount_paid_{n}"),
                                       F.col(f"mean_amount_paid_{n}") + 1)))


def outlier_transfers(transfers: DataFrame, n: int = 20, top: int = 100) -> DataFrame:
    """The ``top`` transfers most above the mean of the sender's previous
    ``n`` payments (ties by smaller ``txn_id``)."""
    rows = H.prepare_rows(transfers.where(F.col("ts").isNotNull()), "account",
                          normalize=False, lookback=n)
    df = H.finish_rows(amount_deviation(rows, n))
    return (df.where(F.col(f"mean_amount_paid_{n}").isNotNull())
              .orderBy(F.desc("amount_deviation_from_avg"), "txn_id")
              .limit(top)
              .select("txn_id", "account", "amount_paid", f"mean_amount_paid_{n}",
                      "amount_deviation_from_avg"))


def run_outlier_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlier_transfers(read_transfers(spark, data_dir))


_T = "WITH t AS (SELECT DISTINCT * FROM transfers WHERE ts IS NOT NULL)"

OUTLIER_TRANSFERS_SQL = _T + """,
w AS (SELECT txn_id, account, amount_paid,
  CASE WHEN count(amount_paid) OVER p >= 20 THEN avg(amount_paid) OVER p END AS m
  FROM t WINDOW p AS (PARTITION BY account ORDER BY ts, txn_id
                      ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT txn_id, account, amount_paid, m AS mean_amount_paid_20,
  (amount_paid - m) / (m + 1) AS amount_deviation_from_avg
FROM w WHERE m IS NOT NULL
ORDER BY amount_deviation_from_avg DESC, txn_id LIMIT 100
"""


# --------------------------------------------------------------------------
# lifecycle

DAY_US = 86_400_000_000


def account_lifecycle(df: DataFrame) -> DataFrame:
    """First activity, tenure, rank in the history and days since the last
    transfer (whole days).

    In the block layout a row's rank also counts the rows before its block."""
    if H.is_block_layout(df):
        df = H.owner_totals(df, {"account_first_txn": F.min("ts"), "_first_us": F.min(TS_US)})
        first_us = F.col("_first_us")
    else:
        w_all = H.whole()
        df = df.withColumn("account_first_txn", F.min("ts").over(w_all))
        first_us = F.min(TS_US).over(w_all)
    rank = F.row_number().over(H.history())
    if H.FIRST in df.columns:
        rank = rank + F.col(H.FIRST)
    prev_us = F.lag(TS_US, 1).over(H.history())
    df = (df.withColumn("account_tenure_days",
                        F.floor((F.col(TS_US) - first_us) / DAY_US).cast("bigint"))
            .withColumn("txn_rank_in_account_history", rank.cast("bigint"))
            .withColumn("days_since_last_txn",
                        F.coalesce(F.floor((F.col(TS_US) - prev_us) / DAY_US),
                                   F.lit(0)).cast("bigint"))
            .withColumn("has_7d_history",
                        (F.col("account_tenure_days") >= 7).cast("tinyint"))
            .withColumn("has_28d_history",
                        (F.col("account_tenure_days") >= 28).cast("tinyint")))
    return df.drop("_first_us") if "_first_us" in df.columns else df


def run_account_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    df = H.finish_rows(account_lifecycle(_rows(spark, data_dir, normalize=False,
                                               lookback=1)))
    return df.select("txn_id", "account", "account_first_txn", "account_tenure_days",
                     "txn_rank_in_account_history", "days_since_last_txn",
                     "has_7d_history", "has_28d_history")


ACCOUNT_LIFECYCLE_SQL = _T + """,
h AS (SELECT *, epoch_us(ts) AS us FROM t)
SELECT txn_id, account, min(ts) OVER a AS account_first_txn,
  CAST(floor((us - min(us) OVER a) / 86400000000) AS BIGINT) AS account_tenure_days,
  CAST(row_number() OVER w AS BIGINT) AS txn_rank_in_account_history,
  CAST(coalesce(floor((us - lag(us) OVER w) / 86400000000), 0) AS BIGINT) AS days_since_last_txn,
  CAST(floor((us - min(us) OVER a) / 86400000000) >= 7 AS TINYINT) AS has_7d_history,
  CAST(floor((us - min(us) OVER a) / 86400000000) >= 28 AS TINYINT) AS has_28d_history
FROM h WINDOW a AS (PARTITION BY account), w AS (PARTITION BY account ORDER BY ts, txn_id)
"""


# --------------------------------------------------------------------------
# row-window counts, volumes and amount statistics

def rolling_features(df: DataFrame, n_24h: int = 24, n_7d: int = 168,
                     n_28d: int = 500) -> DataFrame:
    """Counts over the previous 24/168/500 rows and volume and amount
    statistics over the previous 500 rows; 0 until the frame is full.
    ``txn_count_1h`` is every row of the sender."""
    paid, received = "amount_paid", "amount_received"
    df = H.row_stats(df, [paid, received], n_28d)
    if H.OWNER in df.columns:
        df = H.owner_total(df, "txn_count_1h")
    else:
        df = df.withColumn("txn_count_1h", F.count(F.lit(1)).over(H.whole()))
    return df.withColumns({
        "txn_count_1h": F.col("txn_count_1h").cast("bigint"),
        "txn_count_24h": H.count_if_full(n_24h),
        "txn_count_7d": H.count_if_full(n_7d),
        "txn_count_28d": H.count_if_full(n_28d),
        "total_amount_paid_28d": prior_stat("sum", paid, n_28d),
        "total_amount_received_28d": prior_stat("sum", received, n_28d),
        "mean_amount_paid_28d": prior_stat("mean", paid, n_28d),
        "std_amount_paid_28d": prior_stat("std", paid, n_28d),
        "max_amount_paid_28d": prior_stat("max", paid, n_28d),
    })


ROLLING_COLUMNS = ["txn_count_1h", "txn_count_24h", "txn_count_7d", "txn_count_28d",
                   "total_amount_paid_28d", "total_amount_received_28d",
                   "mean_amount_paid_28d", "std_amount_paid_28d", "max_amount_paid_28d"]


def run_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = H.finish_rows(rolling_features(_rows(spark, data_dir, normalize=False)))
    return df.select("txn_id", *ROLLING_COLUMNS)


def _frame_sql(key: str, n: int, prior_rows: bool = True) -> str:
    if prior_rows:
        return (f"(PARTITION BY {key} ORDER BY ts, txn_id "
                f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)")
    return (f"(PARTITION BY {key} ORDER BY ts, txn_id "
            f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)")


ROLLING_FEATURES_SQL = _T + f"""
SELECT txn_id,
  CAST(count(*) OVER (PARTITION BY account) AS BIGINT) AS txn_count_1h,
  CAST(CASE WHEN count(*) OVER p24 >= 24 THEN 24 ELSE 0 END AS BIGINT) AS txn_count_24h,
  CAST(CASE WHEN count(*) OVER p168 >= 168 THEN 168 ELSE 0 END AS BIGINT) AS txn_count_7d,
  CAST(CASE WHEN count(*) OVER p500 >= 500 THEN 500 ELSE 0 END AS BIGINT) AS txn_count_28d,
  coalesce(CASE WHEN count(amount_paid) OVER p500 >= 500 THEN sum(amount_paid) OVER p500 END, 0) AS total_amount_paid_28d,
  coalesce(CASE WHEN count(amount_received) OVER p500 >= 500 THEN sum(amount_received) OVER p500 END, 0) AS total_amount_received_28d,
  coalesce(CASE WHEN count(amount_paid) OVER p500 >= 500 THEN avg(amount_paid) OVER p500 END, 0) AS mean_amount_paid_28d,
  coalesce(CASE WHEN count(amount_paid) OVER p500 >= 500 THEN stddev_samp(amount_paid) OVER p500 END, 0) AS std_amount_paid_28d,
  coalesce(CASE WHEN count(amount_paid) OVER p500 >= 500 THEN max(amount_paid) OVER p500 END, 0) AS max_amount_paid_28d
FROM t WINDOW p24 AS {_frame_sql('account', 24)}, p168 AS {_frame_sql('account', 168)},
  p500 AS {_frame_sql('account', 500)}
"""


def rolling_median(df: DataFrame, n: int = 500) -> DataFrame:
    """Upper-middle value of the previous ``n`` payments, 0 until full.

    The sorted frame is kept JVM-side (``sort_array`` of the frame's values);
    position ``floor(n / 2) + 1`` is the upper middle for even ``n``.
    """
    p = prior(n)
    sorted_vals = F.sort_array(F.collect_list("amount_paid").over(p))
    med = F.when(F.count("amount_paid").over(p) >= n,
                 F.element_at(sorted_vals, n // 2 + 1))
    return df.withColumn("median_amount_paid_28d", F.coalesce(med, F.lit(0.0)))


def run_rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    df = H.finish_rows(rolling_median(_rows(spark, data_dir, normalize=False)))
    return df.select("txn_id", "median_amount_paid_28d")


ROLLING_MEDIAN_SQL = _T + f"""
SELECT txn_id, coalesce(CASE WHEN count(amount_paid) OVER p >= 500
  THEN list_sort(list(amount_paid) OVER p)[251] END, 0) AS median_amount_paid_28d
FROM t WINDOW p AS {_frame_sql('account', 500)}
"""


# --------------------------------------------------------------------------
# trailing time windows read at the previous transfer

TIME_COUNT_WINDOWS = {"txn_count_1h": "1h", "txn_count_24h": "24h",
                      "txn_count_7d": "7d", "txn_count_28d": "28d"}


def _time_key(df: DataFrame, key: str | None) -> str:
    """Time frames span whole histories: the owner in the block layout."""
    return key or (OWNER if H.is_block_layout(df) else SENDER)


def time_counts(df: DataFrame, windows: dict[str, str] | None = None,
                key: str | None = None) -> DataFrame:
    """The sender's transfers in the last hour/day/week/28 days as seen at
    its previous transfer (0 for the first)."""
    windows = windows or TIME_COUNT_WINDOWS
    df = trailing_sums_at_previous(df, _time_key(df, key), {"rows": F.lit(1)},
                                   {name: ("rows", d) for name, d in windows.items()})
    return df.withColumns({name: F.col(name).cast("bigint") for name in windows})


def run_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = time_counts(_timed(spark, data_dir, normalize=False), key=OWNER)
    return df.select("txn_id", *TIME_COUNT_WINDOWS)


def _tframe_sql(key: str, days: float) -> str:
    width = int(days * 86_400_000_000)
    return (f"(PARTITION BY {key} ORDER BY us RANGE BETWEEN {width - 1} PRECEDING "
            f"AND CURRENT ROW)")


_TH = _T + ", h AS (SELECT *, epoch_us(ts) AS us, upper(trim(account)) AS s FROM t)"

TIME_COUNTS_SQL = _TH + f""",
c AS (SELECT txn_id, account, ts,
  count(*) OVER {_tframe_sql('account', 1 / 24)} AS c1,
  count(*) OVER {_tframe_sql('account', 1)} AS c24,
  count(*) OVER {_tframe_sql('account', 7)} AS c7,
  count(*) OVER {_tframe_sql('account', 28)} AS c28 FROM h)
SELECT txn_id,
  CAST(coalesce(lag(c1) OVER w, 0) AS BIGINT) AS txn_count_1h,
  CAST(coalesce(lag(c24) OVER w, 0) AS BIGINT) AS txn_count_24h,
  CAST(coalesce(lag(c7) OVER w, 0) AS BIGINT) AS txn_count_7d,
  CAST(coalesce(lag(c28) OVER w, 0) AS BIGINT) AS txn_count_28d
FROM c WINDOW w AS (PARTITION BY account ORDER BY ts, txn_id)
"""


def time_volume(df: DataFrame, d: str = "28d", key: str | None = None) -> DataFrame:
    """Paid and received totals of the last ``d`` as seen at the previous
    transfer; 0 for the first row and for all-NULL frames."""
    return trailing_sums_at_previous(
        df, _time_key(df, key), {"paid": F.col("amount_paid"), "received": F.col("amount_received")},
        {"total_amount_paid_28d": ("paid", d), "total_amount_received_28d": ("received", d)})


def run_time_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    df = time_volume(_timed(spark, data_dir, normalize=False), key=OWNER)
    return df.select("txn_id", "total_amount_paid_28d", "total_amount_received_28d")


TIME_VOLUME_SQL = _TH + f""",
c AS (SELECT txn_id, account, ts,
  coalesce(sum(amount_paid) OVER {_tframe_sql('account', 28)}, 0) AS p,
  coalesce(sum(amount_received) OVER {_tframe_sql('account', 28)}, 0) AS r FROM h)
SELECT txn_id, coalesce(lag(p) OVER w, 0) AS total_amount_paid_28d,
  coalesce(lag(r) OVER w, 0) AS total_amount_received_28d
FROM c WINDOW w AS (PARTITION BY account ORDER BY ts, txn_id)
"""


def time_stats(df: DataFrame, d: str = "28d", key: str | None = None) -> DataFrame:
    """Mean, sample std, median and max payment of the last ``d`` as seen at
    the previous transfer; NULL for the first row
    (:func:`time_sums.trailing_stats_at_previous`)."""
    return trailing_stats_at_previous(
        df, _time_key(df, key), "amount_paid", d,
        {"mean": "mean_amount_paid_28d", "std": "std_amount_paid_28d",
         "max": "max_amount_paid_28d", "median": "median_amount_paid_28d"})


TIME_STATS_COLUMNS = ["mean_amount_paid_28d", "std_amount_paid_28d",
                      "median_amount_paid_28d", "max_amount_paid_28d"]


def run_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    df = time_stats(_timed(spark, data_dir, normalize=False), key=OWNER)
    return df.select("txn_id", *TIME_STATS_COLUMNS)


TIME_STATS_SQL = _TH + f""",
c AS (SELECT txn_id, account, ts,
  avg(amount_paid) OVER f AS m, stddev_samp(amount_paid) OVER f AS sd,
  median(amount_paid) OVER f AS md, max(amount_paid) OVER f AS mx
  FROM h WINDOW f AS {_tframe_sql('account', 28)})
SELECT txn_id, lag(m) OVER w AS mean_amount_paid_28d, lag(sd) OVER w AS std_amount_paid_28d,
  lag(md) OVER w AS median_amount_paid_28d, lag(mx) OVER w AS max_amount_paid_28d
FROM c WINDOW w AS (PARTITION BY account ORDER BY ts, txn_id)
"""


def bank_switches(df: DataFrame, key: str | None = None) -> DataFrame:
    """Receiving-bank changes and their counts over 7 and 28 days, read at
    the previous transfer. ``bank_switch`` is computed here unless the rows
    already carry it."""
    if "bank_switch" not in df.columns:
        df = df.withColumn("bank_switch", H.changed("to_bank"))
    df = trailing_sums_at_previous(
        df, _time_key(df, key), {"switch": F.col("bank_switch")},
        {"counterparty_diversity_7d": ("switch", "7d"),
         "counterparty_diversity_28d": ("switch", "28d")})
    return df.withColumns({c: F.col(c).cast("bigint") for c in
                           ("counterparty_diversity_7d", "counterparty_diversity_28d")})


def run_bank_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    # the flag compares consecutive rows (block layout with a context row);
    # the time-frame counts run on the whole history of the owner
    rows = _rows(spark, data_dir, lookback=1)
    return H.finish_rows(bank_switches(rows)).select("txn_id", "bank_switch", "counterparty_diversity_7d",
                     "counterparty_diversity_28d")


BANK_SWITCHES_SQL = _TH + f""",
b AS (SELECT *, CAST(coalesce(to_bank <> lag(to_bank) OVER (PARTITION BY s ORDER BY ts, txn_id), false) AS TINYINT) AS bank_switch FROM h),
c AS (SELECT *, sum(bank_switch) OVER {_tframe_sql('s', 7)} AS d7,
  sum(bank_switch) OVER {_tframe_sql('s', 28)} AS d28 FROM b)
SELECT txn_id, bank_switch,
  CAST(coalesce(lag(d7) OVER w, 0) AS BIGINT) AS counterparty_diversity_7d,
  CAST(coalesce(lag(d28) OVER w, 0) AS BIGINT) AS counterparty_diversity_28d
FROM c WINDOW w AS (PARTITION BY s ORDER BY ts, txn_id)
"""


# --------------------------------------------------------------------------
# sequence context

def sequence_context(df: DataFrame, rush_seconds: int = 60) -> DataFrame:
    w = H.history()
    prev_paid = F.lag("amount_paid", 1).over(w)
    gap = F.col(TS_US) - F.lag(TS_US, 1).over(w)
    return df.withColumns({
        "prev_amount_paid": prev_paid,
        "is_rush_txn": F.coalesce((gap < rush_seconds * 1_000_000).cast("tinyint"),
                                  F.lit(0).cast("tinyint")),
        "prev_was_sender": (prev_paid > 0).cast("tinyint"),
    })


def run_sequence_context(spark: SparkSession, data_dir: str) -> DataFrame:
    df = H.finish_rows(sequence_context(_rows(spark, data_dir)))
    return df.select("txn_id", "prev_amount_paid", "is_rush_txn", "prev_was_sender")


SEQUENCE_CONTEXT_SQL = _TH + """
SELECT txn_id, lag(amount_paid) OVER w AS prev_amount_paid,
  CAST(coalesce(us - lag(us) OVER w < 60000000, false) AS TINYINT) AS is_rush_txn,
  CAST(lag(amount_paid) OVER w > 0 AS TINYINT) AS prev_was_sender
FROM h WINDOW w AS (PARTITION BY s ORDER BY ts, txn_id)
"""


# --------------------------------------------------------------------------
# bursts within the clock hour

HOUR_US = 3_600_000_000


def burst_score(df: DataFrame, base_rows: int = 48, count_rows: int = 24) -> DataFrame:
    """Activity in the current clock hour against the mean of the last
    ``base_rows`` rows' hourly activity."""
    hour_bucket = F.floor(F.col(TS_US) / HOUR_US)
    df = df.withColumn("_hour_bucket", hour_bucket)
    if H.is_block_layout(df):
        df = H.owner_totals(df, {"txns_in_hour": F.count(F.lit(1))}, by=["_hour_bucket"])
    else:
        df = df.withColumn("txns_in_hour", F.count(F.lit(1)).over(H.whole("_hour_bucket")))
    df = df.withColumn("txns_in_hour", F.col("txns_in_hour").cast("bigint"))
    df = H.row_totals(df, {"_base": ("txns_in_hour", base_rows)})
    df = df.withColumn("_base", F.coalesce(F.col("_base") / base_rows, F.lit(1.0)))
    df = df.withColumn("burst_score_1h",
                       F.col("txns_in_hour") / (F.col("_base") + 1) - 1)
    hot = (F.col("txns_in_hour") > 2 * F.col("_base")).cast("int")
    df = df.withColumn("_hot", hot)
    df = H.row_totals(df, {"burst_count_24h": ("_hot", count_rows)})
    return df.fillna(0, ["burst_count_24h"]).drop("_hour_bucket", "_base", "_hot")


def run_burst_score(spark: SparkSession, data_dir: str) -> DataFrame:
    df = H.finish_rows(burst_score(_rows(spark, data_dir, lookback=128)))
    return df.select("txn_id", "txns_in_hour", "burst_score_1h", "burst_count_24h")


BURST_SCORE_SQL = _TH + f""",
a AS (SELECT *, count(*) OVER (PARTITION BY s, floor(us / 3600000000)) AS hh FROM h),
b AS (SELECT *, coalesce(CASE WHEN count(hh) OVER l48 >= 48 THEN avg(hh) OVER l48 END, 1) AS base
  FROM a WINDOW l48 AS {_frame_sql('s', 48, False)}),
c AS (SELECT *, CAST(hh > 2 * base AS INT) AS hot FROM b)
SELECT txn_id, CAST(hh AS BIGINT) AS txns_in_hour, hh / (base + 1) - 1 AS burst_score_1h,
  CAST(coalesce(CASE WHEN count(hot) OVER l24 >= 24 THEN sum(hot) OVER l24 END, 0) AS BIGINT) AS burst_count_24h
FROM c WINDOW l24 AS {_frame_sql('s', 24, False)}
"""


# --------------------------------------------------------------------------
# gaps between transfers

def timegap_stats(df: DataFrame, n: int = 500) -> DataFrame:
    gap_us = F.col(TS_US) - F.lag(TS_US, 1).over(H.history())
    df = df.withColumn("minutes_since_last_txn",
                       F.coalesce(F.floor(gap_us / 1_000_000) / 60.0, F.lit(0.0)))
    g = "minutes_since_last_txn"
    df = H.row_stats(df, [g], n)
    df = df.withColumns({
        "avg_timegap_minutes_28d": last_stat("mean", g, n),
        "min_timegap_minutes_28d": last_stat("min", g, n),
        "max_timegap_minutes_28d": last_stat("max", g, n),
        "std_timegap_minutes_28d": last_stat("std", g, n),
    })
    avg = F.col("avg_timegap_minutes_28d")
    return df.withColumns({
        "timegap_consistency_28d": F.coalesce(
            F.try_divide(F.col("std_timegap_minutes_28d"), avg + 1), F.lit(0.0)),
        "timegap_acceleration": F.try_divide(F.col(g) - avg, avg + 1),
    })


TIMEGAP_COLUMNS = ["minutes_since_last_txn", "avg_timegap_minutes_28d",
                   "min_timegap_minutes_28d", "max_timegap_minutes_28d",
                   "std_timegap_minutes_28d", "timegap_consistency_28d",
                   "timegap_acceleration"]


def run_timegap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.finish_rows(timegap_stats(_rows(spark, data_dir))).select("txn_id", *TIMEGAP_COLUMNS)


TIMEGAP_STATS_SQL = _TH + f""",
a AS (SELECT *, coalesce(floor((us - lag(us) OVER (PARTITION BY s ORDER BY ts, txn_id)) / 1000000) / 60.0, 0) AS g FROM h),
b AS (SELECT txn_id, g,
  CASE WHEN count(g) OVER l >= 500 THEN avg(g) OVER l END AS av,
  CASE WHEN count(g) OVER l >= 500 THEN min(g) OVER l END AS mn,
  CASE WHEN count(g) OVER l >= 500 THEN max(g) OVER l END AS mx,
  CASE WHEN count(g) OVER l >= 500 THEN stddev_samp(g) OVER l END AS sd
  FROM a WINDOW l AS {_frame_sql('s', 500, False)})
SELECT txn_id, g AS minutes_since_last_txn, av AS avg_timegap_minutes_28d,
  mn AS min_timegap_minutes_28d, mx AS max_timegap_minutes_28d, sd AS std_timegap_minutes_28d,
  coalesce(sd / (av + 1), 0) AS timegap_consistency_28d, (g - av) / (av + 1) AS timegap_acceleration
FROM b
"""


# --------------------------------------------------------------------------
# payment velocity

def velocity(df: DataFrame, n: int = 100) -> DataFrame:
    """Volume over the last ``n`` payments and its change and acceleration.

    Consecutive full frames differ by one payment in and one out, so the
    change is computed as ``paid - paid(n rows back)``: the same value as the
    difference of the two sums, without the cancellation error of
    subtracting two large totals.
    """
    w = H.history()
    df = H.row_stats(df, ["amount_paid"], n)
    df = df.withColumn("_v", last_stat("sum", "amount_paid", n))
    prev_v = F.lag("_v", 1).over(w)
    exact = F.col("amount_paid") - F.lag("amount_paid", n).over(w)
    df = df.withColumn("_delta", F.when(prev_v.isNotNull() & F.col("_v").isNotNull(), exact))
    df = df.withColumn("_pct", F.try_divide(F.col("_delta"), prev_v + EPS))
    df = df.withColumn("_acc", F.col("_pct") - F.lag("_pct", 1).over(w))
    return (df.withColumns({
        "txn_velocity_delta": F.coalesce("_delta", F.lit(0.0)),
        "amount_velocity_pct_change": F.coalesce("_pct", F.lit(0.0)),
        "amount_acceleration_2nd_order": F.coalesce("_acc", F.lit(0.0)),
    }).drop("_v", "_delta", "_pct", "_acc"))


def run_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.finish_rows(velocity(_rows(spark, data_dir))).select(
        "txn_id", "txn_velocity_delta", "amount_velocity_pct_change",
        "amount_acceleration_2nd_order")


VELOCITY_SQL = _TH + f""",
a AS (SELECT *, CASE WHEN count(amount_paid) OVER l >= 100 THEN sum(amount_paid) OVER l END AS v
  FROM h WINDOW l AS {_frame_sql('s', 100, False)}),
a2 AS (SELECT *, CASE WHEN v IS NOT NULL AND lag(v) OVER w IS NOT NULL
    THEN amount_paid - lag(amount_paid, 100) OVER w END AS d, lag(v) OVER w AS pv
  FROM a WINDOW w AS (PARTITION BY s ORDER BY ts, txn_id)),
b AS (SELECT *, d / (pv + 1e-6) AS p FROM a2)
SELECT txn_id, coalesce(d, 0) AS txn_velocity_delta, coalesce(p, 0) AS amount_velocity_pct_change,
  coalesce(p - lag(p) OVER (PARTITION BY s ORDER BY ts, txn_id), 0) AS amount_acceleration_2nd_order
FROM b
"""


# --------------------------------------------------------------------------
# receiver concentration

def concentration(df: DataFrame, n_7d: int = 120, n_28d: int = 500) -> DataFrame:
    df = df.withColumn("_cp", norm_account("counterparty"))
    df = df.withColumn("_r", H.repeated("_cp"))
    df = H.row_totals(df, {"_r7": ("_r", n_7d), "_r28": ("_r", n_28d)})
    df = H.row_stats(df, ["amount_paid"], n_28d)
    df = df.withColumns({f"_{kind}": prior_stat(kind, "amount_paid", n_28d) for kind in ("mean", "std")})
    return (df.withColumns({
        "concentration_ratio_7d": F.col("_r7") / n_7d,
        "concentration_ratio_28d": F.col("_r28") / n_28d,
        "amount_concentration_cv_28d": F.coalesce(
            F.try_divide(F.col("_std"), F.col("_mean") + EPS), F.lit(0.0)),
    }).drop("_cp", "_r", "_r7", "_r28", "_mean", "_std"))


def run_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.finish_rows(concentration(_rows(spark, data_dir))).select(
        "txn_id", "concentration_ratio_7d", "concentration_ratio_28d",
        "amount_concentration_cv_28d")


CONCENTRATION_SQL = _TH + f""",
a AS (SELECT *, CAST(coalesce(upper(trim(counterparty)) = lag(upper(trim(counterparty))) OVER (PARTITION BY s ORDER BY ts, txn_id), false) AS INT) AS r FROM h)
SELECT txn_id,
  CASE WHEN count(r) OVER l120 >= 120 THEN sum(r) OVER l120 END / 120 AS concentration_ratio_7d,
  CASE WHEN count(r) OVER l500 >= 500 THEN sum(r) OVER l500 END / 500 AS concentration_ratio_28d,
  coalesce(CASE WHEN count(amount_paid) OVER p500 >= 500
    THEN stddev_samp(amount_paid) OVER p500 / (avg(amount_paid) OVER p500 + 1e-6) END, 0) AS amount_concentration_cv_28d
FROM a WINDOW l120 AS {_frame_sql('s', 120, False)}, l500 AS {_frame_sql('s', 500, False)},
  p500 AS {_frame_sql('s', 500)}
"""


# --------------------------------------------------------------------------
# round-number patterns

def round_patterns(df: DataFrame, n: int = 50, n_short: int = 5) -> DataFrame:
    df = df.withColumns({
        "_f100": F.coalesce(is_multiple("amount_paid", 100), F.lit(0)).cast("int"),
        "_f1000": F.coalesce(is_multiple("amount_paid", 1000), F.lit(0)).cast("int"),
    })
    df = H.row_totals(df, {"_r100": ("_f100", n), "_r1000": ("_f1000", n), "_short": ("_f100", n_short)})
    return (df.withColumns({
        "round_100_ratio_50txns": F.col("_r100") / n,
        "round_1000_ratio_50txns": F.col("_r1000") / n,
        "consecutive_round_density_5txn": F.col("_short") / n_short,
    }).drop("_f100", "_f1000", "_r100", "_r1000", "_short"))


def run_round_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.finish_rows(round_patterns(_rows(spark, data_dir))).select(
        "txn_id", "round_100_ratio_50txns", "round_1000_ratio_50txns",
        "consecutive_round_density_5txn")


ROUND_PATTERNS_SQL = _TH + f""",
a AS (SELECT *, CAST(amount_paid % 100 = 0 AS INT) AS f100, CAST(amount_paid % 1000 = 0 AS INT) AS f1000 FROM h)
SELECT txn_id,
  CASE WHEN count(f100) OVER l50 >= 50 THEN avg(f100) OVER l50 END AS round_100_ratio_50txns,
  CASE WHEN count(f1000) OVER l50 >= 50 THEN avg(f1000) OVER l50 END AS round_1000_ratio_50txns,
  CASE WHEN count(f100) OVER l5 >= 5 THEN sum(f100) OVER l5 END / 5 AS consecutive_round_density_5txn
FROM a WINDOW l50 AS {_frame_sql('s', 50, False)}, l5 AS {_frame_sql('s', 5, False)}
"""


# --------------------------------------------------------------------------
# receiver switching

def counterparty_switching(df: DataFrame, n_rate: int = 50, n_total: int = 500) -> DataFrame:
    df = df.withColumn("_cp", norm_account("counterparty"))
    df = df.withColumn("is_counterparty_switch", H.changed("_cp"))
    s = "is_counterparty_switch"
    # a receiver counts where the history first names it
    first = F.row_number().over(H.history("_cp")) == 1
    df = df.withColumn("_new", (first & F.col("_cp").isNotNull()).cast("int"))
    unique = {"num_unique_receivers_28d": F.sum("_new")}
    if H.is_block_layout(df):
        df = H.owner_totals(df, unique, over_blocks={"num_unique_receivers_28d": F.count_distinct("_cp")})
    else:
        df = df.withColumn("num_unique_receivers_28d", F.sum("_new").over(H.whole()))
    df = H.row_totals(df, {"counterparty_switch_rate_50txns": (s, n_rate),
                           "total_counterparty_switches_28d": (s, n_total)})
    df = df.withColumn("counterparty_switch_rate_50txns", F.col("counterparty_switch_rate_50txns") / n_rate)
    return (df.withColumn("counterparty_recycling_ratio_28d",
                          F.col("num_unique_receivers_28d")
                          / (F.col("total_counterparty_switches_28d") + 1))
              .drop("_cp", "_new"))


COUNTERPARTY_SWITCHING_COLUMNS = [
    "is_counterparty_switch", "counterparty_switch_rate_50txns",
    "total_counterparty_switches_28d", "num_unique_receivers_28d",
    "counterparty_recycling_ratio_28d"]


def run_counterparty_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.finish_rows(counterparty_switching(_rows(spark, data_dir, lookback=512))).select(
        "txn_id", *COUNTERPARTY_SWITCHING_COLUMNS)


COUNTERPARTY_SWITCHING_SQL = _TH + f""",
a AS (SELECT *, upper(trim(counterparty)) AS cp FROM h),
b AS (SELECT *, CAST(coalesce(cp <> lag(cp) OVER (PARTITION BY s ORDER BY ts, txn_id), false) AS TINYINT) AS sw FROM a),
u AS (SELECT s, count(DISTINCT cp) AS nu FROM a GROUP BY s),
c AS (SELECT txn_id, s, sw,
  CASE WHEN count(sw) OVER l50 >= 50 THEN avg(sw) OVER l50 END AS rate,
  CAST(CASE WHEN count(sw) OVER l500 >= 500 THEN sum(sw) OVER l500 END AS BIGINT) AS tot
  FROM b WINDOW l50 AS {_frame_sql('s', 50, False)}, l500 AS {_frame_sql('s', 500, False)})
SELECT txn_id, sw AS is_counterparty_switch, rate AS counterparty_switch_rate_50txns,
  tot AS total_counterparty_switches_28d, CAST(nu AS BIGINT) AS num_unique_receivers_28d,
  nu / (tot + 1) AS counterparty_recycling_ratio_28d
FROM c JOIN u USING (s)
"""


# --------------------------------------------------------------------------
# late-day activity

def end_of_day_count(df: DataFrame, n: int = 200, from_hour: int = 17) -> DataFrame:
    df = df.withColumn("_eod", (F.hour("ts") >= from_hour).cast("int"))
    return H.row_totals(df, {"end_of_day_txn_count_7d": ("_eod", n)}).drop("_eod")


def run_end_of_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.finish_rows(end_of_day_count(_rows(spark, data_dir))).select(
        "txn_id", "end_of_day_txn_count_7d")


END_OF_DAY_COUNT_SQL = _TH + f""",
a AS (SELECT *, CAST(hour(ts) >= 17 AS INT) AS e FROM h)
SELECT txn_id, CAST(CASE WHEN count(e) OVER l >= 200 THEN sum(e) OVER l END AS BIGINT) AS end_of_day_txn_count_7d
FROM a WINDOW l AS {_frame_sql('s', 200, False)}
"""


# --------------------------------------------------------------------------
# sender-receiver relationships

def pair_asymmetry(df: DataFrame, n: int = 500, busy_pair: int = 5,
                   by_receiver: bool = True) -> DataFrame:
    """Pair size, busy-pair evidence over the pair's last ``n`` rows and the
    payment against the next payment to the same receiver.

    With ``by_receiver`` the sender histories are refined by receiver;
    without it the rows' history key already is the (sender, receiver) pair,
    as in :func:`run_pair_asymmetry`."""
    extra = ("_cp",) if by_receiver else ()
    df = df.withColumn("_cp", norm_account("counterparty"))
    if H.is_block_layout(df):
        df = H.owner_totals(df, {"txns_in_directed_pair": F.count(F.lit(1))}, by=extra)
    else:
        df = df.withColumn("txns_in_directed_pair", F.count(F.lit(1)).over(H.whole(*extra)))
    df = df.withColumn("txns_in_directed_pair", F.col("txns_in_directed_pair").cast("bigint"))
    df = df.withColumn("_busy", (F.col("txns_in_directed_pair") > busy_pair).cast("int"))
    df = H.row_totals(df, {"asymmetric_pair_evidence_28d": ("_busy", n)}, keys=extra)
    nxt = F.lead("amount_paid", 1).over(H.history(*extra))
    return (df.withColumn("amount_asymmetry_with_counterparty", F.coalesce(
        F.try_divide(F.col("amount_paid"), nxt + EPS), F.lit(1.0))).drop("_cp", "_busy"))


def run_pair_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    # one history per (sender, receiver) pair, cut into blocks when large;
    # one row ahead is kept as context for the next payment to the receiver
    pair = F.concat_ws("\u0001", norm_account("account"), norm_account("counterparty"))
    rows = _rows(spark, data_dir, key=pair, lookback=512, lookahead=1)
    return H.finish_rows(pair_asymmetry(rows, by_receiver=False)).select(
        "txn_id", "txns_in_directed_pair", "asymmetric_pair_evidence_28d",
        "amount_asymmetry_with_counterparty")


PAIR_ASYMMETRY_SQL = _TH + """,
a AS (SELECT *, upper(trim(counterparty)) AS cp FROM h),
b AS (SELECT *, count(*) OVER (PARTITION BY s, cp) AS np FROM a),
c AS (SELECT *, CAST(np > 5 AS INT) AS busy FROM b)
SELECT txn_id, CAST(np AS BIGINT) AS txns_in_directed_pair,
  CAST(CASE WHEN count(busy) OVER l >= 500 THEN sum(busy) OVER l END AS BIGINT) AS asymmetric_pair_evidence_28d,
  coalesce(amount_paid / (lead(amount_paid) OVER w + 1e-6), 1) AS amount_asymmetry_with_counterparty
FROM c WINDOW w AS (PARTITION BY s, cp ORDER BY ts, txn_id),
  l AS (PARTITION BY s, cp ORDER BY ts, txn_id ROWS BETWEEN 499 PRECEDING AND CURRENT ROW)
"""


# --------------------------------------------------------------------------
# receiving-bank repeats

def bank_repeats(df: DataFrame, n_7d: int = 120, n_28d: int = 500,
                 normalize_rate: bool = False) -> DataFrame:
    """Counts of repeated receiving banks over the previous rows. The
    "rates" are counts; ``normalize_rate`` divides by the window instead."""
    df = df.withColumn("_r", H.repeated("to_bank"))
    frames = {"bank_repeat_rate_7d": ("_r", n_7d), "bank_repeat_rate_28d": ("_r", n_28d)}
    df = H.row_totals(df, frames, back=1).fillna(0, list(frames))
    if normalize_rate:
        df = df.withColumns({name: F.col(name) / n for name, (_, n) in frames.items()})
    return (df.withColumns({
        "bank_diversity_proxy_7d": 1 - F.col("bank_repeat_rate_7d"),
        "bank_diversity_proxy_28d": 1 - F.col("bank_repeat_rate_28d"),
    }).drop("_r"))


def run_bank_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.finish_rows(bank_repeats(_rows(spark, data_dir))).select(
        "txn_id", "bank_repeat_rate_7d", "bank_repeat_rate_28d",
        "bank_diversity_proxy_7d", "bank_diversity_proxy_28d")


BANK_REPEATS_SQL = _TH + f""",
a AS (SELECT *, CAST(coalesce(to_bank = lag(to_bank) OVER (PARTITION BY s ORDER BY ts, txn_id), false) AS INT) AS r FROM h),
b AS (SELECT txn_id,
  CAST(coalesce(CASE WHEN count(r) OVER p120 >= 120 THEN sum(r) OVER p120 END, 0) AS BIGINT) AS r7,
  CAST(coalesce(CASE WHEN count(r) OVER p500 >= 500 THEN sum(r) OVER p500 END, 0) AS BIGINT) AS r28
  FROM a WINDOW p120 AS {_frame_sql('s', 120)}, p500 AS {_frame_sql('s', 500)})
SELECT txn_id, r7 AS bank_repeat_rate_7d, r28 AS bank_repeat_rate_28d,
  1 - r7 AS bank_diversity_proxy_7d, 1 - r28 AS bank_diversity_proxy_28d FROM b
"""


# --------------------------------------------------------------------------
# ratios to the row-window statistics

def derived_ratios(df: DataFrame, n_24h: int = 24, n_7d: int = 168,
                   n_28d: int = 500) -> DataFrame:
    paid = "amount_paid"
    df = H.row_stats(df, [paid], n_28d)
    df = df.withColumns({
        "_c24": H.count_if_full(n_24h), "_c168": H.count_if_full(n_7d), "_c500": H.count_if_full(n_28d),
        "_s": prior_stat("sum", paid, n_28d), "_m": prior_stat("mean", paid, n_28d),
        "_sd": prior_stat("std", paid, n_28d), "_x": prior_stat("max", paid, n_28d)})
    col = F.col
    return (df.withColumns({
        "txn_velocity_ratio": col("_c24") / (col("_c168") + 1),
        "amount_deviation_from_avg": F.try_divide(col(paid) - col("_m"), col("_m") + 1),
        "amount_vs_max_ratio": F.try_divide(col(paid), col("_x") + 1),
        "avg_txn_size_28d": col("_s") / (col("_c500") + 1),
        "amount_cv_28d": F.try_divide(col("_sd"), col("_m") + EPS),
    }).drop("_c24", "_c168", "_c500", "_s", "_m", "_sd", "_x"))


DERIVED_COLUMNS = ["txn_velocity_ratio", "amount_deviation_from_avg",
                   "amount_vs_max_ratio", "avg_txn_size_28d", "amount_cv_28d"]


def run_derived_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.finish_rows(derived_ratios(_rows(spark, data_dir))).select("txn_id", *DERIVED_COLUMNS)


DERIVED_RATIOS_SQL = _TH + f""",
a AS (SELECT txn_id, amount_paid,
  CASE WHEN count(*) OVER p24 >= 24 THEN 24 ELSE 0 END AS c24,
  CASE WHEN count(*) OVER p168 >= 168 THEN 168 ELSE 0 END AS c168,
  CASE WHEN count(*) OVER p500 >= 500 THEN 500 ELSE 0 END AS c500,
  coalesce(CASE WHEN count(amount_paid) OVER p500 >= 500 THEN sum(amount_paid) OVER p500 END, 0) AS S,
  coalesce(CASE WHEN count(amount_paid) OVER p500 >= 500 THEN avg(amount_paid) OVER p500 END, 0) AS M,
  coalesce(CASE WHEN count(amount_paid) OVER p500 >= 500 THEN stddev_samp(amount_paid) OVER p500 END, 0) AS SD,
  coalesce(CASE WHEN count(amount_paid) OVER p500 >= 500 THEN max(amount_paid) OVER p500 END, 0) AS X
  FROM h WINDOW p24 AS {_frame_sql('s', 24)}, p168 AS {_frame_sql('s', 168)}, p500 AS {_frame_sql('s', 500)})
SELECT txn_id, c24 / (c168 + 1) AS txn_velocity_ratio,
  (amount_paid - M) / (M + 1) AS amount_deviation_from_avg,
  amount_paid / (X + 1) AS amount_vs_max_ratio, S / (c500 + 1) AS avg_txn_size_28d,
  SD / (M + 1e-6) AS amount_cv_28d FROM a
"""


# --------------------------------------------------------------------------
# received against paid side of the sender's own transfers

def flow_balance(df: DataFrame, n: int = 500) -> DataFrame:
    """"Inflow" is the received amount of the sender's own outgoing
    transfers, "outflow" their paid amount, both over the previous ``n``
    rows (0 until full)."""
    df = H.row_stats(df, ["amount_paid", "amount_received"], n)
    df = df.withColumns({
        "_i": prior_stat("sum", "amount_received", n),
        "_o": prior_stat("sum", "amount_paid", n),
        "_c": H.count_if_full(n).cast("double"),
    })
    col = F.col
    df = df.withColumn("_b", F.try_divide(col("_i"), col("_o") + EPS))
    prev_b = F.lag("_b", 1).over(H.history())
    return (df.withColumns({
        "inflow_outflow_ratio_28d": col("_b"),
        "inflow_outflow_balance_28d": col("_b"),
        "net_flow_28d": col("_i") - col("_o"),
        "average_flow_magnitude_28d": (col("_i") + col("_o")) / 2,
        "inflow_outflow_txn_ratio_28d": col("_c") / (col("_c") + EPS),
        "passthrough_likelihood_28d":
            1 - F.try_divide(F.abs(col("_b") - 1), col("_b") + 1),
        "balance_volatility_daily": F.coalesce(F.abs(col("_b") - prev_b), F.lit(0.0)),
    }).drop("_i", "_o", "_c", "_b"))


FLOW_COLUMNS = ["inflow_outflow_ratio_28d", "inflow_outflow_balance_28d",
                "net_flow_28d", "average_flow_magnitude_28d",
                "inflow_outflow_txn_ratio_28d", "passthrough_likelihood_28d",
                "balance_volatility_daily"]


def run_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.finish_rows(flow_balance(_rows(spark, data_dir))).select("txn_id", *FLOW_COLUMNS)


FLOW_BALANCE_SQL = _TH + f""",
a AS (SELECT txn_id, s, ts,
  coalesce(CASE WHEN count(amount_received) OVER p >= 500 THEN sum(amount_received) OVER p END, 0) AS I,
  coalesce(CASE WHEN count(amount_paid) OVER p >= 500 THEN sum(amount_paid) OVER p END, 0) AS O,
  CASE WHEN count(*) OVER p >= 500 THEN 500.0 ELSE 0.0 END AS c
  FROM h WINDOW p AS {_frame_sql('s', 500)}),
b AS (SELECT *, I / (O + 1e-6) AS b FROM a)
SELECT txn_id, b AS inflow_outflow_ratio_28d, b AS inflow_outflow_balance_28d,
  I - O AS net_flow_28d, (I + O) / 2 AS average_flow_magnitude_28d,
  c / (c + 1e-6) AS inflow_outflow_txn_ratio_28d,
  1 - abs(b - 1) / (b + 1) AS passthrough_likelihood_28d,
  coalesce(abs(b - lag(b) OVER (PARTITION BY s ORDER BY ts, txn_id)), 0) AS balance_volatility_daily
FROM b
"""


# --------------------------------------------------------------------------
# several anomaly signals at once

def cascade_score(df: DataFrame, n: int = 500) -> DataFrame:
    """Count of simultaneous anomaly signals per transfer (NULL while any
    input is NULL) and the share of rows with two or more among the last
    ``n``. Needs the burst, timegap, concentration and round-pattern columns."""
    signals = [F.col("burst_score_1h") > 2,
               F.col("minutes_since_last_txn") > 1440,
               F.col("timegap_consistency_28d") < 0.2,
               F.col("amount_concentration_cv_28d") > 1.5,
               F.col("round_1000_ratio_50txns") > 0.7]
    score = signals[0].cast("int")
    for s in signals[1:]:
        score = score + s.cast("int")
    df = df.withColumn("anomaly_cascade_score", score)
    df = df.withColumn("_multi", (F.col("anomaly_cascade_score") >= 2).cast("int"))
    df = H.row_totals(df, {"cascade_frequency_28d": ("_multi", n)})
    return df.withColumn("cascade_frequency_28d", F.col("cascade_frequency_28d") / n).drop("_multi")


def cascade_inputs(df: DataFrame) -> DataFrame:
    df = burst_score(df)
    df = timegap_stats(df)
    df = concentration(df)
    return round_patterns(df)


def run_cascade_score(spark: SparkSession, data_dir: str) -> DataFrame:
    # the cascade frame (500 rows) reads inputs that reach 501 rows back
    df = cascade_score(cascade_inputs(_rows(spark, data_dir, lookback=1100)))
    return H.finish_rows(df).select("txn_id", "anomaly_cascade_score",
                                    "cascade_frequency_28d")
