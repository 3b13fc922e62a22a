"""The history layout exchanges rows once and spreads busy senders."""

import re
from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import behaviour as B
from ledgerscope.operators import history as H
from ledgerscope.sources.transfers import TRANSFER_SCHEMA


def one_sender(spark, n, minutes=1):
    """Made-up transfers of one sender, one every ``minutes``."""
    given = {"txn_id": F.col("id"), "account": F.floor(F.col("id") / 1_000_000),
             "counterparty": (F.col("id") % 7).cast("string"),
             "ts": F.timestamp_add("MINUTE", (F.col("id") * minutes).cast("int"),
                                   F.lit("2025-03-03").cast("timestamp_ntz")),
             "amount_paid": (F.col("id") % 1000).cast("double")}
    return spark.range(n).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                   for f in TRANSFER_SCHEMA.fields])


def test_a_busy_sender_is_spread_over_tasks(spark):
    laid = H.prepare_rows(one_sender(spark, 120_000).union(one_sender(spark, 100)), lookback=500)
    sizes = [r["count"] for r in laid.groupBy(H.SENDER).count().collect()]
    assert len(sizes) == 3 and max(sizes) < 51_000
    out = H.finish_rows(B.account_lifecycle(B.rolling_median(laid)))
    assert out.count() == 120_000
    assert out.where("txn_rank_in_account_history != txn_id + 1").isEmpty()
    assert out.where("txn_id >= 1000 and txn_id % 1000 = 0 and median_amount_paid_28d != 750").isEmpty()


@pytest.mark.parametrize("feature", [B.account_lifecycle, B.concentration, B.round_patterns, B.bank_repeats,
                                     B.flow_balance, B.counterparty_switching, B.amount_deviation])
def test_rows_are_exchanged_once(spark, feature):
    out = H.finish_rows(feature(H.prepare_rows(one_sender(spark, 100))))
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("feature", [B.rolling_features, B.timegap_stats, B.concentration, B.flow_balance,
                                     B.derived_ratios, B.velocity, B.bank_repeats, B.end_of_day_count])
def test_no_long_frame_is_read_again_for_each_row(spark, feature):
    out = H.finish_rows(feature(H.prepare_rows(one_sender(spark, 100))))
    frames = re.findall(r"specifiedwindowframe\(RowFrame, -(\d+), (?:-(\d+)|currentrow\$\(\))\)",
                        out._jdf.queryExecution().optimizedPlan().toString())
    assert frames and all(int(start) - int(end or 0) < 20 for start, end in frames)


@pytest.mark.parametrize("n", [1, 7, 12, 20])
def test_row_statistics_match_brute_force(spark, n):
    paid = [float(i * i % 31) for i in range(60)]
    paid[5], paid[40] = 1e12, None
    rows = spark.createDataFrame([(i, p, "a") for i, p in enumerate(paid)], f"txn_id int, x double, {H.SENDER} string")
    kinds = {"sum": sum, "mean": fmean, "max": max, "min": min} | ({"std": stdev} if n > 1 else {})
    df = H.row_stats(rows.withColumn(H.TS_US, F.col("txn_id")), ["x"], n)
    for row in df.select("txn_id", *[H.last_stat(kind, "x", n).alias(kind) for kind in kinds]).collect():
        frame = paid[max(0, row.txn_id - n + 1):row.txn_id + 1]
        whole = len(frame) == n and None not in frame
        for kind, of in kinds.items():
            assert row[kind] == (pytest.approx(of(frame), rel=1e-12) if whole else None)
