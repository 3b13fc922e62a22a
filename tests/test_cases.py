"""Hand-built cases with known answers, including odd rows."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.functions.columns import first_digit, is_multiple
from ledgerscope.functions.quantiles import exact_quantiles
from ledgerscope.operators import behaviour as B
from ledgerscope.operators import history as H
from ledgerscope.operators import sampling as S
from ledgerscope.operators.prep import fit_medians
from ledgerscope.operators.row_features import pair_keys
from ledgerscope.operators.splits import temporal_split
from ledgerscope.sources.csv_lines import parse_lines
from ledgerscope.sources.transfers import TRANSFER_SCHEMA

T0 = datetime(2025, 3, 3, 0, 0)


def transfers(spark, rows):
    """Rows given as dicts; missing columns are filled with neutral values."""
    base = {"txn_id": None, "ts": T0, "from_bank": "001", "account": "A", "to_bank": "002",
            "counterparty": "X", "amount_received": 1.0, "receiving_currency": "US Dollar",
            "amount_paid": 1.0, "payment_currency": "US Dollar", "payment_format": "ACH",
            "is_laundering": 0, "ingested_at": T0}
    out = []
    for i, r in enumerate(rows):
        rec = dict(base, txn_id=i + 1)
        rec.update(r)
        out.append(tuple(rec[f.name] for f in TRANSFER_SCHEMA.fields))
    return spark.createDataFrame(out, TRANSFER_SCHEMA)


def by_id(df, col):
    return {r["txn_id"]: r[col] for r in df.select("txn_id", col).collect()}


def test_prior_window_stays_within_sender(spark):
    df = transfers(spark, [
        {"account": "A", "amount_paid": 10.0, "ts": T0},
        {"account": "A", "amount_paid": 20.0, "ts": T0 + timedelta(minutes=1)},
        {"account": "A", "amount_paid": 30.0, "ts": T0 + timedelta(minutes=2)},
        {"account": "B", "amount_paid": 5.0, "ts": T0},
    ])
    out = B.rolling_features(H.prepare(df, "account"), 1, 1, 2)
    assert by_id(out, "total_amount_paid_28d") == {1: 0.0, 2: 0.0, 3: 30.0, 4: 0.0}


def test_default_windows_warm_up(spark):
    rows = [{"ts": T0 + timedelta(minutes=i), "amount_paid": 1.0, "amount_received": 1.0}
            for i in range(600)]
    out = B.cascade_score(B.cascade_inputs(B.rolling_features(H.prepare(transfers(spark, rows)))))
    got = {r["txn_id"]: r for r in out.select(
        "txn_id", "total_amount_paid_28d", "anomaly_cascade_score",
        "cascade_frequency_28d").collect()}
    assert got[500]["total_amount_paid_28d"] == 0.0 and got[501]["total_amount_paid_28d"] == 500.0
    assert got[49]["anomaly_cascade_score"] is None and got[50]["anomaly_cascade_score"] is not None
    assert got[548]["cascade_frequency_28d"] is None
    assert got[549]["cascade_frequency_28d"] is not None


def test_time_window_edges_and_ties(spark):
    df = transfers(spark, [
        {"ts": T0}, {"ts": T0 + timedelta(hours=1)}, {"ts": T0 + timedelta(minutes=90)},
        {"account": "T", "ts": T0}, {"account": "T", "ts": T0},
        {"account": "T", "ts": T0 + timedelta(minutes=1)},
    ])
    out = B.time_counts(H.prepare(df, "account", normalize=False))
    counts = by_id(out, "txn_count_1h")
    assert [counts[i] for i in (1, 2, 3)] == [0, 1, 1]
    assert [counts[i] for i in (4, 5, 6)] == [0, 2, 2]


def test_rush_flag(spark):
    df = transfers(spark, [{"ts": T0}, {"ts": T0 + timedelta(seconds=59)},
                           {"ts": T0 + timedelta(seconds=119)}])
    out = B.sequence_context(H.prepare(df))
    assert by_id(out, "is_rush_txn") == {1: 0, 2: 1, 3: 0}


def test_first_digit_and_exact_multiples(spark):
    vals = [0.0, 0.00042, -73.1, 2.5e12, 16777301.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = df.select(first_digit("x").alias("d"), is_multiple("x", 100).alias("m")).collect()
    assert [r["d"] for r in got] == [None, 4, 7, 2, 1, None]
    assert [r["m"] for r in got] == [1, 0, 0, 1, 0, None]


def test_pair_keys_share_undirected_key(spark):
    df = transfers(spark, [{"account": "a", "counterparty": "B"},
                           {"account": "B", "counterparty": "A"},
                           {"account": "A", "counterparty": None}])
    out = {r["txn_id"]: r for r in pair_keys(df).collect()}
    assert out[1]["account_pair_undirected"] == out[2]["account_pair_undirected"] == "A|B"
    assert out[1]["account_pair_directed"] != out[2]["account_pair_directed"]
    assert out[3]["account_pair_directed"] is None


def test_split_edges(spark):
    m = datetime(2025, 4, 13)
    df = transfers(spark, [{"ts": m - timedelta(days=14)}, {"ts": m - timedelta(days=7)},
                           {"ts": m - timedelta(days=14, microseconds=1)}, {"ts": m},
                           {"ts": None}])
    got = by_id(temporal_split(df), "split")
    assert got == {1: "val", 2: "test", 3: "train", 4: "test"}


def test_csv_lines_keep_identifiers(spark):
    header = "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency," \
             "Amount Paid,Payment Currency,Payment Format,Is Laundering"
    lines = [("﻿" + header, 1), ("2025/03/01 10:05,010,800E12345,020,ABC,1.5,Euro,1.5,"
                                      "Euro,\"Wire, urgent\",0\r", 2),
             ("", 3), ("2025/03/01 10:05,010,800E12345,020,ABC,N/A,Euro,1.5,Euro,ACH,0", 4),
             ("01-03-2025 10:05,010,A,020,B,1,Euro,1,Euro,ACH,0", 5)]
    df = spark.createDataFrame([(i, "f.csv", n, t) for i, (t, n) in enumerate(lines)],
                               "line_id bigint, file_name string, line_no int, line string")
    good, bad = parse_lines(df)
    row = good.collect()
    assert len(row) == 1
    assert (row[0]["from_bank"], row[0]["account"], row[0]["payment_format"]) == \
        ("010", "800E12345", "Wire, urgent")
    assert sorted(r["reason"] for r in bad.collect()) == ["bad amount", "bad timestamp"]


def test_class_weights(spark):
    df = transfers(spark, [{"is_laundering": int(i < 2)} for i in range(10)])
    cw = by_id(S.class_weights(df), "weight")
    pw = by_id(S.positive_weights(df), "weight")
    fw = by_id(S.focal_weights(df), "weight")
    assert (cw[1], cw[5]) == (2.5, 0.625)
    assert (pw[1], pw[5]) == (4.0, 1.0)
    assert (fw[1], fw[5]) == (10.0, 1.0)


def test_exact_sample_counts(spark):
    df = transfers(spark, [{"is_laundering": int(i % 10 == 0)} for i in range(1000)])
    folds = S.stratified_folds(df, 5).groupBy("is_laundering", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in folds if r["is_laundering"] == label]
        assert max(sizes) - min(sizes) <= 1
    under = S.under_sample(df, 1.0).groupBy("is_laundering").count().collect()
    assert {r[0]: r[1] for r in under} == {0: 100, 1: 100}
    split = S.stratified_split(df, 0.2).where("split = 'test'").groupBy("is_laundering").count()
    assert {r[0]: r[1] for r in split.collect()} == {0: 180, 1: 20}
    sys_pos = [r["position"] for r in S.systematic_sample(df, 0.1).collect()]
    assert sorted(sys_pos) == list(range(0, 1000, 10))


def test_medians_ignore_gaps(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 4.0, float("nan"), float("inf"),
                                               None)], "amount_paid double")
    empty = spark.createDataFrame([(None,)], "amount_paid double")
    assert fit_medians(df, ["amount_paid"]) == {"amount_paid": 2.5}
    assert fit_medians(empty, ["amount_paid"]) == {"amount_paid": 0.0}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.lognormal(3, 2, 5000), 1)
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(vals)],
                               "v double, g int")
    got = {r["g"]: (r["q25"], r["q50"], r["q75"])
           for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).collect()}
    for g in range(3):
        part = vals[np.arange(len(vals)) % 3 == g]
        assert np.allclose(got[g], np.quantile(part, [0.25, 0.5, 0.75]))


@pytest.mark.parametrize("feature,sql", [
    ("rolling_features", "ROLLING_FEATURES_SQL"), ("velocity", "VELOCITY_SQL"),
    ("flow_balance", "FLOW_BALANCE_SQL"), ("timegap_stats", "TIMEGAP_STATS_SQL"),
    ("outlier_transfers", "OUTLIER_TRANSFERS_SQL")])
def test_blocked_histories_match_whole_histories(spark, sf001, feature, sql):
    """Cutting long histories into blocks with context rows changes nothing."""
    from oracle import assert_matches_sql
    from ledgerscope.sources.transfers import read_transfers
    rows = read_transfers(spark, sf001).where(F.col("ts").isNotNull())
    normalize = feature not in ("rolling_features", "outlier_transfers")
    laid = H.prepare_rows(rows, "account", normalize, rows_per_block=700, lookback=600)
    assert laid.where(F.col(H.CTX)).count() > 0
    if feature == "outlier_transfers":
        out = H.finish_rows(B.amount_deviation(laid))
        out = (out.where(F.col("mean_amount_paid_20").isNotNull())
               .orderBy(F.desc("amount_deviation_from_avg"), "txn_id").limit(100)
               .select("txn_id", "account", "amount_paid", "mean_amount_paid_20",
                       "amount_deviation_from_avg"))
    else:
        cols = {"rolling_features": B.ROLLING_COLUMNS, "timegap_stats": B.TIMEGAP_COLUMNS,
                "flow_balance": B.FLOW_COLUMNS,
                "velocity": ["txn_velocity_delta", "amount_velocity_pct_change",
                             "amount_acceleration_2nd_order"]}[feature]
        out = H.finish_rows(getattr(B, feature)(laid)).select("txn_id", *cols)
    assert_matches_sql(out, getattr(B, sql), sf001)


def _blocked(spark, data_dir, key="account", normalize=True, **layout):
    from ledgerscope.sources.transfers import read_transfers
    rows = read_transfers(spark, data_dir).where(F.col("ts").isNotNull())
    laid = H.prepare_rows(rows, key, normalize, **layout)
    assert laid.where(F.col(H.CTX)).count() > 0
    return laid


def test_blocked_lifecycle_uses_exact_positions(spark, sf001):
    from oracle import assert_matches_sql
    laid = _blocked(spark, sf001, normalize=False, rows_per_block=700, lookback=1)
    out = H.finish_rows(B.account_lifecycle(laid)).select(
        "txn_id", "account", "account_first_txn", "account_tenure_days",
        "txn_rank_in_account_history", "days_since_last_txn", "has_7d_history",
        "has_28d_history")
    assert_matches_sql(out, B.ACCOUNT_LIFECYCLE_SQL, sf001)


def test_blocked_burst_and_switching(spark, sf001):
    from oracle import assert_matches_sql
    laid = _blocked(spark, sf001, rows_per_block=700, lookback=600)
    burst = H.finish_rows(B.burst_score(laid)).select(
        "txn_id", "txns_in_hour", "burst_score_1h", "burst_count_24h")
    assert_matches_sql(burst, B.BURST_SCORE_SQL, sf001)
    switching = H.finish_rows(B.counterparty_switching(laid)).select(
        "txn_id", *B.COUNTERPARTY_SWITCHING_COLUMNS)
    assert_matches_sql(switching, B.COUNTERPARTY_SWITCHING_SQL, sf001)


def test_blocked_bank_switch_counts(spark, sf001):
    from oracle import assert_matches_sql
    laid = _blocked(spark, sf001, rows_per_block=700, lookback=1)
    flagged = laid.withColumn("bank_switch", H.changed("to_bank")).where(~F.col(H.CTX))
    out = B.bank_switches(flagged, key=H.OWNER).select(
        "txn_id", "bank_switch", "counterparty_diversity_7d", "counterparty_diversity_28d")
    assert_matches_sql(out, B.BANK_SWITCHES_SQL, sf001)


def test_blocked_pair_histories_look_ahead(spark, sf001):
    """Pair histories cut into blocks of 100 rows: the next payment to the
    same receiver comes from the look-ahead context row."""
    from oracle import assert_matches_sql
    from ledgerscope.functions.columns import norm_account
    pair = F.concat_ws("\u0001", norm_account("account"), norm_account("counterparty"))
    laid = _blocked(spark, sf001, key=pair, rows_per_block=100, lookback=100, lookahead=1)
    out = H.finish_rows(B.pair_asymmetry(laid, by_receiver=False)).select(
        "txn_id", "txns_in_directed_pair", "asymmetric_pair_evidence_28d",
        "amount_asymmetry_with_counterparty")
    assert_matches_sql(out, B.PAIR_ASYMMETRY_SQL, sf001)
