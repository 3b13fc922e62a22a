"""Feature tables for model training, one per time split.

``feature_table`` chains every behavioural operator on one de-duplicated
feed: row features, the sender's entity, row-window and time-window
statistics, burst/gap/velocity/concentration signals, receiver switching and
flow balance, pair relations, bank-corridor statistics, account and bank network
measures and toxic-corridor exposure. Histories and networks restart in each split
(the split is part of their key), so training rows never see later ones.

Sender windows share one exchange on the history key (cut into blocks with
context rows when a history is large) and one sort on (key, time, txn_id);
pair windows get their own layout. Whole-history totals are grouped
aggregates joined back on their key, and time-frame counts are differences
of running totals. The learned corridor table is broadcast only after its
size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import epoch_micros, norm_account
from ..operators import behaviour as B
from ..operators import history as H
from ..operators.corridors import (apply_corridors, corridor_rolling, learn_toxic_corridors,
                                   time_toxic_exposure, toxic_exposure)
from ..operators.entities import entity_enrichment
from ..operators.graph import account_hub_score, bank_centrality, counterparty_entropy
from ..operators.row_features import (benford_digit, calendar_parts, cyclical_time,
                                      hash_pii, hash_pii_salted, pair_keys, round_flags)
from ..operators.splits import temporal_split
from ..session import scratch_path, store
from ..sources.accounts import register
from ..sources.transfers import feed


def _history_features(df: DataFrame) -> DataFrame:
    df = B.account_lifecycle(df)
    df = B.rolling_features(df)
    df = B.rolling_median(df)
    df = B.sequence_context(df)
    df = B.derived_ratios(df)
    df = B.cascade_score(B.cascade_inputs(df))
    df = B.velocity(df)
    df = B.counterparty_switching(df)
    df = B.flow_balance(df)
    df = B.end_of_day_count(df)
    return B.bank_repeats(df)


PAIR_COLUMNS = ["txns_in_directed_pair", "asymmetric_pair_evidence_28d",
                "amount_asymmetry_with_counterparty"]
SWITCH_COLUMNS = ["bank_switch", "counterparty_diversity_7d", "counterparty_diversity_28d"]
CORRIDOR_COLUMNS = ["corridor_mean_amount_28d", "corridor_std_amount_28d"]
# the longest chain of sender frames: the 500-row cascade frequency over
# signals that themselves reach 501 rows back
SENDER_LOOKBACK = 1100


def feature_table(transfers: DataFrame, accounts: DataFrame,
                  min_corridor_rows: int = 1000, min_corridor_rate: float = 0.05,
                  rows_per_block: int = H.ROWS_PER_BLOCK) -> DataFrame:
    """Every per-transfer feature, with ``split``; histories restart per split.

    Sender histories (account and split), pair histories (account, split and
    receiver) and corridor histories (both banks and split) each get the block
    layout of :func:`history.prepare_rows` (``rows_per_block`` rows per block), so
    no history, however large, is one task; pair and corridor features join back
    on ``txn_id``. Transfers without a receiving bank have no corridor: its
    statistics are 0, as for the first rows of a corridor."""
    split = store(temporal_split(transfers), "feature-splits")
    df = hash_pii(bank_centrality(split, by=["split"]))
    df = round_flags(benford_digit(calendar_parts(cyclical_time(df))))
    df = pair_keys(df)
    df = entity_enrichment(df, accounts)
    corridors = learn_toxic_corridors(split.where(F.col("split") == "train"),
                                      min_corridor_rows, min_corridor_rate)
    df = account_hub_score(apply_corridors(df, corridors), by=["split"])
    entropy = counterparty_entropy(split, by=["split"]).withColumnRenamed("account", "_acct")
    df = (df.withColumn("_acct", F.upper(F.trim("account")))
          .join(entropy, ["split", "_acct"], "left").drop("_acct")
          .withColumn("counterparty_entropy_28d",
                      F.coalesce("counterparty_entropy_28d", F.lit(0.0))))
    # written once, as every layout below reads it
    df = store(df, "feature-rows")
    sender = F.concat_ws("\u0001", norm_account("account"), F.col("split"))
    pair = F.concat_ws("\u0001", sender, norm_account("counterparty"))
    pairs = H.prepare_rows(df, pair, rows_per_block=rows_per_block, lookback=512,
                           lookahead=1)
    pair_features = H.finish_rows(B.pair_asymmetry(pairs, by_receiver=False)).select(
        "txn_id", *PAIR_COLUMNS)
    banks = F.concat_ws("\u0001", "from_bank", "to_bank", "split")
    corridor_features = H.finish_rows(corridor_rolling(H.prepare_rows(
        df.where("to_bank IS NOT NULL"), banks, rows_per_block=rows_per_block, lookback=512))).select(
        "txn_id", *CORRIDOR_COLUMNS)
    switches = H.finish_rows(B.bank_switches(H.prepare_rows(
        df, sender, rows_per_block=rows_per_block, lookback=1))).select("txn_id", *SWITCH_COLUMNS)
    df = H.prepare_rows(df, sender, rows_per_block=rows_per_block,
                        lookback=SENDER_LOOKBACK)
    df = toxic_exposure(_history_features(df))
    return (H.finish_rows(df).join(switches, "txn_id").join(pair_features, "txn_id", "left")
            .join(corridor_features, "txn_id", "left").fillna(0.0, CORRIDOR_COLUMNS))


def write_feature_tables(df: DataFrame, out_dir: str) -> DataFrame:
    df.write.partitionBy("split").parquet(out_dir)
    return df.sparkSession.read.parquet(out_dir)


def run_build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    table = feature_table(feed(spark, data_dir), register(spark, data_dir))
    return write_feature_tables(table, scratch_path(spark, "features"))


def time_feature_table(transfers: DataFrame, accounts: DataFrame, salt: str = "ledgerscope",
                       min_corridor_rows: int = 1000,
                       min_corridor_rate: float = 0.05,
                       rows_per_block: int = H.ROWS_PER_BLOCK) -> DataFrame:
    """Features on true time windows: split, salted identifiers, calendar and
    amount features, entity counts, lifecycle, time-window counts, volumes
    and statistics, ratios, and the toxic-corridor exposure of the previous
    28 days with corridors learned on the training split.

    Only the lifecycle needs consecutive rows (block layout, one context
    row); the time-frame features run on whole histories keyed by
    (account, split), each over the few columns it needs, and join back on
    ``txn_id``."""
    split = temporal_split(transfers)
    df = cyclical_time(split)
    df = round_flags(benford_digit(df))
    df = entity_enrichment(df, accounts)
    corridors = learn_toxic_corridors(split.where(F.col("split") == "train"),
                                      min_corridor_rows, min_corridor_rate)
    sender = F.concat_ws("\u0001", norm_account("account"), F.col("split"))
    # written once, as every feature below reads it
    rows = store(apply_corridors(df, corridors).where("ts IS NOT NULL").withColumns(
        {H.OWNER: sender, H.TS_US: epoch_micros("ts")}), "time-feature-rows")
    df = H.finish_rows(B.account_lifecycle(H.prepare_rows(
        rows.drop(H.OWNER, H.TS_US), sender, rows_per_block=rows_per_block, lookback=1)))
    for features in (B.time_counts, B.time_volume, B.time_stats, time_toxic_exposure):
        found = features(rows, key=H.OWNER)
        df = df.join(found.select("txn_id", *[c for c in found.columns if c not in rows.columns]), "txn_id")
    df = df.withColumns({
        "txn_velocity_ratio": F.col("txn_count_24h") / (F.col("txn_count_7d") + 1),
        "amount_deviation_from_avg": F.try_divide(
            F.col("amount_paid") - F.col("mean_amount_paid_28d"),
            F.col("mean_amount_paid_28d") + 1),
        "amount_vs_max_ratio": F.try_divide(F.col("amount_paid"),
                                            F.col("max_amount_paid_28d") + 1),
        "avg_txn_size_28d": F.col("total_amount_paid_28d") / (F.col("txn_count_28d") + 1),
        "amount_cv_28d": F.try_divide(F.col("std_amount_paid_28d"),
                                      F.col("mean_amount_paid_28d") + B.EPS),
    })
    return hash_pii_salted(df, salt, drop_raw=False)


def run_build_time_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    table = time_feature_table(feed(spark, data_dir), register(spark, data_dir))
    return write_feature_tables(table, scratch_path(spark, "time-features"))


CHECKED_WORDS = ("burst", "entropy", "anomaly")


def validate_features(table: DataFrame, label: str = "is_laundering") -> DataFrame:
    """Checks of a written feature table, one row each: rows per split,
    column count, NULLs in every rolling column and in every column whose name
    mentions burst, entropy or anomaly, and rows per label."""
    spark = table.sparkSession
    watched = [c for c in table.columns
               if c in B.ROLLING_COLUMNS or any(w in c.lower() for w in CHECKED_WORDS)]
    per_split = table.groupBy("split").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("rows").alias("check"), F.col("split").alias("name"), "value")
    nulls = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in watched] or
                      [F.lit(0).alias("_none")])
    null_rows = [nulls.select(F.lit("nulls").alias("check"), F.lit(c).alias("name"),
                              F.col(c).cast("bigint").alias("value")) for c in watched]
    classes = table.groupBy(label).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("label").alias("check"), F.col(label).cast("string").alias("name"), "value")
    columns = spark.createDataFrame([("columns", "all", len(table.columns))],
                                    "check string, name string, value bigint")
    out = per_split.unionByName(columns).unionByName(classes)
    for part in null_rows:
        out = out.unionByName(part)
    return out


def run_validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_features(run_build_feature_tables(spark, data_dir))
