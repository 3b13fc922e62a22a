"""Round trips: money that comes back to the account it left, over others.

Layering often ends where it began. A round trip is a chain of transfers, each
later than the one before, that returns to its first sender.

Every chain has one busiest account. Chains are put together from that account,
so no busy account is ever a stop between two others that are less busy: the
half-chains through an account stay few, even if it sends a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import epoch_micros, norm_account
from ..session import store
from ..sources.transfers import feed

DAY = 86_400_000_000  # microseconds
RANK_DIGITS = 15


def _ranked_transfers(transfers: DataFrame) -> DataFrame:
    """txn_id, ts, payer and payee between accounts that both pay and get paid.

    Accounts are written with their number of transfers in front, so that they
    sort from quiet to busy, and by name on ties.
    """
    moved = transfers.where("ts IS NOT NULL").select(
        "txn_id", "ts", norm_account("account").alias("payer"),
        norm_account("counterparty").alias("payee")).where("payer != payee")
    sides = [moved.select(F.col(side).alias("name"), F.lit(side).alias("side")) for side in ("payer", "payee")]
    counts = [F.count_if(F.col("side") == side) for side in ("payer", "payee")]
    through = sides[0].unionByName(sides[1]).groupBy("name").agg(
        F.least(*counts).alias("fewest"), F.count(F.lit(1)).alias("n")).where("fewest > 0")
    ranks = store(through.select("name", F.concat(
        F.lpad(F.col("n").cast("string"), RANK_DIGITS, "0"), "name").alias("ranked")), "account-ranks")
    for side in ("payer", "payee"):
        moved = moved.join(ranks.select(F.col("name").alias(side), F.col("ranked").alias(f"_{side}")), side)
    return store(moved.select("txn_id", "ts", F.col("_payer").alias("payer"), F.col("_payee").alias("payee")),
                 "round-trip-transfers")


def _meet(left: DataFrame, right: DataFrame, keys: list[str], days: int) -> DataFrame:
    """Join on ``keys``, leaving out most pairs more than ``days`` apart. Keeps ``ts`` of ``left``."""
    period = F.floor(epoch_micros("ts") / (days * DAY))
    nearby = right.withColumn("period", F.explode(F.array(period - 1, period, period + 1))).drop("ts")
    return left.withColumn("period", period).join(nearby, [*keys, "period"]).drop("period")


def _within(steps: str, days: int) -> F.Column:
    times = F.col(f"{steps}.ts")
    return F.array_max(times) <= F.array_min(times) + F.make_dt_interval(F.lit(days))


def round_trips(transfers: DataFrame, longest: int = 4, days: int = 7) -> DataFrame:
    """Every round trip of 2 to ``longest`` transfers (4 at most) within ``days``.

    Returns txn_ids in time order, their number ``transfers``, ``origin`` (the
    first sender), start_ts and end_ts. No account sends twice in a round trip.
    Expects one row per ``txn_id``. Transfers without a time, an unknown side or
    to oneself are in none; simultaneous transfers never follow each other.
    """
    if longest not in (2, 3, 4):
        raise ValueError("round trips have 2, 3 or 4 transfers")
    moved = _ranked_transfers(transfers)
    step = F.array(F.struct("ts", "txn_id", "payer")).alias("steps")
    onward = moved.select(F.col("payer").alias("via"), F.col("payee").alias("stop"), "ts", step)
    leaving = moved.where("payer > payee").select(
        F.col("payer").alias("hub"), F.col("payee").alias("via"), "ts", step.alias("first"))
    paths = (_meet(leaving, onward, ["via"], days).where("stop <= hub")
             .withColumn("steps", F.concat("first", "steps")).drop("first").where(_within("steps", days)))
    found = paths.where("stop = hub").select("steps")
    if longest > 2:
        returning = moved.where("payer < payee").select(
            F.col("payee").alias("hub"), F.col("payer").alias("stop"), "ts", step.alias("last"))
        ends = returning.withColumn("other", F.lit(None).cast("string"))
        if longest > 3:
            before = moved.select(F.col("payer").alias("stop"), F.col("payee").alias("other"), "ts", step)
            ends = ends.unionByName(
                _meet(returning.withColumnRenamed("stop", "other"), before, ["other"], days)
                .where("stop < hub").withColumn("last", F.concat("steps", "last")).drop("steps")
                .where(_within("last", days)))
        found = found.unionByName(
            _meet(paths.where("stop < hub"), ends, ["hub", "stop"], days)
            .where("other IS NULL OR other != via").select(F.concat("steps", "last").alias("steps")))
    # around the circle, time may fall only once: from the last transfer to the first
    n = F.size("steps")
    rising = F.filter("steps", lambda s, i: s["ts"] < F.get(F.col("steps.ts"), (i + 1) % n))
    in_order = F.array_sort("steps")
    return (found.where((F.size(rising) == n - 1) & _within("steps", days))
            .select(in_order.alias("steps"))
            .select(F.col("steps.txn_id").alias("txn_ids"), F.size("steps").alias("transfers"),
                    F.substr(F.col("steps")[0]["payer"], F.lit(RANK_DIGITS + 1)).alias("origin"),
                    F.col("steps")[0]["ts"].alias("start_ts"), F.element_at("steps", -1)["ts"].alias("end_ts")))


def run_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_trips(feed(spark, data_dir, timed=True))


ROUND_TRIPS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT txn_id, ts, upper(trim(account)) AS a, upper(trim(counterparty)) AS b FROM transfers
  WHERE ts IS NOT NULL AND upper(trim(account)) <> upper(trim(counterparty))),
p AS (
  SELECT [txn_id] AS ids, [a] AS senders, b AS last, ts AS start_ts, ts AS end_ts FROM e
  UNION ALL
  SELECT list_append(ids, txn_id), list_append(senders, a), b, start_ts, ts FROM p JOIN e ON a = last
  WHERE len(ids) < 4 AND ts > end_ts AND ts <= start_ts + INTERVAL 7 DAY AND NOT list_contains(senders, a)
    AND (len(ids) < 3 OR b = senders[1]))
SELECT ids AS txn_ids, CAST(len(ids) AS INT) AS transfers, senders[1] AS origin, start_ts, end_ts
FROM p WHERE last = senders[1]
"""
