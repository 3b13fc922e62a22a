"""Money trails: where laundered money went after each known laundering transfer.

An investigator starts from the transfers already found to be laundering and
wants every transfer that may have passed that money on, with the way back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import epoch_micros, norm_account
from ..session import store
from ..sources.transfers import feed

HOUR = 3_600_000_000  # microseconds


def _hour(at: str) -> F.Column:
    return F.col(at) - F.pmod(F.col(at), F.lit(HOUR))


def latest_arrivals(moments: DataFrame, arrivals: DataFrame, hours: int) -> DataFrame:
    """``moments`` (account, at) with ``previous``, the latest arrival before each.

    ``arrivals`` (account, at, txn_id) count for ``hours`` after they came in;
    ``previous`` is NULL where none does. Accounts are cut into hours. An hour's
    last arrival is handed to each of the next ``hours`` hours, so no task needs
    more than one hour of an account.
    """
    came = arrivals.select("account", "at", _hour("at").alias("hour"),
                           F.struct("at", "txn_id").alias("arrival"))
    last = came.groupBy("account", "hour").agg(F.max("arrival").alias("arrival"))
    later = F.explode(F.sequence(F.col("hour") + HOUR, F.col("hour") + hours * HOUR, F.lit(HOUR)))
    handed = (last.select("account", "arrival", later.alias("hour"))
              .select("account", (F.col("hour") - 1).alias("at"), "hour", "arrival"))
    asked = moments.select("account", "at", _hour("at").alias("hour"),
                           F.lit(None).cast(came.schema["arrival"].dataType).alias("arrival"),
                           F.lit(True).alias("asked"))
    before = (Window.partitionBy("account", "hour").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, -1))
    found = (asked.unionByName(came.unionByName(handed), allowMissingColumns=True)
             .withColumn("arrival", F.max("arrival").over(before)).where("asked"))
    in_time = F.col("arrival.at") >= F.col("at") - hours * HOUR
    return found.select("account", "at", F.when(in_time, F.col("arrival.txn_id")).alias("previous"))


def money_trail(transfers: DataFrame, hours: int = 24) -> DataFrame:
    """Transfers that may carry laundered money on: txn_id, hop, previous_txn_id.

    A transfer follows another if its sender received the other at most
    ``hours`` earlier. Laundering transfers have hop 0; any other transfer that
    follows a traced one is one hop further than the nearest of those, and
    ``previous_txn_id`` names the latest of the nearest (the largest id on
    ties). Transfers without a time are left out; unknown accounts match nothing.

    All transfers that an account sends at one moment follow the same ones, so
    each hop looks up distinct moments: those of accounts that the last hop's
    transfers paid, unless they are reached already. Hops are written to the shared folder one after the other.
    """
    rows = store(transfers.where(F.col("ts").isNotNull()).select(
        "txn_id", epoch_micros("ts").alias("at"), norm_account("account").alias("account"),
        norm_account("counterparty").alias("payee"),
        F.coalesce(F.col("is_laundering") == 1, F.lit(False)).alias("known")), "trail-transfers")
    known, others = rows.where("known"), rows.where("NOT known AND account IS NOT NULL")
    moments = store(others.select("account", "at").distinct(), "trail-moments")
    carriers, reached = known, []
    while True:
        arrivals = store(carriers.where("payee IS NOT NULL").groupBy(F.col("payee").alias("account"), "at")
                         .agg(F.max("txn_id").alias("txn_id")), "trail-arrivals")
        waiting = moments.join(arrivals.select("account").distinct(), "account", "left_semi")
        if reached:
            waiting = waiting.join(reduce(DataFrame.unionByName, reached), ["account", "at"], "left_anti")
        hop = store(latest_arrivals(waiting, arrivals, hours).where("previous IS NOT NULL"), "trail-hop")
        if hop.isEmpty():
            break
        reached.append(hop.withColumn("hop", F.lit(len(reached) + 1)))
        carriers = others.join(hop, ["account", "at"])
    start = known.select("txn_id", F.lit(0).alias("hop"), F.lit(None).cast("bigint").alias("previous_txn_id"))
    if not reached:
        return start
    followed = others.join(reduce(DataFrame.unionByName, reached), ["account", "at"])
    return start.unionByName(followed.select("txn_id", "hop", F.col("previous").alias("previous_txn_id")))


def run_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    return money_trail(feed(spark, data_dir, timed=True))
