"""Laundering rings: accounts tied together by laundering transfers.

An investigator opens one case per ring instead of one per transfer, so every
account that laundering transfers connect, directly or through others, belongs
to the same ring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import norm_account
from ..functions.components import connected_components
from ..session import store
from ..sources.transfers import feed


def laundering_rings(transfers: DataFrame) -> DataFrame:
    """One row per account of a laundering transfer, with its ring.

    ``ring`` is the smallest account number of the ring. Its number of accounts
    and transfers and the time they span are repeated on each of its accounts.
    Transfers without a counterparty tie nothing together; one without a time
    counts, but does not move the span.
    """
    links = store(transfers.where((F.col("is_laundering") == 1) & F.col("counterparty").isNotNull())
                  .select("ts", norm_account("account").alias("a"), norm_account("counterparty").alias("b")),
                  "laundering-links")
    accounts = links.select(F.explode(F.array("a", "b")).alias("account")).distinct()
    roots = connected_components(links)
    members = store(accounts.join(roots, F.col("account") == F.col("node"), "left")
                    .select("account", F.coalesce("root", "account").alias("ring")), "ring-members")
    sizes = members.groupBy("ring").agg(F.count("*").alias("ring_accounts"))
    activity = (links.join(members, F.col("a") == F.col("account")).groupBy("ring")
                .agg(F.count("*").alias("ring_transfers"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return members.join(sizes.join(activity, "ring"), "ring").select(
        "account", "ring", "ring_accounts", "ring_transfers", "first_ts", "last_ts")


def run_laundering_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return laundering_rings(feed(spark, data_dir))
