"""Time-based train / validation / test split.

With ``m`` the latest transfer time, train is ``ts < m - 14 days``, validation
``m - 14 days <= ts < m - 7 days`` and test ``ts >= m - 7 days``; durations are
exact (zone-free timestamps have no daylight-saving steps). ``m`` is a scalar
subquery, so the split stays one lazy plan that Catalyst can push into scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.transfers import feed

SPLITS = ("train", "val", "test")


def split_column(latest: Column, val_days: int = 14, test_days: int = 7) -> Column:
    ts = F.col("ts")
    val_start = latest - F.make_dt_interval(F.lit(val_days))
    test_start = latest - F.make_dt_interval(F.lit(test_days))
    return (F.when(ts < val_start, F.lit("train"))
            .when(ts < test_start, F.lit("val"))
            .otherwise(F.lit("test")))


def temporal_split(transfers: DataFrame, val_days: int = 14, test_days: int = 7) -> DataFrame:
    """Add ``split`` to every row with a timestamp (rows without one are left out)."""
    timed = transfers.where(F.col("ts").isNotNull())
    latest = timed.select(F.max("ts")).scalar()
    return timed.withColumn("split", split_column(latest, val_days, test_days))


def write_splits(df: DataFrame, out_dir: str) -> DataFrame:
    """Write rows partitioned by ``split`` and return per-split row counts."""
    df.write.partitionBy("split").parquet(out_dir)
    return (df.sparkSession.read.parquet(out_dir).groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows")))


def run_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = temporal_split(feed(spark, data_dir))
    out = scratch_path(spark, "splits")
    write_splits(split, f"{out}/rows").coalesce(1).write.option("header", True).csv(f"{out}/row-counts")
    return spark.read.parquet(f"{out}/rows").select("txn_id", "ts", "split")


TEMPORAL_SPLIT_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers WHERE ts IS NOT NULL),
m AS (SELECT max(ts) AS m FROM t)
SELECT txn_id, ts, CASE WHEN ts < m - INTERVAL 14 DAY THEN 'train'
  WHEN ts < m - INTERVAL 7 DAY THEN 'val' ELSE 'test' END AS split
FROM t, m
"""

SPLIT_CTE = """t0 AS (SELECT DISTINCT * FROM transfers WHERE ts IS NOT NULL),
m AS (SELECT max(ts) AS m FROM t0),
t AS (SELECT t0.*, CASE WHEN ts < m - INTERVAL 14 DAY THEN 'train'
  WHEN ts < m - INTERVAL 7 DAY THEN 'val' ELSE 'test' END AS split FROM t0, m)"""
