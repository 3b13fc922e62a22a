"""Choosing and cleaning numeric model inputs.

Learned values (medians) come from the training rows only and are then
applied to every split. Medians are exact and computed without collecting a
column into one task (:mod:`ledgerscope.functions.quantiles`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import finite_or_null, is_gap
from ..functions.quantiles import exact_quantiles
from ..sources.transfers import feed
from .splits import SPLIT_CTE, temporal_split

IDENTIFIERS = ("txn_id", "is_laundering")
AMOUNTS = ("amount_paid", "amount_received")


def numeric_features(df: DataFrame, exclude=IDENTIFIERS) -> list[str]:
    """Numeric columns of the schema, minus the excluded names (exact match)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


def screen_features(df: DataFrame, candidates: list[str] | None = None,
                    max_missing: float = 0.5) -> DataFrame:
    """Missing rate and sample variance per candidate column, and whether it
    is kept (missing rate below ``max_missing`` and variance above 0).

    One aggregation pass computes every column's statistics.
    """
    candidates = candidates or numeric_features(df)
    aggs = []
    for c in candidates:
        x = F.col(c).cast("double")
        gap = x.isNull() | F.isnan(x)
        aggs += [F.avg(gap.cast("double")).alias(f"m_{c}"),
                 F.var_samp(F.when(~gap, x)).alias(f"v_{c}")]
    row = df.agg(*aggs)
    parts = [row.select(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("missing_rate"),
                        F.col(f"v_{c}").alias("variance")) for c in candidates]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("kept", (F.col("missing_rate") < max_missing)
                          & F.coalesce(F.col("variance") > 0, F.lit(False)))


def run_screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen_features(feed(spark, data_dir))


SCREEN_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
l AS (SELECT 'amount_received' AS column_name, amount_received AS v FROM t
  UNION ALL SELECT 'amount_paid', amount_paid FROM t)
SELECT column_name, avg(CASE WHEN v IS NULL OR isnan(v) THEN 1.0 ELSE 0.0 END) AS missing_rate,
  var_samp(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS variance,
  avg(CASE WHEN v IS NULL OR isnan(v) THEN 1.0 ELSE 0.0 END) < 0.5
    AND coalesce(var_samp(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) > 0, false) AS kept
FROM l GROUP BY column_name
"""


def fit_medians(train: DataFrame, columns=AMOUNTS) -> dict[str, float]:
    """Exact median of the finite values of each column; 0 when none."""
    long = reduce(DataFrame.unionByName, [
        train.select(F.lit(c).alias("_col"), finite_or_null(F.col(c).cast("double")).alias("_x"))
        for c in columns])
    rows = exact_quantiles(long, "_x", [0.5], ["_col"], names=["median"]).collect()
    found = {r["_col"]: r["median"] for r in rows}
    return {c: float(found[c]) if found.get(c) is not None else 0.0 for c in columns}


def impute(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """NULL, NaN and infinities become the given per-column value."""
    return df.withColumns({c: F.when(is_gap(c), F.lit(v)).otherwise(F.col(c).cast("double"))
                           for c, v in medians.items()})


def median_impute(split: DataFrame, columns=AMOUNTS) -> DataFrame:
    """Fill gaps in every split with the training split's medians."""
    medians = fit_medians(split.where(F.col("split") == "train"), columns)
    return impute(split, medians)


def run_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    split = temporal_split(feed(spark, data_dir))
    return median_impute(split).select("txn_id", "amount_paid", "amount_received")


MEDIAN_IMPUTE_SQL = "WITH " + SPLIT_CTE + """,
med AS (SELECT coalesce(median(amount_paid) FILTER (WHERE split = 'train' AND NOT isnan(amount_paid) AND NOT isinf(amount_paid)), 0) AS mp,
  coalesce(median(amount_received) FILTER (WHERE split = 'train' AND NOT isnan(amount_received) AND NOT isinf(amount_received)), 0) AS mr FROM t)
SELECT txn_id,
  CASE WHEN amount_paid IS NULL OR isnan(amount_paid) OR isinf(amount_paid) THEN mp ELSE amount_paid END AS amount_paid,
  CASE WHEN amount_received IS NULL OR isnan(amount_received) OR isinf(amount_received) THEN mr ELSE amount_received END AS amount_received
FROM t, med
"""


def median_mad(df: DataFrame, columns=AMOUNTS) -> DataFrame:
    """Median of finite values and median absolute deviation after filling
    gaps with that median, per column."""
    medians = fit_medians(df, columns)
    filled = impute(df, medians)
    long = reduce(DataFrame.unionByName, [
        filled.select(F.lit(c).alias("column_name"),
                      F.abs(F.col(c) - F.lit(medians[c])).alias("_dev")) for c in columns])
    mad = exact_quantiles(long, "_dev", [0.5], ["column_name"], names=["mad"]).drop("n")
    med = df.sparkSession.createDataFrame(list(medians.items()), "column_name string, median double")
    return med.join(mad, "column_name", "left").select("column_name", "median", "mad")


def run_median_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_mad(feed(spark, data_dir))


MEDIAN_MAD_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
l AS (SELECT 'amount_paid' AS column_name, amount_paid AS v FROM t
  UNION ALL SELECT 'amount_received', amount_received FROM t),
m AS (SELECT column_name, coalesce(median(v) FILTER (WHERE NOT isnan(v) AND NOT isinf(v)), 0) AS med FROM l GROUP BY 1),
f AS (SELECT l.column_name, CASE WHEN v IS NULL OR isnan(v) OR isinf(v) THEN med ELSE v END AS x, med
  FROM l JOIN m USING (column_name))
SELECT column_name, any_value(med) AS median, median(abs(x - med)) AS mad FROM f GROUP BY 1
"""
