"""Samples, holdouts, folds and class weights for model training.

Every random choice is a function of a seed and ``txn_id`` only
(:func:`uniform_hash`), so results repeat across runs, partitionings and
engines. Exact per-class counts come from a distributed position within the
class (:mod:`ledgerscope.functions.ranking`), never from a window over the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import uniform_hash
from ..functions.ranking import positions, quantile_bucket, uniform_bucket
from ..sources.transfers import feed

LABEL = "is_laundering"


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct ``txn_id`` with its label and raw columns."""
    return feed(spark, data_dir)


def label_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per label (a handful of values) as a driver-side dict."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def random_sample(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    return df.where(uniform_hash(seed, "txn_id") < fraction)


def run_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return random_sample(model_input(spark, data_dir), 0.1, 42).select("txn_id")


def systematic_sample(df: DataFrame, frac: float = 0.1, order: str = "txn_id") -> DataFrame:
    """Rows at positions 0, k, 2k, ... in ``order`` with ``k = int(1 / frac)``."""
    k = int(1 / frac)
    ranked = positions(quantile_bucket(df, order), "_bucket", [order])
    return ranked.where(F.col("position") % k == 0).drop("_bucket")


def run_systematic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return systematic_sample(model_input(spark, data_dir)).select("txn_id", "position")


SYSTEMATIC_SAMPLE_SQL = """
WITH t AS (SELECT DISTINCT txn_id FROM transfers),
p AS (SELECT txn_id, row_number() OVER (ORDER BY txn_id) - 1 AS position FROM t)
SELECT txn_id, position FROM p WHERE position % 10 = 0
"""


def class_positions(df: DataFrame, seed: int = 42, label: str = LABEL,
                    n_rows: int | None = None) -> DataFrame:
    """``class_pos``: 0-based position of the row in a seeded random order of
    its label's rows. ``n_rows``, the table's size, is counted if not given."""
    u = uniform_hash(seed, "txn_id")
    n_rows = df.count() if n_rows is None else n_rows
    keyed = df.withColumn("_u", u).withColumn("_bucket", uniform_bucket(F.col("_u"), n_rows))
    ranked = positions(keyed, "_bucket", ["_u", "txn_id"], by=[label], name="class_pos")
    return ranked.drop("_u", "_bucket")


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42,
                     label: str = LABEL) -> DataFrame:
    """``split`` = test for ``ceil(test_size * n)`` random rows of each label."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    ranked = class_positions(df, seed, label).join(F.broadcast(counts), label)
    cut = F.ceil(F.col("_n") * F.lit(float(test_size)))
    return (ranked.withColumn("split", F.when(F.col("class_pos") < cut, "test")
                              .otherwise("train"))
            .drop("_n", "class_pos"))


def run_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(model_input(spark, data_dir)).select("txn_id", LABEL, "split")


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = LABEL) -> DataFrame:
    """``fold`` in 0..k-1; fold sizes within a label differ by at most one."""
    return (class_positions(df, seed, label)
            .withColumn("fold", (F.col("class_pos") % k).cast("int")).drop("class_pos"))


def run_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_folds(model_input(spark, data_dir)).select("txn_id", LABEL, "fold")


def per_class_sample(df: DataFrame, frac: float = 0.001, max_samples: int = 50_000,
                     seed: int = 42, label: str = LABEL) -> DataFrame:
    """``min(int(N * frac), max_samples) // 2`` random rows of each label."""
    n_total = df.count()
    per_class = min(int(n_total * frac), max_samples) // 2
    return (class_positions(df, seed, label, n_total).where(F.col("class_pos") < per_class)
            .drop("class_pos"))


def run_per_class_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_class_sample(model_input(spark, data_dir)).select("txn_id", LABEL)


def under_sample(df: DataFrame, ratio: float = 1.0, seed: int = 42,
                 label: str = LABEL) -> DataFrame:
    """All positives and exactly ``min(int(pos * ratio), neg)`` random negatives."""
    counts = label_counts(df, label)
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    keep = min(int(pos * ratio), neg)
    ranked = class_positions(df, seed, label, sum(counts.values()))
    return (ranked.where((F.col(label) == 1) | (F.col("class_pos") < keep))
            .drop("class_pos"))


def run_under_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return under_sample(model_input(spark, data_dir)).select("txn_id", LABEL)


# --------------------------------------------------------------------------
# sample weights

def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights: ``N / (C * n_label)``; each label's weights sum to N / C."""
    counts = label_counts(df, label)
    n, c = sum(counts.values()), len(counts)
    weight = F.lit(None).cast("double")
    for value, cnt in counts.items():
        weight = F.when(F.col(label) == value, F.lit(n / (c * cnt))).otherwise(weight)
    return df.withColumn("weight", weight)


def positive_weights(df: DataFrame, multiplier: float = 1.0, label: str = LABEL) -> DataFrame:
    """Positives weigh ``multiplier * neg / max(pos, 1)``, negatives 1."""
    counts = label_counts(df, label)
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    w = multiplier * neg / max(pos, 1)
    return df.withColumn("weight", F.when(F.col(label) == 1, F.lit(float(w)))
                         .otherwise(F.lit(1.0)))


def focal_weights(df: DataFrame, factor: float = 2.5, label: str = LABEL) -> DataFrame:
    """Positive weights scaled by ``factor`` over the class ratio."""
    return positive_weights(df, factor, label)


def run_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_weights(model_input(spark, data_dir)).select("txn_id", LABEL, "weight")


def run_positive_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return positive_weights(model_input(spark, data_dir)).select("txn_id", LABEL, "weight")


def run_focal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return focal_weights(model_input(spark, data_dir)).select("txn_id", LABEL, "weight")


_W = """WITH t AS (SELECT DISTINCT txn_id, is_laundering FROM transfers),
c AS (SELECT count(*) FILTER (WHERE is_laundering = 1) AS pos,
  count(*) FILTER (WHERE is_laundering = 0) AS neg, count(*) AS n,
  count(DISTINCT is_laundering) AS k FROM t),
l AS (SELECT is_laundering, count(*) AS nl FROM t GROUP BY 1)"""

CLASS_WEIGHTS_SQL = _W + """
SELECT txn_id, is_laundering, n / (k * nl) AS weight FROM t JOIN l USING (is_laundering), c
"""

POSITIVE_WEIGHTS_SQL = _W + """
SELECT txn_id, is_laundering,
  CASE WHEN is_laundering = 1 THEN neg / greatest(pos, 1) ELSE 1.0 END AS weight FROM t, c
"""

FOCAL_WEIGHTS_SQL = _W + """
SELECT txn_id, is_laundering,
  CASE WHEN is_laundering = 1 THEN 2.5 * neg / greatest(pos, 1) ELSE 1.0 END AS weight FROM t, c
"""
