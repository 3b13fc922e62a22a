"""Exact quantiles without gathering a group into one task.

Spark's exact ``percentile`` keeps every value of a group in one aggregation
buffer, which a group holding a third of a 100 TB table cannot afford. Here an
approximate sketch (``percentile_approx``, bounded memory, merged map-side)
brackets each target rank; one pass counts the values below each bracket, and
only the distinct values inside the brackets are ranked exactly. A bracket
that misses its rank (possible for tiny groups) widens to the whole range, so
the result is exact in every case.

Quantiles interpolate linearly between the two nearest ranks, so the median
of an even count is the mean of the two middle values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..session import store

_INF = float("inf")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = (), accuracy: int = 100_000,
                    names: Sequence[str] | None = None) -> DataFrame:
    """One row per group of ``by`` with ``n`` and one column per probability.

    NULL and NaN values are ignored; a group with no values gets NULLs.
    """
    by = list(by)
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    if not by:
        keyed = df.withColumn("_g", F.lit(0))
        return exact_quantiles(keyed, value, probs, ["_g"], accuracy, names).drop("_g")
    margin = 4.0 / accuracy
    data = df.select(*by, F.col(value).cast("double").alias("_v"))
    data = data.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    bracket_probs = []
    for p in probs:
        bracket_probs += [max(0.0, p - margin), min(1.0, p + margin)]
    stats = data.groupBy(*by).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", bracket_probs, accuracy).alias("_b"))
    cols = {}
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        cols[f"_k1_{i}"] = F.floor(h).cast("bigint")
        cols[f"_k2_{i}"] = F.ceil(h).cast("bigint")
        cols[f"_w_{i}"] = h - F.floor(h)
        cols[f"_lo_{i}"] = F.col("_b")[2 * i]
        cols[f"_hi_{i}"] = F.col("_b")[2 * i + 1]
    # a few numbers per group: as a stored table they are broadcast by size, and
    # the values themselves are never exchanged on the group
    stats = store(stats.withColumns(cols).drop("_b"), "quantile-brackets")

    joined = data.join(stats, by, "inner")
    counts = []
    for i in range(len(probs)):
        counts.append(F.count_if(F.col("_v") < F.col(f"_lo_{i}")).alias(f"_clt_{i}"))
        counts.append(F.count_if(F.col("_v") <= F.col(f"_hi_{i}")).alias(f"_cle_{i}"))
    checked = joined.groupBy(*by).agg(*counts)
    stats = stats.join(checked, by, "inner")
    fixed = {}
    for i in range(len(probs)):
        lo_ok = F.col(f"_clt_{i}") <= F.col(f"_k1_{i}")
        hi_ok = F.col(f"_cle_{i}") > F.col(f"_k2_{i}")
        fixed[f"_lo_{i}"] = F.when(lo_ok, F.col(f"_lo_{i}")).otherwise(F.lit(-_INF))
        fixed[f"_hi_{i}"] = F.when(hi_ok, F.col(f"_hi_{i}")).otherwise(F.lit(_INF))
        fixed[f"_clt_{i}"] = F.when(lo_ok, F.col(f"_clt_{i}")).otherwise(F.lit(0))
    stats = store(stats.withColumns(fixed), "quantile-bounds")

    in_any = F.lit(False)
    for i in range(len(probs)):
        in_any = in_any | F.col("_v").between(F.col(f"_lo_{i}"), F.col(f"_hi_{i}"))
    bounds = stats.select(*by, *[F.col(f"_lo_{i}") for i in range(len(probs))],
                          *[F.col(f"_hi_{i}") for i in range(len(probs))])
    cand = data.join(bounds, by, "inner").where(in_any).groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))

    cand = cand.join(stats, by, "inner")
    picks = []
    for i in range(len(probs)):
        inside = F.col("_v").between(F.col(f"_lo_{i}"), F.col(f"_hi_{i}"))
        w = Window.partitionBy(*by).orderBy("_v").rowsBetween(
            Window.unboundedPreceding, 0)
        cum = F.col(f"_clt_{i}") + F.sum(F.when(inside, F.col("_c")).otherwise(0)).over(w)
        cand = cand.withColumn(f"_cum_{i}", cum)
        v1 = F.min(F.when(inside & (F.col(f"_cum_{i}") > F.col(f"_k1_{i}")), F.col("_v")))
        v2 = F.min(F.when(inside & (F.col(f"_cum_{i}") > F.col(f"_k2_{i}")), F.col("_v")))
        picks += [v1.alias(f"_v1_{i}"), v2.alias(f"_v2_{i}"),
                  F.first(f"_w_{i}").alias(f"_ww_{i}")]
    picked = cand.groupBy(*by).agg(*picks)
    out_cols = []
    for i, name in enumerate(names):
        v1, v2, w = F.col(f"_v1_{i}"), F.col(f"_v2_{i}"), F.col(f"_ww_{i}")
        out_cols.append(F.when(w == 0, v1).otherwise(v1 + w * (v2 - v1)).alias(name))
    result = picked.select(*by, *out_cols)
    sizes = stats.select(*by, F.col("_n").alias("n"))
    return sizes.join(result, by, "left")


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (),
                 name: str = "median") -> DataFrame:
    return exact_quantiles(df, value, [0.5], by, names=[name])
