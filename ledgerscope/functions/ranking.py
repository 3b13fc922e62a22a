"""Global positions and running sums without a single-task window.

A window with no partition key (a global ``row_number`` or cumulative sum)
runs in one task over the whole table. Here rows are first put into buckets
whose order agrees with the wanted order: fixed-width buckets of a uniform
hash, or quantile buckets of the ordering key. A bucket holds about
``ROWS_PER_BUCKET`` rows however large the table is. Bucket totals form a small
table, about a millionth of the data; its running totals give each bucket's offset, and the exact window then runs
inside each bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000


def uniform_bucket(u: Column, rows: int) -> Column:
    """Bucket of a number uniform in [0, 1): order-preserving, balanced, and as
    many as ``rows`` rows need (a few at least, so that small tables spread)."""
    buckets = max(16, -(-rows // ROWS_PER_BUCKET))
    return F.least(F.floor(u * buckets), F.lit(buckets - 1)).cast("int")


def quantile_bucket(df: DataFrame, key: str, buckets: int | None = None,
                    out: str = "_bucket", rel_error: float = 1e-4,
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add an order-preserving bucket of ``key`` from its approximate quantiles.

    Without an explicit ``buckets`` the count is sized so a bucket holds about
    ``rows_per_bucket`` rows. Only the bucket boundaries reach the driver.
    """
    if buckets is None:
        buckets = max(1, -(-df.count() // rows_per_bucket))
    if buckets <= 1:
        return df.withColumn(out, F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    inner = df.approxQuantile(key, probs, min(rel_error, 0.25 / buckets))
    splits = [float("-inf")] + sorted(set(float(x) for x in inner)) + [float("inf")]
    casted = df.withColumn("_bkey", F.col(key).cast("double"))
    bucketizer = Bucketizer(splits=splits, inputCol="_bkey", outputCol=out,
                            handleInvalid="keep")
    return bucketizer.transform(casted).drop("_bkey").withColumn(out, F.col(out).cast("int"))


def running_sums(df: DataFrame, bucket: str, order: Sequence[Column | str],
                 sums: dict[str, Column], by: Sequence[str] = (),
                 inclusive: bool = True, broadcast_offsets: bool = True) -> DataFrame:
    """Add cumulative sums of ``sums`` in the order (``by`` groups, then
    ``bucket``, then ``order``). ``bucket`` must not decrease along the order.

    With ``inclusive`` the current row is counted.
    """
    by = list(by)
    parts = {f"_x_{name}": expr for name, expr in sums.items()}
    df = df.withColumns(parts)
    totals = df.groupBy(*by, bucket).agg(*[F.sum(c).alias(f"_t{c}") for c in parts])
    # one row per (group, bucket): bounded by the bucket count, not the data
    w_off = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))) \
        .orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, bucket, *[
        F.coalesce(F.sum(f"_t{c}").over(w_off), F.lit(0)).alias(f"_o{c}") for c in parts])
    # offsets have one row per (group, bucket): broadcast when the groups are
    # few (labels), a plain join when they grow with the data (senders)
    offsets = F.broadcast(offsets) if broadcast_offsets else offsets
    joined = df.join(offsets, [*by, bucket], "inner")
    frame = Window.partitionBy(*by, bucket).orderBy(*order)
    frame = frame.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    out = joined.withColumns({
        name: F.col(f"_o_x_{name}") + F.coalesce(F.sum(f"_x_{name}").over(frame), F.lit(0))
        for name in sums})
    return out.drop(*parts, *[f"_o{c}" for c in parts])


def positions(df: DataFrame, bucket: str, order: Sequence[Column | str],
              by: Sequence[str] = (), name: str = "position",
              broadcast_offsets: bool = True) -> DataFrame:
    """0-based position of each row in its ``by`` group under ``order``."""
    out = running_sums(df, bucket, order, {name: F.lit(1)}, by, inclusive=False,
                       broadcast_offsets=broadcast_offsets)
    return out.withColumn(name, F.col(name).cast("bigint"))
