"""Mixing document sources to target weights.

Every source has a budget of words. Whole passes over the source come first;
the rest of the budget is spent on documents whose hash lies below a threshold.
The threshold is found by histograms: words are summed by hash bucket, running
sums show in which bucket the budget runs out, and only that bucket is split
into finer ones. A document's hash never changes, so a larger budget takes
every document that a smaller one takes, and nothing is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm.common import WORD, read_table, stored

#: Bits of a document's hash, and how many each level of histograms resolves.
HASH_BITS, LEVEL_BITS = 60, 10


def targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Word budgets of sources, as (source, source_size, target).

    ``sizes`` has one row per source. Sources in code-point order, NULL last,
    take the ``weights`` in turn. The budgets add up to ``share`` times all
    words, but none exceeds ``repeats`` times its source; what a full source
    cannot take is shared out again by weight.

    Sources are full in the order of their size per weight. Running sums in
    that order tell how much each further source would leave for the others.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    order = [F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source")]
    fuller = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    full = F.lit(float(repeats)) * F.col("source_size")
    left = (F.lit(float(share)) * F.sum("source_size").over(everywhere)
            - repeats * F.coalesce(F.sum("source_size").over(fuller), F.lit(0)))
    heavy = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    levels = weighted.withColumns({"full": full, "level": F.try_divide(left, heavy)})
    # the first source that its share does not fill sets the level for all after it
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.struct(*order, "level"))).over(everywhere)
    return levels.withColumn("open", open_level["level"]).select(
        "source", "source_size",
        F.coalesce(F.least("full", F.col("open") * F.col("weight")), "full").alias("target"))


def thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """``budgets`` with the ``threshold`` below which hashes spend its ``rest``.

    ``docs`` has (source, size, hash). Level by level, the running sum of a
    histogram finds the bucket in which a source's budget runs out. The last
    such bucket, of one document or of equal hashes, goes where it comes closer
    to the target.
    """
    found = budgets.withColumns({"low": F.lit(0).cast("bigint"), "edge": F.lit(0).cast("bigint")})
    width = 1 << HASH_BITS
    while width > 1:
        whole, width = width, width >> LEVEL_BITS
        near = (docs.join(found.select(F.col("source").alias("of"), "low", "rest"), F.col("source").eqNullSafe(F.col("of")))
                .where((F.col("rest") > 0) & (F.col("hash") >= F.col("low")) & (F.col("hash") < F.col("low") + whole)))
        buckets = (near.groupBy("source", "low", "rest", F.shiftright(F.col("hash") - F.col("low"), width.bit_length() - 1)
                                .alias("bucket")).agg(F.sum("size").alias("edge"), F.count("*").alias("docs")))
        so_far = F.sum("edge").over(Window.partitionBy("source").orderBy("bucket"))
        last = (buckets.withColumn("so_far", so_far)
                .where((F.col("so_far") >= F.col("rest")) & (F.col("so_far") - F.col("edge") < F.col("rest")))
                .select(F.col("source").alias("of"), (F.col("low") + F.col("bucket") * width).alias("low"),
                        (F.col("rest") - F.col("so_far") + F.col("edge")).alias("rest"), "edge", "docs"))
        found = stored(budgets.drop("rest").join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
                       .fillna({"low": 0, "rest": 0.0, "edge": 0, "docs": 0}), "budget-edges")
        if (found.agg(F.max("docs")).first()[0] or 0) <= 1:
            break
    closer = (F.col("edge") > 0) & (2 * F.col("rest") >= F.col("edge"))
    return found.withColumn("threshold", F.col("low") + F.when(closer, width).otherwise(0)).drop("low", "rest", "edge", "docs")


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """``docs`` with ``source_size``, its source's ``target`` and ``taken``.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (its words). ``taken``
    counts the words of a document that the mix uses, every repeat included: a
    multiple of its size. NULL is a source like any other, and a NULL size
    counts as 0. Rows with equal ``doc_id`` are taken alike. An empty table gives
    an empty result; input columns named like an added one are replaced.
    """
    docs = docs.drop("source_size", "target", "taken").withColumn("size", F.coalesce("size", F.lit(0)).cast("bigint"))
    place = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    slim = stored(docs.select("source", "size", place.alias("hash")), "sizes")
    budgets = stored(targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats)
                     .withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                     .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "budgets")
    plan = thresholds(slim, budgets).withColumnRenamed("source", "_of")
    times = F.col("passes") + F.when(place < F.col("threshold"), 1).otherwise(0)
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("_of")))
            .select(*docs.columns, "source_size", "target", (F.col("size") * times).alias("taken")))


def words(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """The mix itself: every document as often as it is taken, without empty ones."""
    sized = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", words(F.col("text")).alias("size"))
    taken = mix(sized, weights, share, repeats).where("taken > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int")))).select("doc.*")


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document."""
    docs = read_table(spark, folder, "documents")
    return mix(stored(docs.select("doc_id", "source", words(F.col("text")).alias("size")), "document-sizes"))
