"""Hard negatives for training an embedding model by contrast.

An anchor's positives are the rows of its label that are most like it. A hard
negative is a row of another label that is nearly as like the anchor as the
positive is: likeness is the inner product, and it must lie within a window
below the positive's.

The best rows are found by the threshold algorithm. The candidates of a block
stand in one sorted list per dimension. For an anchor, each list is read from
the end that suits the sign of the anchor's component, and every row met is
scored in full. The values reached in the lists bound the score of all rows
not yet met. Reading stops as soon as this bound is below the last place of
every window, or below the window itself.

Anchors and candidates are both dealt into blocks of bounded size, and every
block of anchors meets every block of candidates. Only the best few rows of a
block are passed on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.common import stored
from ledgerscope.llm.vectors import dimensions, finite, whole

CANDIDATES_PER_BLOCK = 50_000
ANCHORS_PER_BLOCK = 5_000
#: Steps into which the sorted lists are divided.
STEPS = 64


class SortedLists:
    """Rows of a block, with one list per dimension that is sorted by component.

    The rows must come in the order in which equal scores rank.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32))
        self.depths = np.unique(np.ceil(np.linspace(0, len(vectors), STEPS + 1)).astype(int)[1:])
        columns = np.arange(vectors.shape[1])
        #: the components reached in each list at every depth, read from either end
        self.lowest = vectors[self.order[:, self.depths - 1].T, columns]
        self.highest = vectors[self.order[:, -self.depths].T, columns]

    def best(self, anchor: np.ndarray, able: np.ndarray, windows: list[tuple[int, int]], k: int
             ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (least and greatest score), the first ``k`` rows in it and their scores.

        Higher scores come first, then earlier rows. ``able`` says which rows may be taken.
        """
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        bounds = self.highest[:, up] @ anchor[up] + self.lowest[:, down] @ anchor[down]
        met = np.zeros(len(self.vectors), bool)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        step, before = 0, 0
        while True:
            depth = self.depths[step]
            heads = np.zeros(len(met), bool)
            heads[self.order[up, len(met) - depth:len(met) - before]] = True
            heads[self.order[down, before:depth]] = True
            if step == len(self.depths) - 1:
                heads[:] = True  # the lists end here; an anchor of zeros has none
            rows = np.flatnonzero(heads & ~met)
            met |= heads
            scores = self.vectors[rows] @ anchor
            rows, scores = rows[able[rows]], scores[able[rows]]
            needed = []
            for at, (least, greatest) in enumerate(windows):
                inside = (scores >= least) & (scores <= greatest)
                row, score = (np.concatenate(pair) for pair in zip(found[at], (rows[inside], scores[inside])))
                if len(score) > k:
                    top = score >= np.partition(score, -k)[-k]
                    row, score = row[top], score[top]
                first = np.lexsort((row, -score))[:k]
                found[at] = row[first], score[first]
                needed.append(max(least, found[at][1][-1]) if len(first) == k else least)
            if step == len(self.depths) - 1 or bounds[step] < min(needed):
                return found
            # at most twice as deep, and no deeper than the places held so far need
            enough = int(np.argmax(np.append(bounds < min(needed), True)))
            step, before = min(max(2 * step, 1), max(enough, step + 1), len(self.depths) - 1), depth


def _search(anchors: DataFrame, rows: DataFrame, width: int, same: bool, k: int) -> DataFrame:
    """The best ``k`` rows for every window of every anchor, block by block.

    ``anchors`` has vec_id, label, embedding and windows (id, least, greatest).
    Rows of the anchor's own label are searched if ``same``, else all others.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(cores, -(-rows.count() // CANDIDATES_PER_BLOCK))
    groups = max(1, -(-anchors.count() // ANCHORS_PER_BLOCK))
    block, group = (F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n)).cast("int") for n in (blocks, groups))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.select("vec_id", "label", "embedding", block.alias("block"), every(groups).alias("group"))
    asked = anchors.select("*", group.alias("group"), every(blocks).alias("block"))

    def search(asked: pa.Table, dealt: pa.Table) -> pa.Table:
        dealt = dealt.sort_by("vec_id")
        out: dict[str, list] = {name: [] for name in ("anchor_id", "window_id", "row", "score")}
        if len(asked) and len(dealt):
            lists = SortedLists(whole(dealt["embedding"], width))
            names = {label: n for n, label in enumerate(dict.fromkeys(dealt["label"].to_pylist()))}
            labels = np.array([names[label] for label in dealt["label"].to_pylist()])
            places = {key: n for n, key in enumerate(dealt["vec_id"].to_pylist())}
            for key, label, windows, anchor in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(),
                                                   asked["windows"].to_pylist(), whole(asked["embedding"], width)):
                able = (labels == names.get(label, -1)) == same
                if key in places:
                    able[places[key]] = False
                for window, (row, score) in zip(windows, lists.best(
                        anchor, able, [(w["least"], w["greatest"]) for w in windows], k)):
                    out["anchor_id"] += [key] * len(row)
                    out["window_id"] += [window["id"]] * len(row)
                    out["row"] += row.tolist()
                    out["score"] += score.tolist()
        ids = asked.schema.field("vec_id").type
        return pa.table({"anchor_id": pa.array(out["anchor_id"], ids), "window_id": pa.array(out["window_id"], ids),
                         "found_id": dealt["vec_id"].take(pa.array(out["row"], pa.int64())),
                         "score": pa.array(out["score"], pa.int64())})

    kind = rows.schema["vec_id"].dataType.simpleString()
    found = asked.groupBy("block", "group").cogroup(dealt.groupBy("block", "group")).applyInArrow(
        search, f"anchor_id {kind}, window_id {kind}, found_id {kind}, score bigint")
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``rows`` has vec_id, label and embedding; ``anchor`` says which of them are
    anchors. Positives are the first other rows of the anchor's label. Negatives
    are the first rows of other labels whose score is ``least`` to ``most``
    percent of the positive's. Higher scores come first, then smaller ids.

    Rows with a NULL id or label, or whose vector is NULL, empty or not finite,
    take no part. Of rows with the same id only the one with the smallest label
    and vector does. Anchors without a positive or a negative give no row.
    """
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding")))
    one = F.min(F.struct("label", "embedding", anchor.alias("asks"))).alias("one")
    rows = stored(usable.groupBy("vec_id").agg(one).select("vec_id", "one.*"), "vectors")
    width = dimensions(rows)
    anchors = rows.where("asks").select("vec_id", "label", "embedding")
    whole_range = F.array(F.struct(F.col("vec_id").alias("id"), F.lit(-(1 << 62)).alias("least"),
                                   F.lit(1 << 62).alias("greatest")))
    near = stored(_search(anchors.withColumn("windows", whole_range), rows, width, True, positives)
                  .select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # the least whole score that is at least this share of the positive's
    bottom = -F.expr(f"floor(-positive_score * {least}BD / 100)")
    top = F.expr(f"floor(positive_score * {most}BD / 100)")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("id"), bottom.cast("bigint").alias("least"), top.cast("bigint").alias("greatest"))).alias("windows"))
    found = _search(stored(anchors.join(windows, "vec_id"), "anchors"), rows, width, False, negatives)
    return (found.withColumnsRenamed({"window_id": "positive_id", "found_id": "negative_id", "score": "negative_score"})
            .join(near, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
