"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import negatives
from ledgerscope.llm.common import read_table

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score long"


def plain(rows, asks, k=5):
    """Rows of the result by scoring all pairs (rows: id, label, whole-number vector)."""
    out = set()
    for a, label, v in rows:
        if not asks(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, l, w in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            hard = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("candidates, anchors", [(50_000, 5_000), (40, 3)])
def test_all_vectors_match_scores_of_all_pairs(spark, sf0001, monkeypatch, candidates, anchors):
    monkeypatch.setattr(negatives, "CANDIDATES_PER_BLOCK", candidates)
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", anchors)
    rows = read_table(spark, sf0001, "embeddings").withColumn("label", F.col("label") % 3)
    usable = [(r.vec_id, r.label, [int(np.floor(x * 256)) for x in r.embedding]) for r in rows.collect()
              if r.label is not None and r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    got = negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()
    expected = plain(usable, lambda i: i % 10 == 0)
    assert len(got) == len(expected) > 100 and set(map(tuple, got)) == expected


def test_odd_rows(spark):
    def row(i, x, label):
        return i, x, label, 7, 7

    rows = [row(0, [1.0, 1.0], 1), row(1, [1.0, 0.0], 1), row(2, [0.0, 1.0], 1), row(3, [1.0, 0.0], 2),
            row(4, [1.0, 0.0], 2), row(4, [1.0, 0.0], 2), row(5, [0.9], 3), row(6, None, 1), row(7, [], 1), row(8, [1.0, None], 1),
            row(9, [float("nan"), 1.0], 1), row(10, [1.0, 1.0], None), row(None, [1.0, 1.0], 2), row(20, [0.0, 0.0], 4)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = negatives.hard_negatives(docs, F.coalesce(F.col("vec_id") % 10 == 0, F.lit(False)))
    assert sorted(map(tuple, got.collect())) == [(0, p, k, n, 65536, s) for p in (1, 2) for k, n, s in
                                                 ((1, 3, 65536), (2, 4, 65536), (3, 5, 58880))]
    assert negatives.hard_negatives(docs.limit(0), F.lit(True)).count() == 0


def test_lists_hold_the_first_rows_of_every_window():
    rng = np.random.default_rng(5)
    for size in (1, 7, 300):
        vectors = rng.integers(-3, 4, (size, 5))
        lists = negatives.SortedLists(vectors)
        for anchor in (*rng.integers(-3, 4, (20, 5)), np.zeros(5, int)):
            able, scores = rng.random(size) < 0.8, vectors @ anchor
            windows = [(-99, 99), (0, 6), (4, 5), (50, 60)]
            for (least, most), (rows, found) in zip(windows, lists.best(anchor, able, windows, 4)):
                right = sorted((-s, r) for r, s in enumerate(scores.tolist()) if able[r] and least <= s <= most)[:4]
                assert list(zip((-found).tolist(), rows.tolist())) == right
