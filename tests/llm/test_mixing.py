"""Mixing budgets against a plain loop, and the mix against its budgets."""

import re

from ledgerscope.llm import mixing
from ledgerscope.llm.common import WORD, read_table


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(repeats * sizes[s] for s in full)
        heavy = sum(weight[s] for s in sizes if s not in full)
        found = {s: repeats * sizes[s] if s in full else rest * weight[s] / heavy for s in sizes}
        above = {s for s in sizes if s not in full and found[s] > repeats * sizes[s]}
        if not above:
            return found
        full |= above


def check(rows):
    sizes, taken, largest = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        largest[r.source] = max(largest.get(r.source, 0), r.size)
        assert r.taken in (0, r.size, 2 * r.size)
    expected = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - expected[r.source]) <= 1e-6 * max(1, expected[r.source])
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= largest[s]


def test_sources_meet_their_targets(spark, sf001):
    docs = {r.doc_id: r for r in read_table(spark, sf001, "documents").collect()}
    rows = mixing.run_mixing(spark, sf001).collect()
    assert {r.doc_id: r.size for r in rows} == {d: len(re.findall(WORD, r.text or "")) for d, r in docs.items()}
    by_id = {d: r.source for d, r in docs.items()}
    assert all(by_id[r.doc_id] == r.source for r in rows)
    check(rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.run_mixing(spark, sf001).collect()))


def test_odd_rows(spark):
    rows = ([(k, "big", 50 + k % 7, 1.0) for k in range(3000)] + [(k, None, 10, 1.0) for k in range(5000, 5300)]
            + [(9000, "none", 0, 1.0), (9001, "none", None, 1.0), (9002, "", 1_000_000, 1.0), (9003, "é", 7, 1.0)])
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target double")
    check(mixing.mix(docs).collect())
    assert mixing.mix(docs.limit(0)).count() == 0
    same = spark.createDataFrame([(1, "a", 5)] * 4 + [(None, "b", 5)] * 3, "doc_id long, source string, size long")
    assert len(mixing.mix(same).collect()) == 7
