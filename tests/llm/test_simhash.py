"""SimHash groups against a brute-force comparison of all pairs."""

import re

import numpy as np
import xxhash

from ledgerscope.llm import simhash
from ledgerscope.llm.common import read_table


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, max_bits=3):
    prints = np.array([p for _, p in rows], dtype=np.uint64)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= max_bits).tolist():
            if group[i] != group[j]:
                old, new = group[j], group[i]
                group = [new if g == old else g for g in group]
    first = {}
    for (doc_id, _), g in zip(rows, group):
        first[g] = min(doc_id, first.get(g, doc_id))
    return {doc_id: first[g] for (doc_id, _), g in zip(rows, group)}


def test_groups_of_the_corpus_match_brute_force(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {d: f"{p:016x}" for d, p in rows}
    assert {r.doc_id: r.component_id for r in got} == plain_groups(rows)


def test_odd_rows(spark):
    long_text = "many different words %d " * 3000 % tuple(range(3000))
    docs = spark.createDataFrame(
        [(5, None, 1), (3, "", 1), (4, " \t\n", 2), (9, "One word", 1), (9, "One word", 1), (8, "one  WORD", 1),
         (None, "one word", 1), (1, "é" * 50_000, 1), (2, long_text, 1)], "doc_id long, text string, fp int")
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert {got[d, "0" * 16] for d in (3, 4, 5)} == {3}
    word = f"{plain_fingerprint('one word'):016x}"
    assert {got[d, word] for d in (8, 9, None)} == {8}
    assert got[2, f"{plain_fingerprint(long_text):016x}"] == 2
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_large_posting_lists_link_like_small_ones(monkeypatch):
    rng = np.random.default_rng(1)
    free = np.arange(24)
    values = np.unique(rng.integers(0, 1 << 24, 600, dtype=np.uint64) & np.uint64(0x1FFFF))

    def groups(forest):
        group = list(range(len(values)))
        for i, j in forest:
            group = [group[i] if g == group[j] else g for g in group]
        return [min(k for k, h in enumerate(group) if h == g) for g in group]

    pairs = groups(simhash.link_forest(values, 3, free))
    monkeypatch.setattr(simhash, "PAIRWISE", 1)
    assert groups(simhash.link_forest(values, 3, free)) == pairs


def test_a_chain_of_links_is_one_group(spark):
    from ledgerscope.functions.components import connected_components
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}
