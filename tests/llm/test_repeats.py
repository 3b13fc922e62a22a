"""Repeated strings against a count of every string of the corpus."""

import hashlib
from collections import Counter

import numpy as np

from ledgerscope.llm import repeats
from ledgerscope.llm.common import read_table

LENGTH = repeats.LENGTH


def plain_cut(texts):
    seen = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\x01" * LENGTH
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), len([x for x in bytes(gone).split(b"\x00") if x]),
                    hashlib.sha256(kept).hexdigest()))
    return out


def check(docs):
    rows = docs.collect()
    expected = plain_cut([(r.text or "").encode() for r in rows])
    got = repeats.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((r.doc_id, *e)) for r, e in zip(rows, expected))


def test_documents_match_a_count_of_all_strings(spark, sf0001):
    check(read_table(spark, sf0001, "documents"))


def test_odd_rows(spark):
    passage = "".join(f"{i * i % 97} é" for i in range(60))
    rows = [(1, "a" * 1000, 1), (2, "ab" * 300, 2), (3, f"start {passage} end", 3), (4, f"other {passage} close", 4),
            (5, passage[10:] + passage, 5), (6, None, 6), (7, "", 7), (None, "b" * 199, 8), (8, "b" * 200, 9),
            (9, passage * 2, 10), (9, passage * 2, 10), (10, "c" * 201, 11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed long")
    check(docs)
    cut = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert cut[6].text is None and cut[7].text == "" and cut[8].text == "b" * 200
    assert cut[3].text.startswith("start") and cut[3].text.endswith("end")
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_blocks_of_long_texts_join(spark, monkeypatch):
    shared = " ".join(str(i * 7919 % 10007) for i in range(300))
    docs = spark.createDataFrame([(1, "x y " * 5 + shared), (2, "left" + shared[100:900] + "right" + shared)],
                                 "doc_id long, text string")
    monkeypatch.setattr(repeats, "BLOCK", 256)
    check(docs)


def test_texts_lose_whole_characters_only():
    text = "é".encode() * 300
    assert repeats.without_spans(text, [1], [1], 200)["text"] == "é" * 199


def test_crowded_anchors_are_settled_string_by_string(spark, sf0001, monkeypatch):
    monkeypatch.setattr(repeats, "SEGMENTS_PER_GROUP", 2)
    check(read_table(spark, sf0001, "documents"))


def same_hash_texts(size=336):
    """Two texts that share no string of 200 bytes, yet agree in every polynomial hash modulo 2**64.

    Their difference is a multiple of (1 - x^m) for many powers of two, made up for this test.
    """
    difference = np.array([1])
    for m in (1, 1, 2, 3, 4, 4, 4, 5, 6, 7, 8, 8, 12, 16, 20, 32, 200):
        difference = np.convolve(difference, np.concatenate(([1], np.zeros(m - 1, int), [-1])))
    low = -difference.min()
    one = np.random.default_rng(2).integers(33 + low, 126 - difference.max() + 1, size)
    two = one.copy()
    two[:len(difference)] += difference
    return one.astype(np.uint8).tobytes(), two.astype(np.uint8).tobytes()


def test_different_texts_with_equal_hashes_stay():
    one, two = same_hash_texts()
    assert repeats.PrefixHashes(np.frombuffer(one, np.uint8)).sums[-1] == repeats.PrefixHashes(np.frombuffer(two, np.uint8)).sums[-1]
    for parts in ([one, two], [one, two, one], [two[:200], one[:200], two[:200]]):
        seen = Counter(p[i:i + LENGTH] for p in parts for i in range(len(p) - LENGTH + 1))
        expected = [[seen[p[i:i + LENGTH]] > 1 for i in range(len(p) - LENGTH + 1)] for p in parts]
        assert [found.tolist() for found in repeats.repeated_starts(parts)] == expected


def test_different_documents_with_equal_hashes_stay(spark):
    one, two = same_hash_texts()
    docs = spark.createDataFrame([(1, one.decode()), (2, two.decode())], "doc_id long, text string")
    assert [r.n_removed for r in repeats.remove_repeats(docs).collect()] == [0, 0]


def test_strings_with_one_hash_are_counted_by_their_bytes(monkeypatch):
    monkeypatch.setattr(repeats.PrefixHashes, "windows", lambda self, length: np.zeros(len(self.sums) - length, np.uint64))
    assert [f.tolist() for f in repeats.repeated_starts([b"abcab", b"bcx", b"ab"], 2)] == [
        [True, True, False, True], [True, False], [True]]
