"""Vector codes against a plain computation of all distances."""

import hashlib

import numpy as np

from ledgerscope.llm import codes
from ledgerscope.llm.common import read_table

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long"


def plain(rows, entries=64):
    """Codes, errors and codebook digest by computing every distance (rows: id, whole-number vector)."""
    rows = sorted(rows, key=lambda r: r[0])
    v = np.array([r[1] for r in rows], object).reshape(len(rows), 16, -1)
    books = v[:entries].copy()

    def assign():
        d = ((v[:, None] - books[None]) ** 2).sum(-1)  # rows, entries, parts
        return np.array([[min(range(len(books)), key=lambda e: (row[e][p], e)) for p in range(16)] for row in d]), d

    for _ in range(2):
        chosen, _ = assign()
        new = books.copy()
        for p in range(16):
            for e in range(len(books)):
                mine = v[chosen[:, p] == e, p]
                if len(mine):
                    new[e, p] = mine.sum(0) // len(mine)
        books = new
    chosen, d = assign()
    digest = hashlib.sha256(",".join(str(x) for p in range(16) for e in range(len(books)) for x in books[e, p]).encode())
    return {r[0]: ("".join(f"{c:02x}" for c in chosen[i]), sum(d[i][chosen[i][p]][p] for p in range(16)))
            for i, r in enumerate(rows)}, digest.hexdigest()


def test_all_vectors_match_plain_distances(spark, sf0001):
    rows = [r for r in read_table(spark, sf0001, "embeddings").collect()
            if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    expected, digest = plain([(r.vec_id, [int(np.floor(x * 256)) for x in r.embedding]) for r in rows])
    got = codes.run_vector_codes(spark, sf0001).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == expected and len(got) == len(rows)
    assert {r.codebooks_sha256 for r in got} == {digest}
    for label in {r.label for r in rows}:
        ids = {r.vec_id for r in rows if r.label == label}
        assert {r.label_error for r in got if r.vec_id in ids} == {sum(expected[i][1] for i in ids)}


def test_odd_rows(spark, tmp_path):
    def vector(x):
        return [float(x)] * 32

    rows = [(1, vector(0), None, "a", 1), (2, vector(0), None, "a", 1), (3, None, 1, "a", 1), (4, [], 1, "a", 1),
            (5, [None] * 32, 1, "a", 1), (6, vector("nan"), 1, "a", 1), (7, vector("inf"), 1, "a", 1),
            (8, vector(3e38), 1, "a", 1), (9, vector(-0.001), 2, "a", 1), (9, vector(-0.001), 2, "a", 1), (10, [0.5] * 31, 2, "a", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = codes.run_vector_codes(spark, str(tmp_path)).collect()
    assert sorted(r.vec_id for r in got) == [1, 2, 8, 9, 9, 10]
    assert len({r.code for r in got if r.vec_id in (1, 2)}) == 1 and {r.error for r in got} == {0}
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert codes.run_vector_codes(spark, f"{tmp_path}/none").count() == 0


def test_codes_stand_for_near_vectors():
    rng = np.random.default_rng(1)
    books = rng.integers(-50, 50, (4, 8, 3))
    rows = rng.integers(-50, 50, (100, 12))
    found, error = codes.nearest(rows, books)
    for row, code, off in zip(rows, found, error):
        assert ((codes.decoded(code.tobytes(), books) - row) ** 2).sum() == off
