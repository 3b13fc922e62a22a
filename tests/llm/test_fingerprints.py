"""Fingerprints must tell changed texts from unrelated ones."""

from pyspark.sql import functions as F

from ledgerscope.llm.common import read_table
from ledgerscope.llm.fingerprints import digest, likeness, with_fingerprints


def test_changed_texts_stay_alike_and_unrelated_ones_do_not(spark, sf001):
    texts = [r.text for r in read_table(spark, sf001, "documents").dropDuplicates(["text"])
             .where("n_chars between 1000 and 20000").orderBy("doc_id").collect()]
    pairs = [(a, a[:len(a) * 2 // 3] + b[:len(a) // 3], b) for a, b in zip(texts, texts[1:])]
    frame = spark.createDataFrame([tuple(digest(t.encode()).hex() for t in p) for p in pairs], "a string, e string, b string")
    got = frame.select(likeness(F.col("a"), F.col("e")).alias("e"), likeness(F.col("a"), F.col("b")).alias("b")).collect()
    assert all(0 <= x <= 1 for r in got for x in r)
    assert sum(r.e > r.b for r in got) > 0.97 * len(got)
    assert sum(r.e > 0.5 for r in got) > 0.95 * len(got)
    assert sum(r.b < 0.5 for r in got) > 0.8 * len(got)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a", "x"), (4, "a", "x"), (5, "é" * 200_000, None), (None, "a", "x")]
    got = {r.doc_id: r.fingerprint for r in
           with_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()}
    assert got[1] == got[2] != got[3] == got[4] == got[None]
    frame = spark.createDataFrame([(got[3], got[4]), (got[1], got[2]), (got[1], None)], "a string, b string")
    assert [r[0] for r in frame.select(likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 1.0, None]
