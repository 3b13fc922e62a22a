"""The corpus pipeline: every stage's decisions take effect."""

import zlib

import corpus_pipeline as pipeline
from ledgerscope.llm.common import read_table, stored


def test_stages(spark, sf001):
    before = docs = read_table(spark, sf001, "documents")
    counts = []
    for name, stage in pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf001), name)
        assert docs.schema.simpleString() == before.schema.simpleString()
        counts.append(docs.count())
    known, unique, cut, mixed = counts
    assert before.count() * 0.98 <= known <= before.count()
    assert unique < known and cut == unique
    assert docs.groupBy("doc_id").count().where("count > 2").count() == 0
    packed = pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in packed.limit(1000).collect())


def test_no_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").limit(0)
    for name, stage in pipeline.STAGES:
        docs = stored(stage(spark, docs, sf0001), name)
    assert docs.count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    from ledgerscope.llm.simhash import one_per_group
    rows = [(None, "one two three four"), (None, "one two three four"), (3, "five six seven"), (3, "five six seven"),
            (2, "five six seven"), (None, "five six seven")]
    got = one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == ["(2, 'five six seven')", "(None, 'one two three four')"]
