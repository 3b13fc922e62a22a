"""The quality ledger against plain counts over small texts."""

import re

from ledgerscope.llm import quality
from ledgerscope.llm.common import WORD, read_table


def plain(text):
    words = re.findall(WORD, text or "")
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(x in lines[:i] for i, x in enumerate(lines)),
            len(repeated))


def values(r):
    return r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words


def test_measurements_match_plain_counts(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    got = {r.doc_id: values(r) for r in quality.run_quality_ledger(spark, sf0001).collect()}
    assert got == {r.doc_id: plain(r.text) for r in docs.collect()}


def test_policies_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(60)).replace("0", "o")
    rows = [(1, good, 0), (1, good, 0), (2, good.upper(), 0), (3, "few words", 0), (4, None, 0), (5, "", 0),
            (6, "FEW", 0), (7, " | ".join(good.split()), 0), (8, "same old line\n" * 30, 0), (None, "é " * 100, 0)]
    entries = quality.ledger(spark.createDataFrame(rows, "doc_id long, text string, n_words int"))
    kept = entries.where(quality.passes(quality.POLICIES["v1"])).collect()
    assert [r.doc_id for r in kept] == [1, 1]
    effect = {(r.policy, r.rule): (r.failed, r.regained) for r in quality.ablation(entries).collect()}
    assert effect["v1", "shouting"] == (2, 1)
    assert effect["v1", "too_few_words"] == (4, 3)
    assert effect["base", "too_few_words"] == (4, 4)


def test_clean_documents_are_kept_and_junk_is_not(spark, sf001):
    labels = read_table(spark, sf001, "labels").select("doc_id", "quality")
    rows = quality.run_quality_ledger(spark, sf001).join(labels, "doc_id").where("not base_failed").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.1 * len(bad)
