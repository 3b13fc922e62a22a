"""Language identification by its accuracy on documents it has not learned from."""

import numpy as np

from ledgerscope.llm import language
from ledgerscope.llm.common import read_table


def test_held_out_documents_are_recognised(spark, sf001):
    truth = {r.doc_id: r.lang for r in read_table(spark, sf001, "documents").collect()}
    rows = language.run_language_id(spark, sf001).collect()
    assert len(rows) == len(truth)
    held = [r for r in rows if r.held_out and truth[r.doc_id] is not None]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held) > 100
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.rejected for r in rows) < 0.02 * len(rows)


def test_odd_rows(spark, sf0001):
    labelled = read_table(spark, sf0001, "documents")
    rows = [(1, None, 1.0), (2, "", 1.0), (3, "123 !?", 1.0), (4, "The and of the to that with", 1.0),
            (4, "The and of the to that with", 1.0), (5, "und der die " * 200_000, 1.0), (None, "А", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    found = language.identify(docs, labelled)
    assert found.columns == ["doc_id", "text", "lang_pred", "score", "rejected"]
    got = {r.doc_id: r for r in found.collect()}
    assert all(got[k].lang_pred == "und" and got[k].score == 0 and got[k].rejected for k in (1, 2, 3))
    assert got[4].lang_pred == "en" and got[5].lang_pred == "de" and got[None].lang_pred != "und"
    assert language.identify(docs.limit(0), labelled).count() == 0
    assert {r.lang_pred for r in language.identify(docs, labelled.limit(0)).collect()} == {"und"}


def test_every_language_is_learned():
    # words made up for the test, different in each of 600 languages
    rng = np.random.default_rng(3)
    words = {f"l{k}": ["".join(chr(97 + c) for c in rng.integers(0, 26, 6)) for _ in range(4)] for k in range(600)}
    texts = [(lang, " ".join(rng.choice(some, 40))) for _ in range(10) for lang, some in words.items()]
    model = language.train(texts)
    right = {lang for lang, text in texts[-1800:] if model.languages[model.probabilities(text.encode()).argmax()] == lang}
    assert len(model.languages) == 600 and len(right) > 500
