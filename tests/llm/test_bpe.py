"""Byte-pair encoding against the tokenizers library."""

import hashlib
import json
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerscope.llm import bpe
from ledgerscope.llm.common import read_table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
with open(FILE, encoding="utf-8") as file:
    DEFINITION = file.read()
PLAIN = Tokenizer.from_file(FILE)
TOKENS = [bpe.FragmentTokens(DEFINITION, by_rank) for by_rank in (True, False)]
# what the splitting pattern treats in its own way
PIECES = ["'s", "'re", "'", " ", "  ", "\n", "\t", "\r\n", "\x85", "　", "a", "don", "ll", "The", "!", "?.", "12", "½",
          "<|endoftext|>", "<|", "|>", "é", "É", "你好", "क़", "İ", "😀", "\0", "\x1c"]


def check(texts):
    for tokens in TOKENS:
        for text, ids in zip(texts, tokens.encode([t.encode() for t in texts]), strict=True):
            expected = PLAIN.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == expected
            assert tokens.decode(ids) == PLAIN.decode(expected, skip_special_tokens=False)


def test_ranks_decide_the_merges():
    assert bpe.ranks_decide(DEFINITION)
    # "abc" is only ever merged from "a" and "bc", but "ab" has the lower id
    other = {"model": {"vocab": {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5},
                       "merges": ["a b", "b c", "a bc"]}}
    assert not bpe.ranks_decide(json.dumps(other))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES) | st.text(max_size=3).filter(lambda t: t.isprintable()), max_size=12).map("".join))
def test_any_text(text):
    check([text])


def test_forgotten_fragments_are_encoded_again(monkeypatch):
    for tokens in TOKENS:
        monkeypatch.setattr(tokens.remembered, "most", 3)
        monkeypatch.setattr(tokens.remembered, "longest", 4)
    for _ in range(3):
        check(["one two three four five six", "two six", "", "x" * 5000])


def test_ids_outside_the_vocabulary_stand_for_nothing():
    assert TOKENS[0].decode(np.array([60000, 64], "<u4").tobytes()) == PLAIN.decode([64])


def test_documents(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf0001, "documents").collect()}
    got = {r.doc_id: r for r in bpe.run_bpe_round_trip(spark, sf0001).collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        ids = PLAIN.encode(text, add_special_tokens=False).ids
        assert got[key].n_tokens == len(ids)
        assert got[key].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[key].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_rows(spark, tmp_path):
    schema = "doc_id long, text string, ids binary"
    spark.createDataFrame([(1, None, None), (None, "", b"x"), (2, "a a", b""), (2, "a a", b"")], schema).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = bpe.run_bpe_round_trip(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in got) == [("1", 0), ("2", 2), ("2", 2), ("None", 0)]
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert bpe.run_bpe_round_trip(spark, f"{tmp_path}/none").count() == 0
