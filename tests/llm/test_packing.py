"""Packing: exact token ids, gapless sequences and the certified number of bins."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerscope.llm import packing
from ledgerscope.llm.common import read_table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check(spark, docs, got):
    tokenizer = Tokenizer.from_file(FILE)
    expected = sorted((str(r.doc_id), k // 2048, k, len(ids[k:k + 2048]),
                       zlib.crc32(np.array(ids[k:k + 2048], "<u4").tobytes()))
                      for r in docs.collect() for ids in [plain_ids(tokenizer, r.text)] for k in range(0, len(ids), 2048))
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    return len(sequences)


def test_all_documents_are_packed_exactly(spark, sf001):
    got = packing.run_packing(spark, sf001).collect()
    used = check(spark, read_table(spark, sf001, "documents"), got)
    assert used <= 1.01 * sum(r.length for r in got) / 2048 + 1


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "A<|endoftext|>b <|ENDOFTEXT|> x", 5), (4, "Don't STOP,now!! «ça», 12,5 á  b", 5),
            (4, "word " * 2048, 5), (4, "word " * 2048, 5), (None, "word " * 2047, 5), (7, "ß\x1cΣΑΣ. İİ K 你好。", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    check(spark, docs, packing.pack(packing.pieces(docs, FILE)).collect())
    assert packing.pack(packing.pieces(docs.limit(0), FILE)).count() == 0


def test_letters_that_split_a_word_leave_other_words_alone():
    tokenizer = Tokenizer.from_file(FILE)
    texts = ["İstanbul ankara house", "house क़लम ankara", "über straße"]
    with open(FILE, encoding="utf-8") as file:
        tokens = packing.WordTokens(file.read())
    for _ in range(3):  # a call does not depend on earlier ones
        got = [np.frombuffer(ids, "<u4").tolist() for ids in tokens.ids([text.encode() for text in texts])]
        assert got == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_groups_exchange_loose_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 200)
    lengths = np.random.default_rng(3).integers(1, 1500, 2000).tolist()
    got = packing.pack(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()
    assert sorted(r.length for r in got) == sorted(lengths)
    assert len({r.sequence_id for r in got}) <= 1.01 * sum(lengths) / 2048 + 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=9))
def test_bound_never_exceeds_the_best_packing(lengths):
    def fits(rest, spaces):
        if not rest:
            return True
        return any(rest[0] <= s and fits(rest[1:], [*spaces[:k], s - rest[0], *spaces[k + 1:]])
                   for k, s in enumerate(spaces) if s not in spaces[:k])

    best = next(n for n in range(1, 10) if fits(sorted(lengths, reverse=True), [12] * n))
    bins, offsets, count = packing.best_fit(np.array(lengths), 12)
    assert packing.least_bins(np.array(lengths), 12) <= best <= count == len(set(bins.tolist()))


def test_latin_words_are_merged_by_rank():
    with open(FILE, encoding="utf-8") as file:
        definition = file.read()
    assert packing.ranks_decide(definition)
    tokens, tokenizer = packing.WordTokens(definition, by_rank=True), Tokenizer.from_str(definition)
    words = "Été ÑANDÚ straße, naïve### word's x<|endoftext|> end>> don't. '' ÿ! a,b 12. ×2 İx foo-bar;".split()
    for word in words:  # each is new, so nothing is looked up
        assert next(tokens.ids([word.encode()])) == np.array(tokenizer.encode(word).ids, "<u4").tobytes(), word
    encoded = []
    tokens.encode = lambda texts: encoded.append(texts) or iter(())
    next(tokens.ids(["Señor, garçon!".encode()]))
    assert not encoded
