"""Byte-pair encoding of whole corpora, and back to text.

Some pairs of bytes stand side by side in no token of the vocabulary. Between
two such bytes every encoding has a border, so a text can be cut there and the
fragments encoded by themselves; their ids in a row are those of the text.
Most fragments are single words that come up again and again. A worker encodes
each once and remembers its ids. If the vocabulary's ranks alone decide every
merge, as its definition is checked for, plain words are merged by rank, which
is faster.

The tokenizer also splits texts by a pattern before it merges bytes. A cut must
not change what the pattern sees. White space is split by what follows it, and
an apostrophe by what surrounds it, so no cut is made after white space, after
an apostrophe, or before one that does not follow an ASCII letter or digit.
"""

from __future__ import annotations

import functools
import json
import os
import re
import sys
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.common import Remembered, portions, read_table, worker_cache

#: A word of Latin letters with at most one space before it.
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian 32-bit numbers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with.

    Visible characters of Latin-1 stand for themselves. The other bytes follow
    in order as the characters from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """For every two bytes (first * 256 + second), whether a text may be cut between them."""
    cuts = np.ones((256, 256), bool)
    for token in tokens:
        data = np.frombuffer(token, np.uint8)
        cuts[data[:-1], data[1:]] = False
    white = {chr(c).encode()[-1] for c in range(sys.maxunicode) if chr(c).isspace()}
    cuts[[*white, ord("'")]] = False
    cuts[[b for b in range(256) if not chr(b).isalnum() or b > 127], ord("'")] = False
    cuts[:, 0x80:0xC0] = False  # inside a character
    return cuts.ravel()


def written(token: str, suffix: str | None, letters: dict[str, int]) -> bytes:
    """The bytes of a vocabulary's token, where a zero byte stands for the suffix that ends words."""
    ends = bool(suffix) and token.endswith(suffix)
    return bytes(map(letters.__getitem__, token[:-len(suffix)] if ends else token)) + b"\0" * ends


@functools.cache
def ranks_decide(definition: str) -> bool:
    """Whether merging the pair that makes the token with the lowest id, again and
    again, always applies the tokenizer's own merges in their order.

    It does if the last merge found in this way is the listed one for every token.
    """
    model, letters = json.loads(definition)["model"], byte_letters()
    suffix = model.get("end_of_word_suffix")
    ranks = {written(token, suffix, letters): n for token, n in model["vocab"].items()}
    listed = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    order = [model["vocab"][a + b] for a, b in listed]
    if order != sorted(set(order)):
        return False
    for pair in listed:
        left, right = (written(half, suffix, letters) for half in pair)
        parts = [bytes([b]) for b in left + right]
        while len(parts) > 2:
            made = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
            at = made.index(min(made))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if parts != [left, right]:
            return False
    return True


class FragmentTokens:
    """Token ids of texts by a byte-level tokenizer, and texts of token ids.

    ``by_rank`` says that the vocabulary's ranks decide its merges.
    """

    def __init__(self, definition: str, by_rank: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        letters, special = byte_letters(), self.tokenizer.get_added_tokens_decoder()
        self.tokens = [b""] * (max(self.tokenizer.get_vocab().values()) + 1)
        for token, number in self.tokenizer.get_vocab().items():
            self.tokens[number] = token.encode() if number in special else bytes(map(letters.__getitem__, token))
        self.cuts = certain_cuts(self.tokens)
        self.remembered = Remembered(self.learn)
        self.merger = None
        if by_rank:
            import tiktoken
            self.merger = tiktoken.Encoding("words", pat_str="(?s).+", special_tokens={}, mergeable_ranks={
                token: n for n, token in enumerate(self.tokens) if token and n not in special})

    def fragments(self, text: bytes) -> list[bytes]:
        """The text, cut wherever a border between tokens is certain."""
        data = np.frombuffer(text, np.uint8)
        ends = np.flatnonzero(self.cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]) + 1
        ends = [*ends.tolist(), len(text)]
        return list(map(text.__getitem__, map(slice, [0, *ends], ends)))

    def learn(self, fragments: set[bytes]) -> dict[bytes, bytes]:
        """Ids of each fragment. Only plain words are sure to be one piece for the splitting pattern."""
        found, others = {}, []
        for fragment in fragments:
            text = fragment.decode()
            if self.merger and PLAIN_WORD(text):
                found[fragment] = packed(self.merger.encode_ordinary(text))
            else:
                others.append(fragment)
        for at in range(0, len(others), 1000):
            some = others[at:at + 1000]
            found.update((f, packed(e.ids)) for f, e in zip(some, self.tokenizer.encode_batch_fast(
                [f.decode() for f in some], add_special_tokens=False)))
        return found

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text, as little-endian 32-bit numbers."""
        for some in portions(texts):
            yield from self.remembered.joined(list(map(self.fragments, some)))

    def decode(self, ids: bytes) -> str:
        """The text of ids. Ids outside the vocabulary stand for nothing, broken characters for U+FFFD."""
        numbers = np.frombuffer(ids, "<u4")
        return b"".join([self.tokens[n] for n in numbers[numbers < len(self.tokens)].tolist()]).decode("utf-8", "replace")


def _tokens(definition: str, by_rank: bool) -> FragmentTokens:
    return worker_cache("bpe", f"{zlib.crc32(definition.encode())}", lambda: FragmentTokens(definition, by_rank))


def token_ids(text: Column, definition: str) -> Column:
    """Token ids of a string column as little-endian 32-bit numbers; NULL counts as empty.

    ``definition`` is the content of a byte-level tokenizer's JSON file.
    """

    by_rank = ranks_decide(definition)

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(_tokens(definition, by_rank).encode([t or b"" for t in texts.cast(pa.binary()).to_pylist()]), pa.binary())

    # what is not deterministic is not computed again for every use of the result
    return F.arrow_udf(encode, "binary").asNondeterministic()(text)


def text_of(ids: Column, definition: str) -> Column:
    """The text that token ids stand for, special tokens included; NULL counts as empty."""

    by_rank = ranks_decide(definition)

    def decode(rows: pa.Array) -> pa.Array:
        tokens = _tokens(definition, by_rank)
        return pa.array([tokens.decode(ids or b"") for ids in rows.to_pylist()], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests.

    Repeated rows are encoded each, and an empty table stays empty.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = read_table(spark, folder, "documents").select("doc_id", token_ids(F.col("text"), definition).alias("ids"))
    return docs.select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(text_of(F.col("ids"), definition), 256).alias("decoded_sha256"))
