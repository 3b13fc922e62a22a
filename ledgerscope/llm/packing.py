"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; whole documents and last pieces are
packed by best-fit decreasing within groups of bounded size. Each group's
number of sequences is compared with a lower bound from dual feasible
functions, which certifies groups that cannot do better. The others release
the sequences they could not fill, exchange those pieces among each other and
are packed again, for as long as that saves sequences.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.bpe import byte_letters, ranks_decide, written
from ledgerscope.llm.common import partitions_for, portions, read_table, stored, worker_cache

SEQUENCE = 2048
END_OF_DOCUMENT = 0
PIECES_PER_GROUP = 50_000
#: ASCII punctuation that may follow a word. ">" is not among it, as special tokens end with it.
TAIL = rb"[!-/:-=?@\[-`{-~]+"
#: Words of ASCII and Latin-1 letters (each is one letter after normalization, too), and punctuation after them.
LATIN_WORDS = re.compile(rb"(?<![^ ])(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+(?:" + TAIL + rb")?(?![^ ])")


class WordTokens:
    """Token ids of texts by a tokenizer that never joins words.

    For tokenizers that drop white space, fold case and mark the end of every
    word, a text's ids are those of its words in a row. Each word is tokenized
    once for a few megabytes of texts. If the vocabulary's ranks alone decide every
    merge (``by_rank``), words of Latin letters are merged by rank, which is faster.
    """

    def __init__(self, definition: str, by_rank: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self.merger = None
        if by_rank:
            import tiktoken
            letters, special = byte_letters(), self.tokenizer.get_added_tokens_decoder()
            self.merger = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", special_tokens={}, mergeable_ranks={
                written(token, suffix, letters): n for token, n in vocabulary.items() if n not in special})

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(encoding.ids, "<u4")

    def together(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Ids of Latin words, tokenized many at a time. Punctuation after a word is a token of its own."""
        for at in range(0, len(words), 10_000):
            some = words[at:at + 10_000]
            text = re.sub(TAIL, rb"\0\g<0>", b" ".join([*some, b""]))
            marks = np.frombuffer(text, np.uint8)
            marks = marks[(marks == 0) | (marks == 32)]
            if self.merger:
                ids = np.array(self.merger.encode_ordinary(text.replace(b" ", b"\0").decode().lower()), "<u4")
            else:
                ids = next(self.encode([text.replace(b"\0", b" ").decode()]))
            ends = (4 * (np.flatnonzero(self.closes[ids])[marks == 32] + 1)).tolist()
            yield from zip(some, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends)))

    def learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of words. Those of Latin letters are tokenized together.

        Some other letters fall apart into a letter and a mark when they are
        normalized, so a word with them can hold several ends of words.
        """
        latin = LATIN_WORDS.findall(b" ".join(words))
        found, others = dict(self.together(latin)), list(words.difference(latin))
        for at in range(0, len(others), 1000):
            some = others[at:at + 1000]
            found.update(zip(some, (ids.tobytes() for ids in self.encode([w.decode() for w in some]))))
        return found

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text, as little-endian 32-bit numbers. Special tokens are matched in their own case only."""
        for some in portions(texts, 4 << 20):
            cased = pa.array([text if b"<|" in text else text.lower() for text in some], pa.string())
            split = pc.ascii_split_whitespace(cased)
            words = split.values.dictionary_encode()
            known = words.dictionary.cast(pa.binary()).to_pylist()
            found = list(map(self.learn(set(known)).__getitem__, known))
            numbers = np.frombuffer(b"".join(found), "<u4")
            lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
            starts, word = np.cumsum(lengths) - lengths, words.indices.to_numpy()
            ends = np.concatenate(([0], np.cumsum(lengths[word])))
            places = np.repeat(starts[word] - ends[:-1], lengths[word]) + np.arange(ends[-1])
            tokens, at = numbers[places], ends[split.offsets.to_numpy()].tolist()
            yield from (tokens[start:end].tobytes() for start, end in zip(at, at[1:]))


def pieces(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE, keep_ids: bool = True) -> DataFrame:
    """Token pieces of every document: its columns but text, and piece, start, length, ids_crc32.

    Every document ends with token 0. With ``keep_ids`` the ids themselves
    follow, as little-endian 32-bit numbers in a binary column.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    by_rank = ranks_decide(definition)
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    fields += [("ids", pa.binary())] if keep_ids else []

    def cut(texts: pa.Array) -> pa.Array:
        tokens = worker_cache("packing", f"{zlib.crc32(definition.encode())}", lambda: WordTokens(definition, by_rank))
        out, texts = [], texts.cast(pa.binary()).to_pylist()
        for ids in tokens.ids([t or b"" for t in texts]):
            ids += END_OF_DOCUMENT.to_bytes(4, "little")
            parts = [ids[k:k + 4 * sequence] for k in range(0, len(ids), 4 * sequence)]
            out.append([(k, k * sequence, len(p) // 4, zlib.crc32(p), *([p] if keep_ids else []))
                        for k, p in enumerate(parts)])
        flat = [row for rows in out for row in rows]
        columns = [pa.array(c, t) for c, (_, t) in zip(zip(*flat) if flat else [[]] * len(fields), fields)]
        ends = np.concatenate(([0], np.cumsum(list(map(len, out))))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, [f for f, _ in fields]))

    kind = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint" \
        + (", ids: binary>>" if keep_ids else ">>")
    names = [name for name, _ in fields]
    rest = [c for c in docs.columns if c not in ("text", *names)]
    found = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("rest"),
                        F.explode(F.arrow_udf(cut, kind)("text")).alias("p"))
    return found.select(*[F.col("rest")[c].alias(c) for c in rest], *[F.col("p")[c].alias(c) for c in names])


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: bin and offset of every length, and the number of bins."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_space: list[list[int]] = [[] for _ in range(room + 1)]
    spaces, count = 0, 0  # bit k of spaces: some bin has space for exactly k tokens
    for at in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[at])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen, count = room, count, count + 1
        bins[at], offsets[at] = chosen, room - space
        if space > size:
            with_space[space - size].append(chosen)
            spaces |= 1 << (space - size)
    return bins, offsets, count


def least_bins(lengths: np.ndarray, room: int) -> int:
    """Lower bound on the bins for these lengths, by two families of dual feasible functions.

    The first drops lengths below a threshold and counts their complements as
    whole bins; the second rounds lengths to multiples of a fraction of a bin.
    """
    count = np.bincount(lengths, minlength=room + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(room + 1))
    low = np.arange(1, room // 2 + 1)
    best = max(-(-int(total[-1]) // room),
               int((-(-((number[-1] - number[room - low]) * room + total[room - low] - total[low - 1]) // room)).max()))
    sizes = np.arange(room + 1)
    for k in range(1, 21):
        exact = (k + 1) * sizes % room == 0
        worth = np.where(exact, k * sizes, (k + 1) * sizes // room * room)  # in k-ths of a token
        best = max(best, -(-int((count * worth).sum()) // (k * room)))
    return best


def _packed(items: DataFrame, sequence: int, turn: int) -> DataFrame:
    """Pack items in groups; adds sequence_id, offset, and what its sequence and group lack."""
    groups = partitions_for(items, PIECES_PER_GROUP)
    kept = [c for c in items.columns if c not in ("sequence_id", "offset", "space", "gap")]
    names = [*kept, "sequence_id", "offset", "space", "gap"]

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins, offsets, count = best_fit(lengths, sequence)
        space = sequence - np.bincount(bins, lengths, minlength=count).astype(np.int64)
        numbers = ((turn << 32 | key[0].as_py()) << 24) + bins
        values = [numbers, offsets, space[bins], np.full(len(bins), count - least_bins(lengths, sequence))]
        return pa.Table.from_arrays([*[table[c] for c in kept], *map(pa.array, values)], names=names)

    kinds = [f"`{c}` {items.schema[c].dataType.simpleString()}" for c in kept]
    return (items.select(*kept).groupBy(F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(groups)).alias("group"))
            .applyInArrow(pack, ", ".join([*kinds, *[f"{c} bigint" for c in names[len(kept):]]])))


def pack(parts: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``sequence`` tokens.

    ``length`` is a piece's number of tokens. Pieces of a sequence lie gapless
    from offset 0. Repeated rows are packed each; NULL in other columns does
    not matter, and an empty table stays empty.
    """
    rows = stored(parts.drop("sequence_id", "offset").withColumn("item", F.monotonically_increasing_id()), "pieces")
    done = rows.where(F.col("length") == sequence).select(
        *rows.columns, (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    slim = rows.where(F.col("length") < sequence).select("item", "length")
    current, turn, before, placed = slim, 0, None, None
    while True:
        packed = stored(_packed(current, sequence, turn), "packed")
        groups = F.shiftright("sequence_id", 24)
        used = packed.agg(F.count_distinct("sequence_id"), F.count_distinct(groups)).first()
        if before is not None and used[0] >= before:
            break  # exchanging saved nothing: the earlier places stand
        placed = packed if placed is None else placed.join(packed.select("item"), "item", "left_anti").union(packed)
        # the last sequence of a certified group is open too: several of them may fit into one
        emptiest = packed.groupBy(groups.alias("group")).agg(F.max("space").alias("most"))
        loose = (packed.join(emptiest, groups == F.col("group"))
                 .where("space > 0 and (gap > 0 or space = most)"))
        current = stored(loose.select("item", "length", "sequence_id"), "loose")
        before = current.select("sequence_id").distinct().count()
        turn += 1
        if used[1] <= 1 or before <= 1:
            break
    places = placed.select("item", "sequence_id", "offset")
    return done.union(rows.join(places, "item").select(*done.columns)).drop("item")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pack(pieces(docs, tokenizer, keep_ids=False))
