"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else, in the same document or another, is removed. Occurrences are judged on
the input and may overlap.

Sorting all suffixes of a corpus would shuffle every position. Instead each
position's string names an anchor: the ``GRAM`` bytes in it with the smallest
hash. Equal strings have equal anchors at the same place, and neighbouring
strings mostly share one, so a document is described by a few segments (an
anchor and the run of strings that chose it). Segments meet by their anchor:

- equal segments are repeated as a whole;
- different segments around the same anchor share some of their strings at
  most. Their bytes are gathered, and the suffixes starting in them are sorted
  by the hash of their first ``length`` bytes, which prefix polynomial hashes
  give in constant time. Neighbours with equal hashes are compared byte by byte
  before they count.

Different strings can have the same polynomial hash. Such hashes only bring
strings together here; whole segments are told apart by a cryptographic digest.

Exchanges carry segments (under 2% of the positions), the disputed segments'
bytes and the compressed texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgerscope.llm.common import partitions_for, read_table, stored, worker_cache

LENGTH = 200
#: Bytes of an anchor. Longer than common boilerplate lines, so that a popular
#: line alone does not make documents meet.
GRAM = 64
#: Long texts are cut into overlapping blocks of so many starts; a power of two.
BLOCK = 1 << 18
#: Disputed segments that one task sorts together.
SEGMENTS_PER_GROUP = 5_000

#: Strings whose bytes are compared at a time.
COMPARED = 1 << 16
BASE = 0x9E3779B97F4A7C15


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of the substrings of a byte array."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = worker_cache("repeats", f"{len(data) >> 19}", lambda: _powers(
            BASE, ((len(data) >> 19) + 1) << 19))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self.sums[1:])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, in order."""
        found = self.sums[length:] - self.sums[:-length]
        found *= self.inverse[:len(found)]
        return mixed(found)


def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.multiply.accumulate(np.concatenate(
        ([np.uint64(1)], np.full(count, b, np.uint64)))) for b in (base, pow(base, -1, 1 << 64)))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the high bits of polynomial hashes over all bits, in place."""
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def digests(data: bytes, starts: list[int], ends: list[int]) -> np.ndarray:
    """128-bit digests of substrings, as two signed numbers each."""
    return np.frombuffer(b"".join([hashlib.blake2b(data[a:b], digest_size=16).digest()
                                   for a, b in zip(starts, ends)]), "<i8").reshape(-1, 2)


def segments(text: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Segments of one text: first start, number of starts, anchor hash, digest."""
    data = np.frombuffer(text, np.uint8)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, 2), np.int64))]
    for at in range(0, len(data) - length + 1, BLOCK):
        grams = PrefixHashes(data[at:at + BLOCK + length - 1]).windows(gram)
        # the place in the low bits makes the leftmost of equal grams the smallest
        low = np.uint64(2 * BLOCK - 1)
        smallest = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        width, span = length - gram + 1, 1
        while 2 * span <= width:
            smallest, span = np.minimum(smallest[:-span], smallest[span:]), 2 * span
        if rest := width - span:
            smallest = np.minimum(smallest[:-rest], smallest[rest:])
        anchor = (smallest & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        count = np.diff(np.append(first, len(anchor)))
        found.append((first + at, count, grams[anchor[first]],
                      digests(text, (first + at).tolist(), (first + at + count - 1 + length).tolist())))
    return tuple(map(np.concatenate, zip(*found)))


def _packed(text: Column) -> Column:
    """A string column as compressed UTF-8."""

    def pack(texts: pa.Array) -> pa.Array:
        press = zstandard.ZstdCompressor(level=1).compress
        return pa.array([None if t is None else press(t) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    return F.arrow_udf(pack, BinaryType())(text)


def _unpacked(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def _segment_rows(texts: DataFrame, length: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, keys, held = [], [], 0
            for key, text in zip(batch.column(0), batch.column(1).cast(pa.binary()).to_pylist()):
                if len(text or b"") >= length:
                    found.append(segments(text, length))
                    keys.append(pa.repeat(key, len(found[-1][0])))
                    held += len(keys[-1])
                if held > 200_000:
                    yield _segment_batch(keys, found)
                    found, keys, held = [], [], 0
            if found:
                yield _segment_batch(keys, found)

    return texts.mapInArrow(rows, "key binary, first bigint, count bigint, anchor bigint, one bigint, two bigint")


def _segment_batch(keys: list, found: list) -> pa.RecordBatch:
    first, count, anchor, digest = map(np.concatenate, zip(*found))
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays(keys), pa.array(first), pa.array(count), pa.array(anchor.view(np.int64)),
         pa.array(digest[:, 0].copy()), pa.array(digest[:, 1].copy())], ["key", "first", "count", "anchor", "one", "two"])


def _judged(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Segments that repeat as a whole, and one of each kind in dispute.

    Only anchors that occur more than once matter. Grouped counts tell which
    they are and how often each of their segments occurs; both are joined back
    to the segments, so a passage that very many documents share is counted in
    parts and its segments are split over tasks.
    """
    differ = (F.min("one") != F.max("one")) | (F.min("two") != F.max("two"))
    anchors = stored(found.groupBy("anchor").agg(F.count("*").alias("n"), differ.alias("mixed"))
                     .where("n > 1").select("anchor", "mixed"), "anchors")
    shared = stored(found.join(anchors, "anchor"), "segments")
    same = ["anchor", "one", "two"]
    kinds = stored(shared.groupBy(*same).agg(
        F.count("*").alias("n"), F.max("mixed").alias("mixed"), F.min(F.struct("key", "first", "count")).alias("at")), "kinds")
    whole = shared.join(kinds.where("n > 1").select(*same), same).select("key", "first", "count")
    mixed = kinds.where("mixed")
    crowded = mixed.groupBy("anchor").count().where(F.col("count") > SEGMENTS_PER_GROUP).select("anchor", F.lit(True).alias("crowded"))
    disputed = mixed.join(crowded, "anchor", "left").select(
        "at.*", (F.col("n") > 1).alias("whole"), "anchor", F.coalesce("crowded", F.lit(False)).alias("crowded"))
    return whole, disputed


def _disputed_bytes(texts: DataFrame, disputed: DataFrame, length: int) -> DataFrame:
    """The bytes of every segment in dispute."""
    wanted = disputed.groupBy("key").agg(
        F.collect_list(F.struct("first", "count", "whole", "anchor", "crowded")).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "first", "count", "whole", "anchor", "crowded", "bytes"]
        for batch in batches:
            rows: list[tuple] = []
            for row in batch.to_pylist():
                text = _unpacked(row["packed"])
                rows += [(row["key"], p["first"], p["count"], p["whole"], p["anchor"], p["crowded"],
                          text[p["first"]:p["first"] + p["count"] - 1 + length]) for p in row["parts"]]
                if len(rows) > 50_000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names)

    return texts.join(wanted, "key").select("key", "packed", "parts").mapInArrow(
        cut, "key binary, first bigint, count bigint, whole boolean, anchor bigint, crowded boolean, bytes binary")


def repeated_starts(parts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each byte string, whether the string of ``length`` bytes at each start
    also starts elsewhere in them.

    The suffixes of all parts are sorted by the hash of their first ``length``
    bytes, and neighbours with equal hashes are compared byte by byte. Where
    different strings turn out to have the same hash, all that have it are
    counted by their bytes.
    """
    sizes = np.array([len(p) - length + 1 for p in parts])
    hashes = np.concatenate([PrefixHashes(np.frombuffer(p, np.uint8)).windows(length) for p in parts])
    ends = np.cumsum(sizes)
    starts = np.arange(len(hashes)) + np.repeat((length - 1) * np.arange(len(parts)), sizes)
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(parts), np.uint8), length)
    order = np.argsort(hashes, kind="stable")
    repeated = np.zeros(len(hashes), bool)
    pairs = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    collided = set()
    for at in range(0, len(pairs), COMPARED):
        left, right = order[pairs[at:at + COMPARED]], order[pairs[at:at + COMPARED] + 1]
        same = (strings[starts[left]] == strings[starts[right]]).all(axis=1)
        repeated[left[same]] = repeated[right[same]] = True
        collided.update(hashes[left[~same]].tolist())
    for shared in collided:
        alike = np.flatnonzero(hashes == np.uint64(shared))
        found = [strings[starts[k]].tobytes() for k in alike]
        count = Counter(found)
        repeated[alike] = [count[string] > 1 for string in found]
    return np.split(repeated, ends[:-1])


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edge[::2], edge[1::2]


def _settled(disputed: DataFrame, length: int) -> DataFrame:
    """Repeated runs of starts in segments without an equal."""
    groups = partitions_for(disputed, SEGMENTS_PER_GROUP)

    def settle(table: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        flags = repeated_starts(table["bytes"].to_pylist(), length)
        for key, first, whole, found in zip(table["key"].to_pylist(), table["first"].to_pylist(),
                                            table["whole"].to_pylist(), flags):
            if not whole and found.any():
                rows += [(key, first + a, b - a) for a, b in zip(*(x.tolist() for x in runs(found)))]
        keys, firsts, counts = zip(*rows) if rows else ([], [], [])
        return pa.table({"key": pa.array(keys, pa.binary()), "first": pa.array(firsts, pa.int64()),
                         "count": pa.array(counts, pa.int64())})

    return (disputed.where("not crowded").groupBy(F.pmod("anchor", F.lit(groups)).alias("group"))
            .applyInArrow(settle, "key binary, first bigint, count bigint"))


def _settled_by_string(disputed: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many different segments for one task.

    Their strings are dealt out one by one, by their digests, and counted.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, first, whole, data in zip(*(column.to_pylist() for column in batch.columns)):
                n = len(data) - length + 1
                found = digests(data, list(range(n)), list(range(length, length + n)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * n, pa.binary()), pa.array(first + np.arange(n)), pa.array([whole] * n),
                     pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["key", "first", "whole", "one", "two"])

    found = stored(disputed.where("crowded").select("key", "first", "whole", "bytes").mapInArrow(
        strings, "key binary, first bigint, whole boolean, one bigint, two bigint"), "strings")
    repeated = stored(found.groupBy("one", "two").count().where("count > 1").select("one", "two"), "repeated-strings")
    return found.where("not whole").join(repeated, ["one", "two"]).select("key", "first", F.lit(1).cast("bigint").alias("count"))


def without_spans(text: bytes, firsts: list[int], counts: list[int], length: int = LENGTH) -> dict:
    """A text without the strings that start in the given runs of starts.

    The digest is that of the remaining bytes. In ``text`` a character that
    lost any of its bytes is left out whole.
    """
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, np.array(firsts, np.int64), 1)
    np.add.at(change, np.array(firsts, np.int64) + np.array(counts, np.int64) + length - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    data = np.frombuffer(text, np.uint8)
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    touched = np.logical_or.reduceat(gone, characters)
    whole = ~np.repeat(touched, np.diff(np.append(characters, len(data))))
    return {"text": data[whole].tobytes().decode(), "n_bytes": len(text), "n_removed": int(gone.sum()),
            "n_spans": len(runs(gone)[0]), "kept_sha256": hashlib.sha256(data[~gone]).hexdigest()}


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs`` with repeated strings cut out of ``text``.

    Adds ``n_bytes`` (length of the UTF-8 text before), ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` (digest of the
    remaining bytes). Input columns with these names are replaced.

    A NULL text counts as empty and stays NULL. Repeated rows are copies of each
    other and so are emptied when long enough; NULL and repeated ``doc_id``
    values are allowed. An empty table gives an empty result.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    docs = docs.drop(*added)
    said = F.concat_ws("\n", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")
    key = F.unhex(F.md5(said)).alias("key")
    packed = _packed(F.col("text")).alias("packed")
    whole, kinds = _judged(_segment_rows(docs.select(key, "text"), length))
    disputed = stored(_disputed_bytes(docs.select(key, packed), kinds, length), "disputed")
    spans = (whole.union(_settled(disputed, length)).union(_settled_by_string(disputed, length))
             .groupBy("key").agg(F.collect_list("first").alias("firsts"), F.collect_list("count").alias("counts")))

    def cut(packed: pa.Array, firsts: pa.Array, counts: pa.Array) -> pa.Array:
        out = []
        for text, first, count in zip(packed.to_pylist(), firsts.to_pylist(), counts.to_pylist()):
            plain = _unpacked(text) if text else b""
            if first:
                out.append(without_spans(plain, first, count, length))
            else:
                out.append({"text": plain.decode() if text else None, "n_bytes": len(plain), "n_removed": 0,
                            "n_spans": 0, "kept_sha256": hashlib.sha256(plain).hexdigest()})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                        ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))

    result = F.arrow_udf(cut, "text string, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    rest = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != "text"]).alias("rest")
    return (docs.select(key, rest, packed).join(spans, "key", "left")
            .select("rest", result("packed", "firsts", "counts").alias("cut"))
            .select(*[F.col("cut.text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns],
                    *[F.col("cut")[c].alias(c) for c in added]))


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings of 200 bytes or more take from every document."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
