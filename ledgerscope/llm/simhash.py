"""Near-duplicate documents by the bit distance of SimHash fingerprints.

A fingerprint sums up the hashed word shingles of a text in 64 bits. Texts
whose fingerprints differ in at most ``max_bits`` bits are linked, and linked
texts form groups. Equal fingerprints are collapsed first, so a group of copies
costs one entry however large it is.

Candidates come from an inverted index over byte positions: ``max_bits``
differing bits touch at most as many of the eight bytes, so linked fingerprints
share at least ``8 - max_bits`` bytes at the same positions. A posting list is
kept for every choice of that many positions, which means two fingerprints meet
only once their tally of shared positional bytes has reached the minimum; their
bit distance is then verified. Within one list only the remaining bytes vary,
so for 3 bits a list holds at most 2**24 fingerprints whatever the corpus, and
only a spanning forest of its links leaves the task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerscope.functions.components import connected_components
from ledgerscope.llm.common import fresh_key, read_table, stored

#: Up to so many fingerprints, comparing all of a posting list's pairs in the
#: task is cheaper than looking up every fingerprint's neighbours.
PAIRWISE = 2048


def fingerprint_of(text: bytes, words: int = 3, seed: int = 42) -> int:
    """SimHash of one text, as an unsigned 64-bit number; 0 without a word.

    ASCII letters are lower-cased. Shingles of ``words`` words, joined by one
    space, count as often as they occur; a shorter text is one shingle.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(tokens))
    starts, ends = starts[:len(tokens) - width + 1].tolist(), ends[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 15):
        hashes = np.array([digest(joined[s:e], seed) for s, e in
                           zip(starts[at:at + (1 << 15)], ends[at:at + (1 << 15)])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def simhash(text: Column, words: int = 3, seed: int = 42) -> Column:
    """SimHash of a string column as a signed 64-bit number; NULL counts as empty."""

    def hashes(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(t or b"", words, seed) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return F.arrow_udf(hashes, LongType())(text)


def link_forest(values: np.ndarray, max_bits: int, free_bits: np.ndarray) -> list[tuple[int, int]]:
    """Spanning forest of the links among distinct fingerprints of one list.

    ``free_bits`` are the bits in which the list's fingerprints may differ.
    Small lists are compared pair by pair, large ones by looking up each
    fingerprint with up to ``max_bits`` free bits flipped, so the work per
    fingerprint has a fixed bound.
    """
    parent = list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    forest = []

    def join(left: np.ndarray, right: np.ndarray) -> None:
        for i, j in zip(left.tolist(), right.tolist()):
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                forest.append((i, j))

    if len(values) <= PAIRWISE:
        for i in range(len(values) - 1):
            near = np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= max_bits) + i + 1
            join(np.full(len(near), i), near)
        return forest
    values_at = np.argsort(values)
    ordered = values[values_at]
    group = np.arange(len(values))
    for count in range(1, max_bits + 1):
        for bits in combinations(free_bits.tolist(), count):
            flipped = ordered ^ np.uint64(sum(1 << b for b in bits))
            at = np.searchsorted(ordered, flipped).clip(max=len(ordered) - 1)
            hit = np.flatnonzero((ordered[at] == flipped) & (group[at] != group))
            if len(hit):
                join(values_at[hit], values_at[at[hit]])
                group = np.array([root(i) for i in values_at.tolist()])
    return forest


def _lists(batches: Iterator[pa.RecordBatch], masks: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Whole posting lists of two or more entries from rows sorted by list."""
    keep_slot, keep = np.zeros(0, np.int32), np.zeros(0, np.uint64)
    mask_of = np.array(masks, dtype=np.uint64)
    for batch in batches:
        slot = np.concatenate((keep_slot, batch.column(0).to_numpy()))
        value = np.concatenate((keep, batch.column(1).to_numpy().view(np.uint64)))
        shared = value & mask_of[slot]
        cut = np.flatnonzero((slot[1:] != slot[:-1]) | (shared[1:] != shared[:-1])) + 1
        bounds = np.concatenate(([0], cut))
        for at in np.flatnonzero(np.diff(bounds) > 1).tolist():
            yield int(slot[bounds[at]]), value[bounds[at]:bounds[at + 1]]
        keep_slot, keep = slot[bounds[-1]:], value[bounds[-1]:]
    if len(keep) > 1:
        yield int(keep_slot[0]), keep


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits.

    ``fingerprints`` has one column of distinct signed 64-bit numbers. Of each
    posting list the result holds a spanning forest, so following the links
    reaches the same fingerprints as following every pair within the distance.
    """
    choices = list(combinations(range(8), 8 - max_bits))
    masks = [sum(0xFF << 8 * p for p in chosen) for chosen in choices]
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    fp = fingerprints.columns[0]
    entries = fingerprints.select(
        F.posexplode(F.array(*map(F.lit, signed))).alias("slot", "mask"), F.col(fp).alias("fp"))
    shared = F.col("fp").bitwiseAND(F.element_at(F.array(*map(F.lit, signed)), F.col("slot") + 1))
    parts = fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    lists = (entries.select("slot", "fp").repartition(int(parts), "slot", shared)
             .sortWithinPartitions("slot", shared))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for slot, values in _lists(batches, masks):
            free = np.array([b for b in range(64) if not masks[slot] >> b & 1])
            found += [(int(values[i]), int(values[j])) for i, j in link_forest(values, max_bits, free)]
            if len(found) > 100_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    return lists.mapInArrow(links, "a bigint, b bigint").distinct()


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    both = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint, component_id.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included. A NULL text counts as empty; documents without a
    word share fingerprint 0. Repeated rows stay repeated and share a group. A
    NULL ``doc_id`` gets a fingerprint and its group's id, which is NULL only
    if no member has an id. An empty table gives an empty result. Other columns
    are ignored. ``doc_id`` may have any type that can be ordered.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), words).alias("fp")), "simhash")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    roots = connected_components(fingerprint_links(classes.select("fp"), max_bits))
    rooted = classes.join(roots, classes.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = (rooted.join(smallest.select(fresh_key(F.col("root")).alias("_k"), "component_id"),
                          fresh_key(F.col("root")) == F.col("_k"))
              .select(fresh_key(F.col("fp")).alias("_k"), "component_id"))
    return (prints.withColumn("_k", fresh_key(F.col("fp"))).join(groups, "_k")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def one_per_group(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group, the smallest doc_id.

    A document without an id stays only if no member of its group has one, and
    of repeated rows one stays.
    """
    key = F.xxhash64("doc_id", "text")
    row = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", key.alias("key"))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), words, max_bits)
    staying = groups.where("doc_id <=> component_id").select(F.col("doc_id.key").alias("_key")).distinct()
    return (docs.withColumn("_key", key).join(staying, "_key", "left_semi")
            .dropDuplicates(["_key"]).drop("_key"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
