"""Locality-sensitive document fingerprints from byte triplet counts.

Each text is summed up in a short digest: hashed triplets of its bytes are
counted in buckets, each bucket is coded by the quartile its count falls in,
and a code for the text's length is added. Texts that share most of their
content get similar digests, so likeness can be judged without the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 512
#: Distances of a triplet's second and third byte from its first. Spread bytes
#: fall into different words, so that the counts tell a text's content apart
#: from the usual letter sequences of its language.
SPREAD = (7, 19)
#: Mean difference per bucket, out of 6, at which two texts count as unrelated.
UNRELATED = 1.5


def digest(text: bytes) -> bytes:
    """Fingerprint of one text: two bits per bucket and a byte for its length.

    The text is read as a ring, so that every byte starts a triplet. An empty
    text has an all-zero digest.
    """
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    if len(data):
        ring = np.concatenate((data, np.resize(data, max(SPREAD))))
        n = len(data)
        hashes = (ring[:n] * np.uint32(0x9E3779B1) + ring[SPREAD[0]:n + SPREAD[0]] * np.uint32(0x85EBCA77)
                  + ring[SPREAD[1]:n + SPREAD[1]] * np.uint32(0xC2B2AE3D))
        hashes ^= hashes >> np.uint32(15)
        hashes *= np.uint32(0x2C1B3C6D)
        counts = np.bincount((hashes >> np.uint32(12)) % np.uint32(BUCKETS), minlength=BUCKETS)
    limits = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = (counts[:, None] > limits).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    length = min(255, int(8 * np.log2(len(data) + 1)))
    return (codes << np.array([6, 4, 2, 0], np.uint8)).sum(axis=1).astype(np.uint8).tobytes() + bytes([length])


def fingerprint(text: Column) -> Column:
    """Fingerprint of a string column in hex digits; NULL counts as empty."""

    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([digest(t or b"").hex() for t in texts.cast(pa.binary()).to_pylist()])

    return F.arrow_udf(digests, StringType())(text)


def _codes(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(prints.to_pylist())), np.uint8).reshape(len(prints), -1)
    return (raw[:, :-1, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3, raw[:, -1].astype(np.int64)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints, from 0 (unrelated) to 1 (equal).

    Buckets differ by the distance of their quartiles, and by 6 between the
    lowest and the highest. Lengths that differ by more than a tenth add up to
    a fifth of the scale. NULL if a fingerprint is NULL.
    """

    def scores(left: pa.Array, right: pa.Array) -> pa.Array:
        (x, nx), (y, ny) = _codes(left), _codes(right)
        apart = np.array([0, 1, 2, 6])[np.abs(x.astype(np.int8) - y.astype(np.int8))].mean(axis=(1, 2))
        longer = np.clip(np.abs(nx - ny) - 1, 0, 10) * 0.02
        return pa.array(1 - np.minimum(1, apart / UNRELATED + longer))

    known = a.isNotNull() & b.isNotNull()
    empty = F.lit(digest(b"").hex())
    return F.when(known, F.arrow_udf(scores, DoubleType())(F.coalesce(a, empty), F.coalesce(b, empty)))


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with the fingerprint of each text in a column ``fingerprint``.

    A NULL text counts as empty. Repeated rows get equal fingerprints, and an
    empty table stays empty. An input column of that name is replaced.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))
