"""Compression of embedding vectors into short codes.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in that part's codebook. The codebooks start as the parts of
the first vectors and are refined by averaging the parts that chose an entry.

Components are whole numbers, and a batch of vectors holds few different ones
per dimension. So each dimension gets a dictionary of the values that occur,
with the squared difference of every value to every entry. The distance of a
part is then looked up and added, not computed anew for each vector.

Training passes over the table once per round. Tasks return sums per entry,
never vectors, so what reaches the driver does not grow with the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.common import read_table, stored
from ledgerscope.llm.vectors import dimensions, finite, whole

PARTS = 16
ENTRIES = 64
ROUNDS = 2


def nearest(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, and the squared distances summed over parts.

    ``codebooks`` has one row of entries per part. Of equally near entries the
    first is taken.
    """
    parts, entries, size = codebooks.shape
    reach = 2 * max(np.abs(vectors).max(initial=0), np.abs(codebooks).max(initial=0))
    kind = np.int32 if size * int(reach) ** 2 < 1 << 31 else np.int64
    codes, error = np.zeros((len(vectors), parts), np.uint8), np.zeros(len(vectors), np.int64)
    for part in range(parts):
        distance = np.zeros((len(vectors), entries), kind)
        for position in range(size):
            values, places = np.unique(vectors[:, part * size + position], return_inverse=True)
            squares = ((values[:, None] - codebooks[part, :, position]) ** 2).astype(kind)
            distance += squares[places]
        codes[:, part] = distance.argmin(1)
        error += distance.min(1)
    return codes, error


def _width(codebooks: np.ndarray) -> int:
    return codebooks.shape[0] * codebooks.shape[2]


def refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them.

    Entries that no part is nearest to stay as they are.
    """
    parts, entries, size = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            rows = whole(batch.column(0), parts * size)
            codes = nearest(rows, codebooks)[0]
            for part in range(parts):
                np.add.at(total[part], codes[:, part], rows[:, part * size:(part + 1) * size])
                count[part] += np.bincount(codes[:, part], minlength=entries)
        used = np.flatnonzero(np.repeat(count.ravel(), size))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(total.ravel()[used]), pa.array(np.repeat(count.ravel(), size)[used])],
            ["place", "total", "count"])

    found = (vectors.select("embedding").mapInArrow(sums, "place bigint, total bigint, count bigint")
             .groupBy("place").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).toPandas())
    new = codebooks.copy().ravel()
    new[found["place"]] = found["total"] // found["count"]
    return new.reshape(codebooks.shape)


def learn(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for the ``embedding`` column, as an array of parts, entries and positions.

    They start from the vectors with the smallest ``vec_id`` (repeated ids by
    their vectors). With fewer vectors than ``entries`` there are as many
    entries as vectors, and one of zeros for an empty table. ``entries`` is at
    most 256, so that a code fits into a byte.
    """
    size = max(1, -(-dimensions(vectors) // parts))
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toArrow()
    start = whole(first["embedding"], parts * size) if len(first) else np.zeros((1, parts * size), np.int64)
    codebooks = np.ascontiguousarray(start.reshape(-1, parts, size).transpose(1, 0, 2))
    for _ in range(rounds):
        codebooks = refined(vectors, codebooks)
    return codebooks


def code(vector: Column, codebooks: np.ndarray) -> Column:
    """A struct of ``code`` (one byte per part) and ``error`` (squared distance to the coded vector)."""

    def encode(vectors: pa.Array) -> pa.Array:
        codes, error = nearest(whole(vectors, _width(codebooks)), codebooks)
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                                          ["code", "error"])

    return F.arrow_udf(encode, "code binary, error bigint")(vector)


def decoded(codes: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return codebooks[np.arange(len(codebooks)), np.frombuffer(codes, np.uint8)].ravel()


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, their errors, and the error of all vectors with the same label.

    Rows whose vector is NULL, empty or holds anything but finite numbers are
    left out. Repeated rows are coded each; NULL labels count as one label.
    """
    vectors = read_table(spark, folder, "embeddings").where(finite(F.col("embedding")))
    codebooks = learn(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    rows = stored(vectors.select("vec_id", "label", code(F.col("embedding"), codebooks).alias("found")), "codes")
    errors = rows.groupBy(F.col("label").alias("of")).agg(F.sum("found.error").alias("label_error"))
    return rows.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("found.code")).alias("code"), "found.error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
