"""Helpers that several corpus operators share."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.session import scratch_path

#: A word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


#: Bytes of texts that a Python worker gets at a time.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in small batches, whatever their length.

    A smaller bound that the session already has is kept.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(setting).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(setting, str(BATCH_BYTES))


def portions(texts: list[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The texts in runs of about ``size`` bytes, so that work on one run takes little memory."""
    some, held = [], 0
    for text in texts:
        some.append(text)
        held += len(text)
        if held >= size:
            yield some
            some, held = [], 0
    if some:
        yield some


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a table folder."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then read finished files, so a lost executor costs no
    recomputation, and Spark knows the size of the table when it plans joins.
    """
    bound_batches(df.sparkSession)
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_key(key: Column) -> Column:
    """An equivalent join key that is always exchanged anew.

    Spark splits a skewed partition of a join only if both sides are exchanged
    for that join. A side that is already partitioned by the plain key, because
    it was grouped by it, would keep the other side's hot partition whole.
    """
    return F.bitwise_not(key)


def partitions_for(df: DataFrame, rows_per_partition: int) -> int:
    """Partitions that hold about ``rows_per_partition`` rows of a stored table."""
    return max(1, -(-df.count() // rows_per_partition))


def worker_cache(owner: str, name: str, make: Callable[[], Any]) -> Any:
    """A value made once per Python worker and kept between its tasks.

    Only the values of one owner are kept: those of an earlier job go when the
    worker turns to another.
    """
    holder = sys.modules.setdefault("_ledgerscope_worker", types.ModuleType("_ledgerscope_worker"))
    if getattr(holder, "owner", None) != owner:
        holder.owner, holder.values = owner, {}
    if name not in holder.values:
        holder.values[name] = make()
    return holder.values[name]


class Remembered:
    """Token ids of pieces of text that come up again and again.

    ``learn`` gives the ids of a set of new pieces. Long pieces are forgotten at
    once. When many are known, those not seen since the last time go.
    """

    def __init__(self, learn: Callable[[set[bytes]], dict[bytes, bytes]], most: int = 100_000, longest: int = 64):
        self.learn, self.most, self.longest = learn, most, longest
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def joined(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        """For each text, given as pieces, the ids of its pieces in a row."""
        new = set().union(*texts) - self.known.keys()
        again = new & self.earlier.keys()
        self.known.update((piece, self.earlier[piece]) for piece in again)
        self.known.update(self.learn(new - again))
        for pieces in texts:
            yield b"".join(map(self.known.__getitem__, pieces))
        for piece in new:
            if len(piece) > self.longest:
                del self.known[piece]
        if len(self.known) > self.most:
            self.known, self.earlier = {}, self.known
