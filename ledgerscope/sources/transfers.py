"""The transfer feed: reading, de-duplication and cleaning.

The feed re-delivers about one record in two hundred; a re-delivered record
repeats its ``txn_id`` with every column equal, so keeping one row per
``txn_id`` is exact. De-duplication hashes on ``txn_id``, which is uniform, so
this shuffle never suffers from the feed's heavy senders.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import clean_payment_format
from ..session import scratch_path

TRANSFER_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("from_bank", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("to_bank", T.StringType()),
    T.StructField("counterparty", T.StringType()),
    T.StructField("amount_received", T.DoubleType()),
    T.StructField("receiving_currency", T.StringType()),
    T.StructField("amount_paid", T.DoubleType()),
    T.StructField("payment_currency", T.StringType()),
    T.StructField("payment_format", T.StringType()),
    T.StructField("is_laundering", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

TRANSFER_COLUMNS = [f.name for f in TRANSFER_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transfers")


def distinct_transfers(transfers: DataFrame) -> DataFrame:
    """One row per ``txn_id`` (re-delivered copies are identical)."""
    return transfers.dropDuplicates(["txn_id"])


def feed(spark: SparkSession, data_dir: str, timed: bool = False) -> DataFrame:
    """The de-duplicated feed; with ``timed`` only rows with a timestamp."""
    df = distinct_transfers(read_transfers(spark, data_dir))
    if timed:
        df = df.where(F.col("ts").isNotNull())
    return df


QUARANTINE_RULES = [
    ("ts", "missing ts"),
    ("account", "missing account"),
    ("counterparty", "missing counterparty"),
    ("amount_paid", "missing amount_paid"),
]


def _reason() -> F.Column:
    expr = F.lit(None).cast("string")
    for column, reason in reversed(QUARANTINE_RULES):
        expr = F.when(F.col(column).isNull(), F.lit(reason)).otherwise(expr)
    return expr


def clean_transfers(transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the de-duplicated feed into usable rows and quarantined rows.

    Usable rows keep every column unchanged except ``payment_format``, which is
    trimmed, has its space runs squeezed and known formats spelled canonically.
    Quarantined rows carry ``txn_id`` and the first failing rule.
    """
    tagged = distinct_transfers(transfers).withColumn("_reason", _reason())
    good = (tagged.where(F.col("_reason").isNull())
            .withColumn("payment_format", clean_payment_format("payment_format"))
            .select(*TRANSFER_COLUMNS))
    bad = (tagged.where(F.col("_reason").isNotNull())
           .select("txn_id", F.col("_reason").alias("reason")))
    return good, bad


@dataclass
class LoadReport:
    rows_read: int
    repeats_dropped: int
    quarantined: int
    written: int
    clean_path: str
    quarantine_path: str


def load_transfers(transfers: DataFrame, out_dir: str) -> tuple[DataFrame, LoadReport]:
    """Write the cleaned feed and its quarantine as Parquet under ``out_dir``.

    Returns the written clean table (read back, so later jobs start from the
    stored rows) and the row counts of the load.
    """
    spark = transfers.sparkSession
    good, bad = clean_transfers(transfers)
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    good.write.parquet(clean_path)
    bad.write.parquet(quarantine_path)
    counts = transfers.agg(F.count(F.lit(1)).alias("n"),
                           F.count_distinct("txn_id").alias("d")).first()
    written = spark.read.parquet(clean_path)
    n_written = written.count()
    n_bad = spark.read.parquet(quarantine_path).count()
    report = LoadReport(int(counts["n"]), int(counts["n"] - counts["d"]), n_bad,
                        n_written, clean_path, quarantine_path)
    spark.createDataFrame([(json.dumps(report.__dict__),)], "report string") \
        .coalesce(1).write.text(f"{out_dir}/report")
    return written, report


def run_load_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the transfer feed of ``data_dir`` into the shared scratch area."""
    written, _ = load_transfers(read_transfers(spark, data_dir),
                                scratch_path(spark, "transfers-clean"))
    return written


LOAD_TRANSFERS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
f AS (SELECT *, regexp_replace(trim(payment_format), ' +', ' ', 'g') AS pf FROM t)
SELECT txn_id, ts, from_bank, account, to_bank, counterparty, amount_received,
  receiving_currency, amount_paid, payment_currency,
  CASE lower(pf)
    WHEN 'ach' THEN 'ACH' WHEN 'cheque' THEN 'Cheque' WHEN 'credit card' THEN 'Credit Card'
    WHEN 'wire' THEN 'Wire' WHEN 'cash' THEN 'Cash' WHEN 'bitcoin' THEN 'Bitcoin'
    WHEN 'reinvestment' THEN 'Reinvestment' ELSE pf END AS payment_format,
  is_laundering, ingested_at
FROM f
WHERE ts IS NOT NULL AND account IS NOT NULL AND counterparty IS NOT NULL
  AND amount_paid IS NOT NULL
"""
