"""Daily conversion of newly delivered transfer files, with a ledger of them.

Every run converts the files that the ledger lacks into a folder of its own and
writes their ledger entries last. Readers take only folders with a finished
ledger, so a run that breaks off shows no rows, and the next one converts its
files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path, store
from .csv_lines import finished_conversions, parse_lines
from .transfers import read_table


def _converted(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    """One table of all finished runs; None before the first."""
    runs = finished_conversions(spark, out_dir, last="ledger")
    return spark.read.parquet(*(f"{run}/{table}" for run in runs)) if runs else None


def ingest_new_files(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Convert the files that are new since the last run and add them to the ledger.

    ``lines`` (file_name, line_no, line) may hold old files too: if it is
    partitioned by ``file_name``, they are not even read. Returns all converted
    transfers, all quarantined lines and the ledger, one row per file: lines_read,
    parsed, quarantined, skipped (blank lines and the header), and first_ts and
    last_ts of its transfers (NULL without any). Without new files nothing is
    written. One run at a time may write to ``out_dir``.
    """
    spark = lines.sparkSession
    ledger = _converted(spark, out_dir, "ledger")
    names = lines.select("file_name").distinct()
    new = store(names if ledger is None else names.join(ledger, "file_name", "left_anti"), "new-files")
    if ledger is None or not new.isEmpty():
        run = f"{out_dir}/{uuid.uuid4().hex[:12]}"
        arrived = lines.join(new, "file_name", "left_semi")
        good, bad = parse_lines(arrived)
        good.write.parquet(f"{run}/parsed")
        bad.write.parquet(f"{run}/quarantine")
        read = arrived.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_read"))
        parsed = spark.read.parquet(f"{run}/parsed").groupBy("file_name").agg(
            F.count(F.lit(1)).alias("parsed"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        quarantined = spark.read.parquet(f"{run}/quarantine").groupBy("file_name").agg(
            F.count(F.lit(1)).alias("quarantined"))
        counts = (read.join(parsed, "file_name", "left").join(quarantined, "file_name", "left")
                  .fillna(0, ["parsed", "quarantined"]))
        counts.select("file_name", "lines_read", "parsed", "quarantined",
                      (F.col("lines_read") - F.col("parsed") - F.col("quarantined")).alias("skipped"),
                      "first_ts", "last_ts").write.parquet(f"{run}/ledger")
    return tuple(_converted(spark, out_dir, table) for table in ("parsed", "quarantine", "ledger"))


def run_ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after two days: all files but the latest arrive first, then that one."""
    lines = read_table(spark, data_dir, "transfer_lines")
    latest = lines.agg(F.max("file_name")).first()[0]
    out_dir = scratch_path(spark, "deliveries")
    ingest_new_files(lines.where(F.col("file_name") < F.lit(latest)), out_dir)
    return ingest_new_files(lines, out_dir)[2]
