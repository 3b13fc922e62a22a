"""Raw CSV deliveries of transfers, one row per text line.

Each delivered file starts with a header naming the columns ``Timestamp,
From Bank, Account, To Bank, Account, Amount Received, Receiving Currency,
Amount Paid, Payment Currency, Payment Format, Is Laundering`` (the account
header twice: sender, then receiver). Lines are parsed with Spark's own CSV
reader (``from_csv``), so quoted fields may hold commas; every field is read
as text first, so bank ``010`` and account ``800E12345`` keep their exact
spelling. Lines that do not parse are quarantined with a reason instead of
being dropped.

The header of a file is its first non-blank line; finding it is a grouped
minimum per file joined back, so no file is ever gathered into one task.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .transfers import read_table

# The header columns of a delivered file, in order.
HEADER = ["Timestamp", "From Bank", "Account", "To Bank", "Account", "Amount Received",
          "Receiving Currency", "Amount Paid", "Payment Currency", "Payment Format",
          "Is Laundering"]
TEXT_FIELDS = ["ts_text", "from_bank", "account", "to_bank", "counterparty",
               "amount_received_text", "receiving_currency", "amount_paid_text",
               "payment_currency", "payment_format", "is_laundering_text"]
TIME_FORMAT = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}$"
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

PARSED_COLUMNS = ["file_name", "line_no", "ts", "from_bank", "account", "to_bank",
                  "counterparty", "amount_received", "receiving_currency", "amount_paid",
                  "payment_currency", "payment_format", "is_laundering"]


def _clean_text(line: F.Column) -> F.Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, "\r$", ""), "^﻿", "")


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed transfer rows and quarantined lines (file_name, line_no, line,
    reason). Blank lines and each file's header are skipped."""
    text = lines.withColumn("_text", _clean_text(F.col("line")))
    filled = text.where(F.trim("_text") != "")
    headers = filled.groupBy("file_name").agg(F.min("line_no").alias("_header_no"))
    body = filled.join(headers, "file_name").where(F.col("line_no") != F.col("_header_no"))
    schema = ", ".join(f"{f} string" for f in TEXT_FIELDS)
    n_fields = F.size(F.split(F.regexp_replace("_text", '"[^"]*"', ""), ",", -1))
    fields = F.from_csv("_text", schema, {"mode": "PERMISSIVE", "nullValue": "\u0000"})
    parsed = body.withColumn("_n", n_fields).withColumn("_f", fields).select(
        "file_name", "line_no", "line", "_n", "_f.*")
    # never through a zoned timestamp, which would shift times that a zone skips
    ts = (F.when(F.col("ts_text").rlike(TIME_FORMAT), F.translate("ts_text", "/", "-"))
          .try_cast("timestamp_ntz"))
    parsed = parsed.withColumn("ts", ts)
    amount_ok = (F.col("amount_received_text").rlike(DECIMAL)
                 & F.col("amount_paid_text").rlike(DECIMAL))
    reason = (F.when(F.col("_n") != len(HEADER), F.lit("field count"))
              .when(F.col("ts").isNull(), F.lit("bad timestamp"))
              .when(~F.coalesce(amount_ok, F.lit(False)), F.lit("bad amount"))
              .when(~F.coalesce(F.col("is_laundering_text").isin("0", "1"), F.lit(False)),
                    F.lit("bad label")))
    parsed = parsed.withColumn("reason", reason)
    good = (parsed.where(F.col("reason").isNull())
            .withColumn("amount_received", F.col("amount_received_text").cast("double"))
            .withColumn("amount_paid", F.col("amount_paid_text").cast("double"))
            .withColumn("is_laundering", F.col("is_laundering_text").cast("int"))
            .withColumn("line_no", F.col("line_no").cast("int"))
            .select(*PARSED_COLUMNS))
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line",
                                                           "reason")
    return good, bad


def finished_conversions(spark: SparkSession, out_dir: str, last: str = "report") -> list[str]:
    """Folders of the conversions below ``out_dir`` that were written to their end.

    The table ``last`` is written last, so its marker vouches for all of a folder.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/*/{last}/_SUCCESS")
    store = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [m.getPath().getParent().getParent().toString() for m in store.globStatus(pattern) or []]


def ingest_transfer_files(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Convert the lines once into Parquet under ``out_dir``.

    Every conversion writes to a folder of its own, and a rerun reuses one only
    if it is complete. Returns parsed rows, quarantine and per-file counts of
    lines read, parsed and quarantined.
    """
    spark = lines.sparkSession
    done = next(iter(finished_conversions(spark, out_dir)), None)
    if done is None:
        done = f"{out_dir}/{uuid.uuid4().hex[:12]}"
        good, bad = parse_lines(lines)
        good.write.parquet(f"{done}/parsed")
        bad.write.parquet(f"{done}/quarantine")
        counts = [lines.select("file_name", F.lit("lines_read").alias("kind"))] + [
            spark.read.parquet(f"{done}/{table}").select("file_name", F.lit(kind).alias("kind"))
            for table, kind in (("parsed", "parsed"), ("quarantine", "quarantined"))]
        (reduce(DataFrame.unionByName, counts).groupBy("file_name")
         .agg(*[F.count_if(F.col("kind") == k).alias(k) for k in ("lines_read", "parsed", "quarantined")])
         .write.parquet(f"{done}/report"))
    parsed, quarantine, report = (spark.read.parquet(f"{done}/{t}") for t in ("parsed", "quarantine", "report"))
    return parsed, quarantine, report


def run_ingest_transfer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows of all deliveries; unchanged files are converted once a session."""
    lines = read_table(spark, data_dir, "transfer_lines")
    files = lines.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    version = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    good, _, _ = ingest_transfer_files(lines, f"{checkpoint_root(spark)}/ingest-{version}")
    return good
