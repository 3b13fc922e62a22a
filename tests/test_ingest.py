"""Conversion of CSV deliveries (made-up lines)."""

from datetime import datetime

from ledgerscope.session import scratch_path
from ledgerscope.sources.csv_lines import HEADER, ingest_transfer_files, parse_lines
from ledgerscope.sources.deliveries import ingest_new_files

GOOD = "2025/03/09 02:30,010,800E12345,020,B,1.5,US Dollar,1.5,US Dollar,ACH,0"


def test_counts_reuse_and_times_that_a_zone_skips(spark):
    lines = [(k, "f.csv", k, text) for k, text in enumerate(
        ["", ",".join(HEADER), GOOD, GOOD.replace("03/09", "02/30"), GOOD.replace("ACH,0", "ACH")])]
    table = spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string")
    out = scratch_path(spark, "ingest-test")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        good, bad, report = ingest_transfer_files(table, out)
        assert [(r.ts, r.from_bank, r.account) for r in good.collect()] == [
            (datetime(2025, 3, 9, 2, 30), "010", "800E12345")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {(r.line_no, r.reason) for r in bad.collect()} == {(3, "bad timestamp"), (4, "field count")}
    assert [tuple(r) for r in report.collect()] == [("f.csv", 5, 1, 2)]
    again, _, _ = ingest_transfer_files(table, out)
    assert again.inputFiles() == good.inputFiles()


def test_new_files_only_and_broken_runs_leave_no_trace(spark):
    later = GOOD.replace("03/09", "03/10")
    files = {"a.csv": ["", ",".join(HEADER), GOOD, later, GOOD], "b.csv": [",".join(HEADER), "x,y"],
             "c.csv": [",".join(HEADER), later, " "]}
    table = spark.createDataFrame([(name, k, text) for name, texts in files.items() for k, text in enumerate(texts)],
                                  "file_name string, line_no long, line string")

    def rows(tables):
        return [sorted(map(tuple, t.collect()), key=str) for t in tables]

    at_once = rows(ingest_new_files(table, scratch_path(spark, "all-files")))
    first, last = datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 10, 2, 30)
    assert at_once[2] == [("a.csv", 5, 3, 0, 2, first, last), ("b.csv", 2, 0, 1, 1, None, None),
                          ("c.csv", 3, 1, 0, 2, last, last)]
    out = scratch_path(spark, "daily-files")
    assert rows(ingest_new_files(table.limit(0), out)) == [[], [], []]
    ingest_new_files(table.where("file_name = 'b.csv'"), out)
    before = ingest_new_files(table.where("file_name < 'c.csv'"), out)
    # a run that broke off after its transfers were written
    parse_lines(table.where("file_name = 'c.csv'"))[0].write.parquet(f"{out}/broken/parsed")
    again = ingest_new_files(table.where("file_name < 'c.csv'"), out)
    assert [sorted(t.inputFiles()) for t in again] == [sorted(t.inputFiles()) for t in before]
    after = ingest_new_files(table, out)
    assert rows(after) == at_once
    assert set(before[0].inputFiles()) < set(after[0].inputFiles())
