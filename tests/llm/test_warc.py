"""WARC archives: exact round trip of pages, and sorted histories."""

import base64
import gzip
import hashlib

from hypothesis import given
from hypothesis import strategies as st

from ledgerscope.llm import warc
from ledgerscope.llm.common import read_table
from ledgerscope.session import scratch_path


def expected(rows):
    first = {}
    for r in rows:
        first[r.html or ""] = min(r.page_id, first.get(r.html or "", r.page_id))
    out = []
    for r in rows:
        data, one = (r.html or "").encode(), first[r.html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((r.page_id, len(data), digest, "response" if r.page_id == one else "revisit",
                    None if r.page_id == one else one))
    return sorted(out)


def test_pages_survive_the_archive(spark, sf001):
    got = warc.run_page_archives(spark, sf001).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected(read_table(spark, sf001, "pages").collect())
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1)
    tricky = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né"
    rows = [(3, None, None, 1), (2, "http://a.b/", "", 1), (1, "http://a.b/ c\nd", tricky, 1), (9, "http://[bad", tricky, 1),
            (4, "http://a.b/", "long " * 100_000, 1), (5, "HTTPS://www.A.b/?q#x", "a", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int")
    path = scratch_path(spark, "archives")
    warc.write_archives(pages, path)
    got = warc.capture_histories(spark, path).collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == \
        expected(pages.collect())
    content = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).collect()
    assert len(content) > 1 and all(gzip.decompress(r.content).startswith(b"WARC/1.1\r\n") for r in content)
    same = spark.createDataFrame([(None, "u", "x"), (7, "u", "x"), (7, "u", "x")], "page_id long, url string, html string")
    path = scratch_path(spark, "archives")
    warc.write_archives(same, path, least_bytes=1)
    assert sorted(str(r.page_id) + r.record_type for r in warc.capture_histories(spark, path).collect()) == \
        ["7response", "7response", "Nonerevisit"]
    path = scratch_path(spark, "archives")
    warc.write_archives(same.limit(0), path)
    assert warc.capture_histories(spark, path).count() == 0


@given(st.lists(st.lists(st.tuples(st.text(max_size=2), st.integers(0, 3), st.integers(0, 9)), max_size=6), max_size=7))
def test_runs_merge_in_order(runs):
    rows = [[(key, str(time), "", page) for key, time, page in run] for run in runs]
    got = list(warc.merged([sorted(run, key=warc.order) for run in rows]))
    assert got == sorted((row for run in rows for row in run), key=warc.order)
