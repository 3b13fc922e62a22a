"""Rings of accounts linked by laundering transfers (made-up accounts)."""

from datetime import datetime

from ledgerscope.operators.rings import laundering_rings

DAY = [datetime(2022, 9, d) for d in range(1, 8)]


def test_rings_follow_links_in_either_direction(spark):
    rows = [("B", " a ", DAY[1], 1), ("C", "b", DAY[3], 1), ("c", "D", None, 1),  # one ring: A B C D
            ("X", "X", DAY[2], 1),                                                # paid itself only
            ("A", "X", DAY[0], 0), ("E", None, DAY[0], 1),                        # tie nothing
            *[("HUB", f"Z{i:02}", DAY[4], 1) for i in range(30)]]
    got = laundering_rings(spark.createDataFrame(
        rows, "account string, counterparty string, ts timestamp_ntz, is_laundering int"))
    found = {r.account: tuple(r)[1:] for r in got.collect()}
    assert {a: r for a, r in found.items() if a < "H"} == dict.fromkeys("ABCD", ("A", 4, 3, DAY[1], DAY[3]))
    assert found["X"] == ("X", 1, 1, DAY[2], DAY[2])
    assert {r for a, r in found.items() if a[0] in "HZ"} == {("HUB", 31, 30, DAY[4], DAY[4])}
    assert len(found) == 4 + 1 + 31


def test_no_laundering_gives_no_ring(spark):
    empty = spark.createDataFrame([], "account string, counterparty string, ts timestamp_ntz, is_laundering int")
    assert laundering_rings(empty).count() == 0
