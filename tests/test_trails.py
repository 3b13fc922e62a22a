"""Money trails against a plain search over all pairs (made-up transfers)."""

import random
from datetime import datetime, timedelta

from ledgerscope.operators import trails
from ledgerscope.operators.trails import money_trail

SCHEMA = "txn_id bigint, ts timestamp_ntz, account string, counterparty string, is_laundering int"
DAY = timedelta(hours=24)


def search(rows):
    """Hop and previous transfer of every traced one, one hop at a time."""
    rows = [(i, t, a and a.strip().upper(), c and c.strip().upper(), bad) for i, t, a, c, bad in rows if t]
    trail = {r[0]: (0, None) for r in rows if r[4] == 1}
    last, hop = [r for r in rows if r[4] == 1], 0
    while last:
        hop += 1
        new = []
        for row in rows:
            led = [(p[1], p[0]) for p in last if p[3] and p[3] == row[2] and p[1] < row[1] <= p[1] + DAY]
            if row[0] not in trail and led:
                new.append((row, max(led)[1]))
        trail |= {row[0]: (hop, previous) for row, previous in new}
        last = [row for row, _ in new]
    return trail


def traced(spark, rows):
    got = money_trail(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len({r.txn_id for r in got})
    return {r.txn_id: (r.hop, r.previous_txn_id) for r in got}


def test_trails_equal_a_plain_search(spark):
    draw = random.Random(5)
    start = datetime(2022, 9, 1)
    names = ["A", " a", "b", "C", "D", "E", "F", "G", "H", "i", "J", "K", None]
    rows = [(i, start + timedelta(minutes=30 * draw.randrange(400)) if draw.random() > 0.03 else None,
             draw.choice(names), draw.choice(names), draw.choice([0] * 40 + [1, None])) for i in range(220)]
    expected = search(rows)
    assert max(hop for hop, _ in expected.values()) >= 3
    assert traced(spark, rows) == expected


def test_limits_of_the_time_frame(spark):
    t = datetime(2022, 9, 1, 10)
    rows = [(1, t, "A", "B", 1), (2, t, "B", "C", 0), (3, t + DAY, "B", "C", 0),
            (4, t + DAY + timedelta(microseconds=1), "B", "C", 0), (5, t + 2 * DAY, "C", "D", 0),
            (6, t + timedelta(microseconds=1), "B", None, 0)]
    assert traced(spark, rows) == {1: (0, None), 3: (1, 1), 5: (2, 3), 6: (1, 1)}


def test_nothing_known_gives_no_trail(spark):
    assert traced(spark, [(1, datetime(2022, 9, 1), "A", "B", 0)]) == {}
    assert traced(spark, []) == {}


def test_a_hop_looks_up_only_accounts_that_were_paid(spark, monkeypatch):
    looked_up, look_up = [], trails.latest_arrivals

    def recorded(moments, arrivals, hours):
        looked_up.append(sorted(r.account for r in moments.collect()))
        return look_up(moments, arrivals, hours)

    monkeypatch.setattr(trails, "latest_arrivals", recorded)
    t = datetime(2022, 9, 1)
    rows = [(i, t + timedelta(hours=i), *pair, int(i == 0))
            for i, pair in enumerate([("A", "B"), ("B", "C"), ("C", "B"), ("X", "Y"), ("Y", "X")])]
    assert traced(spark, rows) == {0: (0, None), 1: (1, 0), 2: (2, 1)}
    assert looked_up == [["B"], ["C"], []]
