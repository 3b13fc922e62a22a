"""Round trips against a search of every chain, on small made-up feeds."""

import random
from datetime import timedelta

import pytest

from ledgerscope.operators.round_trips import round_trips
from test_cases import T0, transfers


def chains(rows, longest, days):
    """All round trips, found by following every chain from every transfer."""
    found = set()

    def follow(chain):
        first, last = chain[0], chain[-1]
        if last["counterparty"] == first["account"]:
            found.add(tuple(r["txn_id"] for r in chain))
            return
        if len(chain) == longest:
            return
        for r in rows:
            if (r["account"] == last["counterparty"] and last["ts"] < r["ts"] <= first["ts"] + timedelta(days=days)
                    and r["account"] not in [c["account"] for c in chain] and r["account"] != r["counterparty"]):
                follow([*chain, r])

    for r in rows:
        if r["account"] != r["counterparty"]:
            follow([r])
    return found


@pytest.mark.parametrize("seed,longest,days", [(1, 4, 7), (2, 3, 2), (3, 2, 7), (4, 4, 1)])
def test_finds_every_round_trip_once(spark, seed, longest, days):
    rng = random.Random(seed)
    # one busy account, few others, and many equal times
    rows = [{"txn_id": i, "account": rng.choice("AAABCDEFG"), "counterparty": rng.choice("AABCDEFG"),
             "ts": T0 + timedelta(hours=6 * rng.randrange(80))} for i in range(90)]
    got = [tuple(r.txn_ids) for r in round_trips(transfers(spark, rows), longest, days).collect()]
    expected = chains(rows, longest, days)
    assert len(expected) > 3 and len(got) == len(set(got)) and set(got) == expected


def test_example_names_origin_and_times(spark):
    hops = [("A", "b ", 9), ("B", "C", 10), ("C", "A", 11), ("C", "a", 12), ("C", None, 13), ("A", "A", 14)]
    rows = [{"account": a, "counterparty": b, "ts": T0 + timedelta(hours=h)} for a, b, h in hops]
    rows.append({"account": "B", "counterparty": "A", "ts": None})
    got = {tuple(r.txn_ids): r for r in round_trips(transfers(spark, rows)).collect()}
    assert set(got) == {(1, 2, 3), (1, 2, 4)}
    trip = got[1, 2, 4]
    assert (trip.transfers, trip.origin, trip.start_ts, trip.end_ts) == (
        3, "A", T0 + timedelta(hours=9), T0 + timedelta(hours=12))


def test_no_transfers_and_wrong_length(spark):
    empty = transfers(spark, [{}]).limit(0)
    assert round_trips(empty).collect() == []
    with pytest.raises(ValueError):
        round_trips(empty, longest=5)
