"""Benford's test on made-up amounts."""

import math

import pytest

from ledgerscope.operators.benford import benford_test
from test_cases import transfers


def test_values_and_tiny_probabilities(spark):
    rows = [{"account": "one", "amount_paid": 100.0}, {"account": " ONE", "amount_paid": 0.0},
            {"account": "one", "amount_paid": math.inf}, {"account": "one", "amount_paid": math.nan},
            {"account": "none", "amount_paid": 0.0}]
    rows += [{"account": "nines", "amount_paid": 9.5 * 10 ** (i % 12 - 6)} for i in range(60)]
    got = {r.account: r for r in benford_test(transfers(spark, rows)).collect()}
    assert set(got) == {"ONE", "NINES"}
    assert got["ONE"].payments == 1 and not got["ONE"].enough_payments
    assert got["ONE"].chi_square == pytest.approx(2.3219, abs=1e-4)
    assert got["ONE"].p_value == pytest.approx(0.9695, abs=1e-4)
    nines = got["NINES"]
    assert not nines.enough_payments and nines.chi_square == pytest.approx(60 * (1 / math.log10(10 / 9) - 1))
    half = nines.chi_square / 2
    assert 0 < nines.p_value < 1e-250
    assert math.log(nines.p_value) == pytest.approx(
        math.log(1 + half + half ** 2 / 2 + half ** 3 / 6) - half, rel=1e-12)


def test_enough_payments_from_110_on(spark):
    rows = [{"account": str(n), "amount_paid": 1.0} for n in (109, 110) for _ in range(n)]
    assert {r.account: r.enough_payments for r in benford_test(transfers(spark, rows)).collect()} == {
        "109": False, "110": True}


def test_scale_changes_nothing(spark):
    amounts = [12.0, 95.5, 310.0, 4700.0, 0.5, 8.25]
    small, large = (benford_test(transfers(spark, [{"amount_paid": a * k} for a in amounts])).collect()
                    for k in (1, 10))
    assert small == large
