"""Approximate ledger statistics stay within their stated error bounds."""

from __future__ import annotations

import pytest

from haulbill.plans import billing

from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_distinct_trucks_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = {(c, m): n for c, m, n in duck(base).execute("""
        SELECT company_name, CAST(date_trunc('month', delivery_date) AS DATE),
               count(DISTINCT regexp_replace(truck_number, '^\\s+|\\s+$', '', 'g'))
        FROM loads GROUP BY 1, 2""").fetchall()}
    got = {(r["company_name"], r["month"]): r["trucks_estimate"]
           for r in billing.approx_distinct_trucks(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_tons_quantiles_within_rank_bounds(spark, request, folder):
    base = request.getfixturevalue(folder)
    lanes = {}
    for pk, dk, tons in duck(base).execute(
            "SELECT lower(pick_up), lower(drop_off), CAST(tons AS DOUBLE) FROM loads").fetchall():
        lanes.setdefault((pk, dk), []).append(tons)
    got = {(r["pick_up_key"], r["drop_off_key"]): r for r in billing.approx_tons_quantiles(spark, base).collect()}
    assert set(got) == set(lanes)
    for key, values in lanes.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r["loads"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = values[max(0, min(n - 1, int((q - 0.01) * n) - 1))]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert v in values and lo <= v <= hi


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_heavy_lanes(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duck(base)
    total = con.execute("SELECT count(*) FROM loads").fetchone()[0]
    counts = dict(((pk, dk), n) for pk, dk, n in con.execute(
        "SELECT lower(pick_up), lower(drop_off), count(*) FROM loads GROUP BY 1, 2").fetchall())
    got = {(r["pick_up_key"], r["drop_off_key"]): r["loads_estimate"]
           for r in billing.approx_heavy_lanes(spark, base).collect()}
    assert {k for k, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.009 * total and abs(v - counts[k]) <= 0.001 * total for k, v in got.items())
