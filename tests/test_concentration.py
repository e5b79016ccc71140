"""Concentration measures against brute-force NumPy versions on small built claims.

The built claims include heavy ties (many members with the same total), a member holding a third
of all rows, zero and negative amounts, and a period with a single claimant.
"""

from __future__ import annotations

import math
import random
from decimal import Decimal

import numpy as np
import pytest

from claimscope.operators import concentration
from claimscope.operators.ranking import ranked_rows

SCHEMA = "member_id string, year int, allowed_amount decimal(18,2)"


def _claims(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _built_rows(seed: int = 3):
    rnd = random.Random(seed)
    rows = []
    for i in range(300):
        year = rnd.choice([2021, 2022])
        amount = rnd.choice([Decimal("100.00"), Decimal("250.50"), Decimal(rnd.randint(0, 90000)) / 100])
        rows.append((f"M{i % 120:04d}", year, amount))
    rows += [("MHOT", 2021, Decimal("12.34"))] * 150
    rows += [("MNEG", 2021, Decimal("-40.00")), ("MZERO", 2022, Decimal("0.00"))]
    rows += [("MBIG", 2022, Decimal("75000.00")), ("MSOLO", 2023, Decimal("9.99"))]
    return rows


def _totals(rows, year=None, floor_zero=False):
    t: dict[str, Decimal] = {}
    for m, y, a in rows:
        if year is None or y == year:
            t[m] = t.get(m, Decimal(0)) + a
    x = np.array(sorted(float(v) for v in t.values()))
    return np.maximum(x, 0.0) if floor_zero else x


def _top_share(x, p):
    n = len(x)
    k = max(1, math.floor(n * p))
    total = x.sum()
    return None if total == 0 else float(np.sort(x)[::-1][:k].sum() / total)


def test_gini_and_lorenz_points_on_a_worked_example(spark):
    rows = [("A", 2021, Decimal(10)), ("B", 2021, Decimal(10)), ("C", 2021, Decimal(10)), ("D", 2021, Decimal(70))]
    c = _claims(spark, rows)
    g = concentration.gini(c).collect()[0]
    assert g.n_members == 4 and g.gini == pytest.approx(0.45)
    p = concentration.lorenz_points(c).collect()[0]
    assert p.spend_at_q == pytest.approx(0.86)
    assert p.top_1pct_share == pytest.approx(0.7) and p.top_10pct_share == pytest.approx(0.7)


def test_lorenz_curve_and_gini_match_brute_force(spark):
    rows = _built_rows()
    c = _claims(spark, rows)
    x = _totals(rows, floor_zero=True)
    n = len(x)
    cum = np.concatenate([[0.0], np.cumsum(x)]) / x.sum()
    got = sorted((r["rank"], r.member_share, r.spend_share) for r in concentration.lorenz_curve(c).collect())
    assert [r[0] for r in got] == list(range(n + 1))
    for (rank, ms, ss), want in zip(got, cum):
        assert ms == pytest.approx(rank / n)
        assert ss == pytest.approx(want, abs=1e-12)
    i = np.arange(1, n + 1)
    want_gini = 2 * (i * x).sum() / (n * x.sum()) - (n + 1) / n
    g = concentration.gini(c).collect()[0]
    assert g.n_members == n and g.gini == pytest.approx(want_gini, rel=1e-12)


def test_lorenz_points_match_brute_force(spark):
    rows = _built_rows(5)
    c = _claims(spark, rows)
    x = _totals(rows, floor_zero=True)
    n = len(x)
    cum = np.concatenate([[0.0], np.cumsum(x)]) / x.sum()
    r = 0.95 * n
    lo = math.floor(r)
    want = cum[lo] + (r - lo) * (cum[min(lo + 1, n)] - cum[lo])
    p = concentration.lorenz_points(c).collect()[0]
    assert p.spend_at_q == pytest.approx(want, rel=1e-12)
    assert p.top_5pct_share == pytest.approx(_top_share(x, 0.05), rel=1e-12)


def test_spend_concentration_matches_brute_force(spark):
    rows = _built_rows(7)
    got = {r.period: r for r in concentration.spend_concentration(_claims(spark, rows)).collect()}
    assert set(got) == {"2021", "2022", "2023", "All"}
    for period, year in [("2021", 2021), ("2022", 2022), ("2023", 2023), ("All", None)]:
        x = _totals(rows, year)
        r = got[period]
        assert r.n_members == len(x)
        assert float(r.total_allowed) == pytest.approx(x.sum())
        for p, name in [(0.01, "top_1pct_spend_share"), (0.05, "top_5pct_spend_share"), (0.10, "top_10pct_spend_share")]:
            assert r[name] == pytest.approx(_top_share(x, p), rel=1e-12)
        hc = sum(float(a) for m, y, a in rows if (year is None or y == year) and a > 50000)
        assert r.high_cost_claim_spend_share == pytest.approx(hc / x.sum())
        assert r.top_1pct_spend_share <= r.top_5pct_spend_share <= r.top_10pct_spend_share


def test_zero_spend_gives_null_shares(spark):
    c = _claims(spark, [("A", 2021, Decimal(0)), ("B", 2021, Decimal(0))])
    assert concentration.gini(c).collect()[0].gini is None
    r = [x for x in concentration.spend_concentration(c).collect() if x.period == "All"][0]
    assert r.top_1pct_spend_share is None and r.high_cost_claim_spend_share is None


def test_ranked_rows_is_a_dense_permutation_in_value_order(spark):
    rnd = random.Random(11)
    rows = [(f"K{i:05d}", "a" if i % 3 else "b", float(rnd.choice([1, 1, 1, 2, 5, rnd.random()]))) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, part string, v double")
    got = ranked_rows(df, ["part"], "v", "key").collect()
    for part in ("a", "b"):
        mine = sorted((r["rank"], r.v) for r in got if r.part == part)
        values = sorted(v for _, p, v in rows if p == part)
        assert [r for r, _ in mine] == list(range(1, len(values) + 1))
        assert [v for _, v in mine] == values
