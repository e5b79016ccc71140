"""Cost growth, its drivers and trends on small tables, with results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from claimscope.operators import cleaning, drivers, findings, trends


def _claims(spark, rows):
    """(payer, year, month, category, amount) for each claim of member m; each claim has its own id."""
    table = [(f"c{i}", "m", p, date(y, mo, 1), y, k, Decimal(a), Decimal(a), Decimal(0), 1) for i, (p, y, mo, k, a) in enumerate(rows)]
    return spark.createDataFrame(table, "claim_id string, member_id string, payer_id string, service_date date, year int, service_category string, "
                                        "allowed_amount decimal(18,2), paid_amount decimal(18,2), member_cost_share decimal(18,2), batch_id long")


def _months(spark, counts):
    """As many covered months as asked for each (payer, year), from January on."""
    rows = [("m", p, y, f"{y}-{i % 12 + 1:02d}") for (p, y), n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "member_id string, payer_id string, year int, enrollment_month string")


def test_claim_with_an_invalid_first_copy_is_lost(spark):
    first = _claims(spark, [("P1", 2021, 1, "Lab", 10), ("P1", 2021, 2, "Lab", 20)])
    bad = first.where("claim_id = 'c0'").selectExpr(*[f"paid_amount + 5 as {c}" if c == "paid_amount" else "0L as batch_id" if c == "batch_id" else c for c in first.columns])
    claims = first.unionByName(bad.selectExpr(*[f"cast({c} as decimal(18,2)) {c}" if c == "paid_amount" else c for c in bad.columns]))
    assert [r.claim_id for r in cleaning.analytic_claims(claims, _months(spark, {("P1", 2021): 1})).collect()] == ["c1"]


def test_price_and_use_explain_growth(spark):
    """Claims a member-month rise from 0.2 to 0.25, dollars a claim from 100 to 120, dollars a member-month from 20 to 30."""
    claims = _claims(spark, [("P1", 2021, 1, "Lab", 100)] * 2 + [("P1", 2022, 1, "Lab", 120)] * 3 + [("P1", 2022, 1, "Inpatient", 9)])
    [row] = drivers.price_volume(claims, _months(spark, {("P1", 2021): 10, ("P1", 2022): 12})).collect()
    assert row.service_category == "Lab"
    assert tuple(row)[1:] == pytest.approx((0.25, 0.2, 0.5, 0.25, 0.25))


def test_rolling_year_mixes_old_and_new_prices(spark):
    claims = _claims(spark, [("P1", y, m, "Lab", 10 * (y - 2020)) for y in (2021, 2022) for m in range(1, 13)])
    found = {r.end_month: r for r in trends.rolling_growth(claims, _months(spark, {("P1", 2021): 12, ("P1", 2022): 12})).collect()}
    assert [found[e].truncated_pmpm for e in ("2021-12", "2022-06", "2022-12", "2023-12")] == [10.0, 15.0, 20.0, None]
    assert [found[e].growth for e in ("2021-12", "2022-06", "2022-12")] == [None, None, pytest.approx(1.0)]
