"""Small examples with results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from claimscope.operators import cleaning, concentration, quality, transforms
from claimscope.plans import catalog
from claimscope.sources.tables import load_tables

CLAIM = "claim_id string, member_id string, payer_id string, service_date date, allowed_amount decimal(18,2)"


def _claims(spark, rows):
    return spark.createDataFrame([(i, m, p, d, None if a is None else Decimal(a)) for i, m, p, d, a in rows], CLAIM)


@pytest.fixture
def facts(spark):
    claims = _claims(spark, [
        ("a", "m", "P1", date(2021, 5, 1), 1), ("b", "m", "P1", date(2022, 5, 1), 1), ("c", "m", None, date(2022, 5, 1), 1),
        ("d", "m", "P2", None, 1), ("e", "m", "P2", date(2022, 1, 1), 1),
    ])
    enrollment = spark.createDataFrame([("m", "P1", 2021), ("m", "P1", 2022), ("m", "P2", 2022)], "member_id string, payer_id string, year int")
    cells = spark.createDataFrame([("P1", 2022)], "payer_id string, year int")
    return claims, enrollment, cells


def test_flagged_payer_years_and_payers_go_without_shuffling_the_facts(spark, facts, capsys):
    ids = lambda df: sorted(r.claim_id for r in df.collect())
    claims, enrollment = cleaning.without_payer_years(*facts)
    assert ids(claims) == ["a", "c", "d", "e"] and enrollment.count() == 2
    claims, enrollment = cleaning.without_payers(*facts)
    assert ids(claims) == ["c", "d", "e"] and [r.payer_id for r in enrollment.collect()] == ["P2"]
    for df in (claims, cleaning.without_payer_years(*facts)[0]):
        capsys.readouterr()
        df.explain()
        assert "hashpartitioning(payer_id" not in capsys.readouterr().out
    none_flagged = facts[2].where("year = 0")
    assert cleaning.without_payers(*facts[:2], none_flagged)[0].count() == 5


def test_concentration_of_no_claims_is_one_row(spark):
    empty = _claims(spark, [])
    assert [tuple(r) for r in concentration.gini(empty).collect()] == [(0, None)]
    (row,) = concentration.lorenz_points(empty).collect()
    assert set(row) == {None}
    assert concentration.lorenz_curve(empty).count() == 0


def test_many_equal_totals_lie_on_the_diagonal(spark):
    n = 3 * concentration.RANKS_PER_RUN
    claims = spark.range(n).selectExpr("cast(id as string) member_id", "cast(10 as decimal(18,2)) allowed_amount")
    curve = concentration.lorenz_curve(claims).collect()
    assert sorted(r["rank"] for r in curve) == list(range(n + 1))
    assert all(abs(r.member_share - r.spend_share) < 1e-12 for r in curve)
    assert concentration.gini(claims).first().gini == pytest.approx(0, abs=1e-9)


def test_stored_queries_on_hand_made_tables(spark):
    spark.createDataFrame(
        [("P1", 2021, "Lab", Decimal("100.00"), Decimal("80.00")), ("P1", 2021, "Lab", Decimal("900.00"), Decimal("700.00")),
         ("P1", 2022, None, Decimal("50.00"), Decimal("50.00")), (None, 2021, "Lab", Decimal("10.00"), Decimal("10.00"))],
        "payer_id string, year int, service_category string, allowed_amount decimal(18,2), paid_amount decimal(18,2)",
    ).createOrReplaceTempView("analytic_claims")
    spark.createDataFrame([("P1", 2021)] * 4 + [("P2", 2021)], "payer_id string, year int").createOrReplaceTempView("enrollment")
    args = {"trunc": Decimal(500)}
    assert [tuple(r) for r in catalog.run_sql(spark, "pmpm_by_payer", args).collect()] == [
        ("P1", 2021, 4, Decimal("1000.00"), Decimal("780.00"), Decimal("600.00"), 2, 250.0, 195.0, 150.0)
    ]
    assert [tuple(r) for r in catalog.run_sql(spark, "service_category_trends", args).collect()] == [
        ("Lab", 2021, 5, 3, Decimal("1010.00"), 122.0, 600.0)
    ]


def test_row_faults_add_exactly_the_orphans_that_they_report(spark, sf001):
    t = load_tables(spark, sf001, ("claims", "enrollment"))
    out = transforms.inject_row_faults(t.claims, t.enrollment, {"orphans": 0.01, "duplicates": 0.3})
    added = out.where("claim_id like '%~%'").count()
    assert quality.dq_orphans(out, t.enrollment).count() == quality.dq_orphans(t.claims, t.enrollment).count() + added
