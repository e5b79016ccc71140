"""Seeded table transforms: exact sizes, repeatability and what each one may change.

Run over the generated tables of the smallest folder, whose claims already hold repeated claim
ids, null providers and dates, and members outside enrollment.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimscope.functions.exprs import seeded_unit
from claimscope.operators import quality, transforms
from claimscope.sources.tables import load_tables

COLS = ["claim_id", "member_id", "payer_id", "provider_org_id", "region", "allowed_amount", "paid_amount",
        "service_category", "service_date", "batch_id"]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001, ("claims", "enrollment", "provider_org"))


def _within(count: int, rows: int, rate: float) -> bool:
    return abs(count - rows * rate) <= 4 * math.sqrt(rows * rate) + 1


def test_sample_cohort_size_months_and_repeatability(tables):
    e = tables.enrollment
    n = e.select("member_id").distinct().count()
    a = transforms.sample_cohort(e, 0.02, seed=7)
    rows = a.collect()
    assert len(rows) == max(1, math.floor(n * 0.02)) == len({r.member_id for r in rows})
    assert a.join(e, ["member_id", "enrollment_month"], "left_anti").count() == 0
    shuffled = e.repartition(13, "enrollment_month")
    assert sorted(transforms.sample_cohort(shuffled, 0.02, seed=7).collect()) == sorted(rows)
    assert sorted(transforms.sample_cohort(e, 0.02, seed=8).collect()) != sorted(rows)


def test_reattribute_moves_exactly_the_share_in_both_facts(tables):
    c, e, o = tables.claims, tables.enrollment, tables.provider_org
    cohort = c.where(F.col("allowed_amount") > 50000).select("member_id").distinct()
    n = cohort.count()
    c2, e2 = transforms.reattribute_members(c, e, o, "ORG0042", 0.45, seed=11)
    region = o.where(F.col("provider_org_id") == "ORG0042").first().region
    assert c2.count() == c.count() and e2.count() == e.count()
    changed = c2.select(COLS).exceptAll(c.select(COLS))
    moved = {r.member_id for r in c2.join(cohort, "member_id").where(
        (F.col("provider_org_id") == "ORG0042") & (F.col("region") == region)).select("member_id").distinct().collect()}
    changed_members = {r.member_id for r in changed.select("member_id").distinct().collect()}
    assert changed_members <= moved
    moved_e = {r.member_id for r in e2.exceptAll(e).select("member_id").distinct().collect()}
    assert moved_e <= moved
    # exactly floor(n * share) members carry the move on every claims row
    all_moved = c2.join(cohort, "member_id").groupBy("member_id").agg(
        F.min((F.col("provider_org_id") == "ORG0042") & (F.col("region") == region)).alias("all_rows"))
    chosen = transforms.pick_members(transforms.high_cost_members(c), F.floor(F.count(F.lit(1)) * F.lit(0.45)),
                                     11, "reattribute")
    assert chosen.count() == math.floor(n * 0.45)
    assert all_moved.join(chosen, "member_id").where(~F.col("all_rows")).count() == 0
    unchanged, _ = transforms.reattribute_members(c, e, o, "ORG9999", 0.45)
    assert unchanged.select(COLS).exceptAll(c.select(COLS)).count() == 0


def test_field_faults_rates_and_untouched_values(tables):
    c = tables.claims
    rows = c.count()
    f = transforms.inject_field_faults(c, seed=3)
    assert f.count() == rows
    counts = f.agg(
        F.count_if(F.col("service_date") == F.lit("2019-06-15").cast("date")).alias("early"),
    ).first()
    assert _within(counts.early, rows, 0.001)
    assert f.select("claim_id", "member_id", "batch_id").exceptAll(c.select("claim_id", "member_id", "batch_id")).count() == 0
    again = transforms.inject_field_faults(c.repartition(7), seed=3)
    assert again.select(COLS).exceptAll(f.select(COLS)).count() == 0


def test_row_faults_raise_orphans_and_duplicates_by_the_added_rows(spark, tables):
    c, e = tables.claims, tables.enrollment
    rows = c.count()
    out = transforms.inject_row_faults(c, e, seed=5)
    added = out.count() - rows
    orphans_before = quality.dq_orphans(c, e).count()
    orphans_after = quality.dq_orphans(out, e).count()
    surplus = lambda df: quality.dq_duplicates(df).agg(F.sum(F.col("occurrences") - 1)).first()[0] or 0
    new_orphans = orphans_after - orphans_before
    new_dupes = surplus(out) - surplus(c)
    assert new_orphans + new_dupes == added
    assert _within(new_orphans, rows, 0.0015) and _within(new_dupes, rows, 0.004)
    ids = c.select("claim_id")
    fresh = out.join(ids, "claim_id", "left_anti")
    assert fresh.count() == new_orphans
    assert fresh.join(e.select("member_id"), "member_id", "left_semi").count() == 0


def test_thin_submission_only_touches_one_payer_year(tables):
    c = tables.claims
    out = transforms.thin_submission(c, "PAY007", 2023, 0.55, seed=13)
    in_cell = (F.col("payer_id") == "PAY007") & (F.year("service_date") == 2023)
    other = c.where(~F.coalesce(in_cell, F.lit(False)))
    assert other.select(COLS).exceptAll(out.select(COLS)).count() == 0
    n = c.where(in_cell).count()
    kept = out.where(in_cell).count()
    assert abs(kept - 0.55 * n) <= 4 * math.sqrt(n * 0.55 * 0.45) + 1
    per_id = out.where(in_cell).groupBy("claim_id").count().join(
        c.where(in_cell).groupBy("claim_id").count().withColumnRenamed("count", "n"), "claim_id")
    assert per_id.where(F.col("count") != F.col("n")).count() == 0


def test_expand_coverage_round_trip_on_built_spans(spark):
    # made-up members: a plain span, one with a single gap, one with two gaps, a bad month label
    rows = [("A", m) for m in ("2021-11", "2021-12", "2022-01")]
    rows += [("B", m) for m in ("2022-01", "2022-03")]
    rows += [("C", m) for m in ("2022-01", "2022-03", "2022-05")]
    rows += [("D", "2022-13"), ("A", "2021-12")]
    e = spark.createDataFrame(rows, "member_id string, enrollment_month string")
    got = sorted((r.member_id, r.enrollment_month) for r in
                 transforms.expand_coverage(transforms.coverage_spans(e)).collect())
    want = [("A", "2021-11"), ("A", "2021-12"), ("A", "2022-01"), ("B", "2022-01"), ("B", "2022-03")]
    want += [("C", f"2022-0{m}") for m in range(1, 6)]
    assert got == sorted(want)


def test_split_cost_share_invariants(spark):
    # made-up claims: each line of business, a denied claim, an unknown line and a null amount
    rows = [("1", "Commercial", Decimal("100.05"), "Paid"), ("2", "Medicaid", Decimal("33.33"), "Paid"),
            ("3", "Medicare Advantage", Decimal("10.00"), "Denied"), ("4", "Other", Decimal("5.00"), "Paid"),
            ("5", "Commercial", None, "Paid")]
    c = spark.createDataFrame(rows, "claim_id string, line_of_business string, allowed_amount decimal(18,2), "
                                    "claim_status string").withColumn("paid_amount", F.lit(None).cast("decimal(18,2)")) \
        .withColumn("member_cost_share", F.lit(None).cast("decimal(18,2)"))
    out = {r.claim_id: r for r in transforms.split_cost_share(c).collect()}
    assert out["1"].member_cost_share == Decimal("18.01") and out["1"].paid_amount == Decimal("82.04")
    assert out["2"].member_cost_share == Decimal("0.33")
    assert out["3"].paid_amount == 0 and out["3"].member_cost_share == Decimal("10.00")
    assert out["4"].paid_amount is None and out["5"].member_cost_share is None


def test_pick_members_takes_the_smallest_draws(spark):
    members = spark.range(20_000).select(F.concat(F.lit("M"), F.col("id")).alias("member_id"))
    order = [r.member_id for r in members.orderBy(seeded_unit("member_id", 5, "s"), "member_id").collect()]
    for n in (0, 1, 7_777, 20_000):
        picked = transforms.pick_members(members.union(members), F.least(F.count(F.lit(1)), F.lit(n)), 5, "s").collect()
        assert sorted(r.member_id for r in picked) == sorted(order[:n])
