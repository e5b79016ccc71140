"""Issue detail: order, limit and empty case, and rules of the user's own."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from claimscope import queries as q
from claimscope.operators import quality
from claimscope.operators.quality_duckdb import CROSS_TABLE_FINDINGS
from claimscope.params import DEFAULT
from claimscope.sources.tables import load_tables
from tests.compare import assert_same


def _tables(spark, folder):
    return load_tables(spark, folder, ("claims", "enrollment"))


def test_each_check_lists_its_first_findings(spark, odd):
    t = _tables(spark, odd)
    counts = {r.check_id: r.issue_count for r in quality.run_checks(t).collect()}
    rows = quality.issue_detail(t, replace(DEFAULT, detail_rows_per_check=5)).collect()
    found = {}
    for r in rows:
        found.setdefault(r.check_id, []).append(r.entity_id)
    assert set(found) == {c for c, n in counts.items() if n}
    negative = sorted(r.claim_id for r in quality.dq_negative(t.claims).collect())
    assert sorted(found["DQ002"]) == negative[:5]
    orphans = sorted(r.claim_id for r in quality.dq_orphans(t.claims, t.enrollment).collect())
    assert sorted(found["DQ008"]) == orphans[:5]


def test_no_rows_give_no_issues(spark, odd):
    t = _tables(spark, odd)
    empty = t.replace(claims=t.claims.limit(0), enrollment=t.enrollment.limit(0))
    out = quality.issue_detail(empty)
    assert out.columns == quality.ISSUE_COLUMNS and out.count() == 0


def test_user_rules_appear_in_the_detail(spark, odd):
    t = _tables(spark, odd)
    rules = (quality.UserRule("OWN1", "claims", "HIGH", "region IS NULL"),
             quality.UserRule("OWN2", "enrollment", "LOW", "year = 2021"))
    rows = quality.issue_detail(t, replace(DEFAULT, detail_rows_per_check=10**6), rules).groupBy("check_id").count()
    counts = {r["check_id"]: r["count"] for r in rows.collect()}
    assert counts.get("OWN1", 0) == t.claims.where("region IS NULL").count()
    assert counts["OWN2"] == t.enrollment.where("year = 2021").count()


def test_summary_holds_built_in_and_user_rules(spark, odd):
    assert q.custom_checks(spark, odd).count() == 17


def test_rules_over_several_tables_match_sql(spark, odd, tiny):
    for folder in (odd, tiny):
        assert assert_same(q.cross_table_checks(spark, folder).drop("detail"), folder, CROSS_TABLE_FINDINGS) > 0


def test_rules_over_several_tables_appear_in_summary_and_detail(spark, odd):
    t = load_tables(spark, odd, ("claims", "enrollment", "claim_batch", "service_category"))
    never = quality.TableRule("NEVER", "payer", "HIGH", "payer", lambda t: t.claims.select(
        F.col("payer_id").alias("entity_id"), F.lit(False).alias("flagged"), F.lit("").alias("detail")).distinct())
    rules = (*q.CROSS_TABLE_RULES, never, quality.UserRule("OWN1", "claims", "HIGH", "region IS NULL"))
    summary = {r.check_id: r for r in quality.custom_checks(t, rules).collect()}
    found = {(r.check_id, r.denominator): r["count"] for r in quality.rule_findings(t, q.CROSS_TABLE_RULES).groupBy("check_id", "denominator").count().collect()}
    assert {(c, summary[c].denominator): summary[c].issue_count for c, _ in found} == found
    assert (summary["NEVER"].status, summary["NEVER"].issue_count) == ("PASS", 0) and len(summary) == 19
    built_in = {r.check_id: r for r in quality.validation_summary(t).select(quality.SUMMARY_COLUMNS).collect()}
    assert {c: r for c, r in summary.items() if c in built_in} == built_in
    detail = quality.issue_detail(t, replace(DEFAULT, detail_rows_per_check=10**6), rules).groupBy("check_id").count()
    counts = {r["check_id"]: r["count"] for r in detail.collect()}
    assert {c: counts[c] for c, _ in found} == {c: n for (c, _), n in found.items()} and "NEVER" not in counts
