"""Reading with declared schemas, and the jobs' writes: round trips and overwrite on rerun."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimscope import queries as q
from claimscope.operators import quality
from claimscope.plans import catalog, jobs
from claimscope.sources import releases
from claimscope.sources.dimensions import build_dimensions
from claimscope.sources.releases import read_released
from claimscope.sources.schemas import CLAIMS
from claimscope.sources.tables import load_tables, read_table

ALL = ("claims", "enrollment", "payer", "provider_org", "service_category", "condition_group")


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_read_turns_unreadable_values_into_nulls(spark, tmp_path):
    header = ",".join(CLAIMS.fieldNames())
    # made-up claims rows for this test: one with a broken date and amount, one padded id
    good = "C1,M1,PAY001,ORG0001,Commercial,East,2022-03-01,2022-03,Inpatient ,Diabetes,10.50,8.00,2.50,Paid,2022-03-09,7"
    bad = "C2 ,M2,,,Medicaid,West,2022-13-45,2022-03,,Asthma,abc,1.00,0.00,Denied,not a date,8"
    path = tmp_path / "claims.csv"
    path.write_text("\n".join([header, good, bad]) + "\n")
    df = read_table(spark, str(path), "claims", fmt="csv")
    assert df.schema == CLAIMS
    rows = {r.claim_id: r for r in df.collect()}
    assert set(rows) == {"C1", "C2 "}
    assert str(rows["C1"].service_date) == "2022-03-01" and rows["C1"].service_category == "Inpatient "
    assert rows["C2 "].service_date is None and rows["C2 "].received_date is None
    assert rows["C2 "].allowed_amount is None and rows["C2 "].batch_id == 8


def test_missing_input_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        read_table(spark, str(tmp_path / "nope.parquet"), "claims")


def test_write_sources_round_trip_and_overwrite(spark, tiny, tmp_path):
    t = load_tables(spark, tiny, ALL)
    folder = str(tmp_path / "sources")
    jobs.write_sources(spark, t, folder).collect()
    counts = {r.table_name: r.row_count for r in jobs.write_sources(spark, t, folder).collect()}
    for name in ALL:
        src = getattr(t, name)
        back = spark.read.parquet(os.path.join(folder, name))
        assert counts[name] == src.count()
        assert back.schema == src.schema
        assert _multiset(back) == _multiset(src)


def test_batch_job_writes_every_table(spark, tiny, tmp_path):
    t = load_tables(spark, tiny, ("claims", "enrollment", "payer", "provider_org", "service_category"))
    folder = str(tmp_path / "job")
    out = {r.output_name: r.row_count for r in jobs.batch_job(spark, t, folder).collect()}
    assert set(out) == {
        "validation_summary", "data_quality_issues", "analytic_claims", "payer_cost_growth_summary",
        "provider_cost_growth_summary", "line_of_business_summary", "service_category_trends",
        "high_cost_concentration", "executive_summary_metrics",
    }
    assert out["validation_summary"] == 13
    assert {name: read_released(spark, folder, name).count() for name in out} == out
    stored = read_released(spark, folder, "analytic_claims")
    assert stored.count() > 0 and stored.where(F.col("year").isNull()).count() == 0


def test_stopped_batch_job_leaves_the_tables_of_the_run_before(spark, tiny, tmp_path, monkeypatch):
    t = load_tables(spark, tiny, ("claims", "enrollment", "payer", "provider_org", "service_category"))
    folder = str(tmp_path / "job")
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "write_metrics", lambda *_: 1 / 0)  # stops after the checks and the claims are written
        with pytest.raises(ZeroDivisionError):
            jobs.batch_job(spark, t, folder)
        assert releases.current_parts(spark, folder) == {}
        with pytest.raises(FileNotFoundError):
            read_released(spark, folder, "analytic_claims")
    half = t.replace(claims=t.claims.where("batch_id % 2 = 0"))
    first = {r.output_name: r.row_count for r in jobs.batch_job(spark, half, folder).collect()}
    monkeypatch.setattr(jobs, "put_in_force", lambda *_: 1 / 0)  # stops just before the switch
    with pytest.raises(ZeroDivisionError):
        jobs.batch_job(spark, t, folder)
    assert {name: read_released(spark, folder, name).count() for name in first} == first
    assert releases.superseded(spark, folder) == []


def test_validation_outputs_and_counts(spark, tiny, tmp_path):
    t = load_tables(spark, tiny, ("claims", "enrollment"))
    counts = jobs.validation_job(spark, t, str(tmp_path)).first()
    summary, issues = (spark.read.parquet(str(tmp_path / name)) for name in jobs.VALIDATION_OUTPUTS)
    assert _multiset(summary) == _multiset(quality.validation_summary(t)) and _multiset(issues) == _multiset(quality.issue_detail(t))
    status = {r.status: r["count"] for r in summary.groupBy("status").count().collect()}
    assert (counts.checks_failed, counts.checks_review, counts.checks_passed) == tuple(status.get(s, 0) for s in ("FAIL", "REVIEW", "PASS"))
    assert (counts.raw_claims, counts.member_months) == (t.claims.count(), t.enrollment.count())


def test_stored_sql_with_parameters(spark, tiny):
    t = load_tables(spark, tiny, ("claims", "enrollment", "payer", "provider_org", "service_category"))
    catalog.publish_tables(spark, t)
    mm = {(r.payer_id, r.year): r.member_months for r in catalog.run_sql(spark, "member_months").collect()}
    want = {(r.payer_id, r.year): r["count"] for r in t.enrollment.groupBy("payer_id", "year").count().collect()}
    assert mm == want
    low = catalog.run_sql(spark, "pmpm_by_payer", {"trunc": 100}).collect()
    high = catalog.run_sql(spark, "pmpm_by_payer", {"trunc": 10**9}).collect()
    assert all(a.total_allowed_trunc <= b.total_allowed_trunc for a, b in
               zip(sorted(low, key=lambda r: (r.payer_id, r.year)), sorted(high, key=lambda r: (r.payer_id, r.year))))


def test_lookups_come_from_configured_lists(spark, tiny):
    payers = [{"payer_id": "PAY001", "payer_name": "First", "payer_type": "Commercial", "base_pmpm": 400.0}, {"payer_id": "NEW"}]
    lookups = build_dimensions(spark, payers, [{"provider_org_id": "ORG0001"}], [{"service_category": "Inpatient", "share": 2.0}], ["Asthma"])
    assert [tuple(r) for r in lookups.payer.orderBy("payer_id").collect()] == [("NEW", None, None, None, None), ("PAY001", "First", "Commercial", 400.0, None)]
    used = {(r.dimension, r.key): r for r in q.dimensions(spark, tiny, lookups).collect()}
    claims = spark.read.parquet(os.path.join(tiny, "claims.parquet"))
    assert used["payer", "PAY001"].claims_rows == claims.where("payer_id = 'PAY001'").count() > 0 and used["payer", "PAY001"].in_lookup
    assert (used["payer", "NEW"].claims_rows, used["payer", "NEW"].in_lookup) == (0, True)
    assert not used["payer", "PAY002"].in_lookup and not used["service_category", "Pharmacy"].in_lookup
    own = q.dimensions(spark, tiny).where("in_lookup").groupBy("dimension").count().collect()
    assert {r.dimension: r["count"] for r in own} == {"payer": 10, "provider_org": 300, "service_category": 8, "condition_group": 9}
