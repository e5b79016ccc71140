"""Claims tables are far larger than what they are joined with, so cleaning must not shuffle their rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimscope import queries
from claimscope.operators import cleaning
from claimscope.params import DEFAULT
from claimscope.plans import catalog, jobs
from claimscope.sources import sinks
from claimscope.sources.tables import load_tables
from claimscope.streaming import arrivals

CLAIMS = 4000
QUERIES = ["metric_tables", "completed_spend", "analytic_claims", "facility_case_mix", "sql_category_trends", "sql_payer_pmpm", "rolling_growth", "lorenz_points"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Claims of 20 members over three years; one claim came twice, one is of an unknown member."""
    path = str(tmp_path_factory.mktemp("tables"))
    keys = ["'P' || id % 2 payer_id", "'ORG' || id % 3 provider_org_id", "'Commercial' line_of_business", "'North' region"]
    member, day = "'M' || id % 20 member_id", "date_add(date'2021-01-01', int(id % 1000))"
    claims = spark.range(CLAIMS).selectExpr(
        "'C' || id claim_id", member, *keys, f"{day} service_date", f"date_format({day}, 'yyyy-MM') enrollment_month", "'Lab' service_category", "'None' condition_group",
        *[f"cast(id % 500 as decimal(18,2)) {c}" for c in ("allowed_amount", "paid_amount")], "cast(0 as decimal(18,2)) member_cost_share",
        "'Paid' claim_status", f"date_add({day}, 20) received_date", "id div 100 batch_id")
    extra = claims.where("claim_id = 'C7'").withColumn("batch_id", F.lit(CLAIMS).cast("long")).unionByName(
        claims.where("claim_id = 'C8'").withColumns({"claim_id": F.lit("C-unknown"), "member_id": F.lit("nobody")}))
    months = spark.range(720).selectExpr(
        member, *keys, "(2021 + id div 240) year", "format_string('%d-%02d', 2021 + id div 240, id div 20 % 12 + 1) enrollment_month", "'40-49' age_band")
    tables = {
        "claims": claims.unionByName(extra), "enrollment": months,
        "payer": spark.range(2).selectExpr("'P' || id payer_id", "'Payer' payer_name", "'Commercial' payer_type", "1.0D base_pmpm", "0.0D annual_trend"),
        "provider_org": spark.range(3).selectExpr("'ORG' || id provider_org_id", "'Org' provider_org_name", "'Clinic' org_type", "'North' region", "0.0D org_trend_adj"),
        "service_category": spark.range(1).selectExpr(
            "'Lab' service_category", "'Lab' category_group", "1.0D util_per_1k_tracked", "1.0D mean_allowed", "1.0D share", "0.0D extra_trend"),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


@pytest.fixture
def no_small_tables(spark):
    """Joins as between tables that are all too large to be broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def shuffles(df) -> list:
    """All shuffles of a query that has run."""
    df.collect()

    def found(plan) -> list:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return found(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return found(plan.plan())
        below = plan.children()
        return [plan] * (kind == "ShuffleExchangeExec") + [s for i in range(below.size()) for s in found(below.apply(i))]

    return found(df._jdf.queryExecution().executedPlan())


def shuffled_rows(df) -> int:
    """Rows that all shuffles of a query wrote."""
    return sum(s.metrics().apply("shuffleRecordsWritten").value() for s in shuffles(df))


@pytest.mark.parametrize("name", QUERIES)
def test_only_ids_are_shuffled(spark, folder, no_small_tables, name):
    # One hash for each claim id, and groups that are few.
    assert shuffled_rows(getattr(queries, name)(spark, folder)) < 1.5 * CLAIMS


def test_published_claims_are_not_shuffled(spark, folder, no_small_tables):
    tables = load_tables(spark, folder, ("claims", "enrollment"))
    assert shuffled_rows(catalog.published_claims(tables)) < 1.5 * CLAIMS


def test_claims_stored_for_metrics_are_not_shuffled(spark, folder, no_small_tables):
    shuffled = []
    store = lambda df, name: shuffled.append(shuffled_rows(df)) or df
    jobs.stored_view(load_tables(spark, folder, ("claims", "enrollment")), store, DEFAULT, "raw")
    assert 0 < sum(shuffled) < 1.5 * CLAIMS


def test_issue_detail_shuffles_no_amounts(spark, folder, no_small_tables):
    # Coverage is looked up by member and month; the other columns of a claim stay where they lie.
    moved = " ".join(s.output().mkString(" ") for s in shuffles(queries.issue_detail(spark, folder)))
    assert "member_id" in moved and "claim_id" in moved
    assert "allowed_amount" not in moved and "received_date" not in moved


def test_partitioned_writes_do_not_sort(spark, tmp_path):
    rows = spark.range(30).selectExpr("id", "2021 + id % 3 year")
    spark.sql(f"CREATE TABLE by_year (id LONG, year LONG) USING parquet PARTITIONED BY (year) LOCATION '{tmp_path}/by_year'")
    rows.createOrReplaceTempView("rows_by_year")
    with sinks.unsorted_writes(spark):
        plan = spark.sql("EXPLAIN INSERT INTO by_year SELECT * FROM rows_by_year").first()[0]
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    sinks.write_table(rows, f"{tmp_path}/written", partition_by=["year"])
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/written").collect())) == sorted(map(tuple, rows.collect()))
    assert spark.conf.get(sinks.OPEN_FILES_KEY, None) in (None, "0")


def test_arrived_claims_are_not_shuffled(spark, folder, no_small_tables, tmp_path):
    claims = load_tables(spark, folder, ("claims",)).claims
    arrivals.with_counts(claims).withColumn(arrivals.ROW, F.monotonically_increasing_id()).write.parquet(str(tmp_path / "arrived"))
    marked = arrivals.mark_arrivals(spark.read.parquet(str(tmp_path / "arrived")))
    assert shuffled_rows(marked) < 0.5 * CLAIMS
    assert [(r.claim_id, r.batch_id) for r in marked.where("duplicate").collect()] == [("C7", CLAIMS)]


def test_cleaning_is_the_same_when_every_key_is_marked(spark, folder, monkeypatch):
    tables = [spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("claims", "enrollment")]
    rows = lambda: sorted(map(tuple, cleaning.analytic_claims(*tables).collect()))
    found = rows()
    monkeypatch.setattr("claimscope.functions.key_marks.WORDS", 1)
    assert rows() == found
    assert len(found) == CLAIMS and next(r for r in found if r[0] == "C7")[-2] == 0 and "C-unknown" not in {r[0] for r in found}
