"""Headline findings: verdicts per payer and provider, the data inventory and the KPI row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.frames import merge_rows, with_totals
from claimscope.operators.drivers import provider_cagr
from claimscope.sources.tables import Tables


def payer_verdicts(payer_growth: DataFrame) -> DataFrame:
    """One verdict per payer: ``not assessed`` if incomplete, else ``exceeded`` or ``within`` target.

    A complete payer with an undefined CAGR counts as within target.
    """
    p = payer_growth.groupBy("payer_id").agg(
        F.max("payer_name").alias("payer_name"),
        F.max("cagr_truncated").alias("cagr_truncated"),
        F.max("cagr_exceeds_target").alias("exceeds"),
        F.min(F.col("complete_submission").cast("int")).alias("complete"),
    )
    verdict = (
        F.when(F.col("complete") == 0, F.lit("not assessed"))
        .when(F.col("exceeds"), F.lit("exceeded"))
        .otherwise(F.lit("within"))
    )
    return p.select("payer_id", "payer_name", "cagr_truncated", verdict.alias("verdict"))


def provider_verdicts(provider_growth: DataFrame) -> DataFrame:
    """Providers ranked by CAGR (nulls last, ties by id) with above-target and total counts.

    The rank window spans one row per provider, a dimension-sized table.
    """
    p = provider_cagr(provider_growth)
    rank = F.row_number().over(Window.orderBy(F.col("cagr_truncated").desc_nulls_last(), F.col("provider_org_id")))
    counts = p.agg(F.count_if("cagr_exceeds_target").alias("n_above"), F.count(F.lit(1)).alias("n_total"))
    return with_totals(p.withColumn("rank", rank.cast("int")), counts).select(
        "provider_org_id", "provider_org_name", "cagr_truncated", "cagr_exceeds_target", "rank",
        F.col("n_above").cast("bigint"), F.col("n_total").cast("bigint"),
    )


def data_inventory(tables: Tables, analytic: DataFrame) -> DataFrame:
    """One row: distinct members, member-months, raw claims, payers, providers, categories."""
    e = tables.enrollment.agg(
        F.count_distinct("member_id").alias("n_members"), F.count(F.lit(1)).alias("n_member_months")
    )
    c = tables.claims.agg(F.count(F.lit(1)).alias("n_claims"))
    p = tables.payer.agg(F.count_distinct("payer_id").alias("n_payers"))
    o = tables.provider_org.agg(F.count_distinct("provider_org_id").alias("n_providers"))
    k = analytic.agg(F.count_distinct("service_category").alias("n_categories"))
    out = merge_rows(e, c, p, o, k)
    return out.select(*[F.col(n).cast("bigint") for n in
                        ("n_members", "n_member_months", "n_claims", "n_payers", "n_providers", "n_categories")])


def headline_kpis(summary: DataFrame, concentration: DataFrame) -> DataFrame:
    """One row: first and last PMPM, the latest defined growth against target, pooled top shares."""
    s = summary.agg(
        F.min("year").alias("first_year"), F.min_by("truncated_pmpm", "year").alias("first_pmpm"),
        F.max("year").alias("last_year"), F.max_by("truncated_pmpm", "year").alias("last_pmpm"),
        F.max(F.when(F.col("yoy_growth").isNotNull(), F.col("year"))).alias("latest_year"),
        F.max_by(F.struct("yoy_growth", "vs_target", "exceeds_target"),
                 F.when(F.col("yoy_growth").isNotNull(), F.col("year"))).alias("latest"),
    )
    pooled = concentration.where(F.col("period") == "All").select(
        "top_1pct_spend_share", "top_5pct_spend_share", "top_10pct_spend_share"
    )
    return merge_rows(s, pooled).select(
        F.col("first_year").cast("int"), "first_pmpm", F.col("last_year").cast("int"), "last_pmpm",
        F.col("latest_year").cast("int"),
        F.col("latest.yoy_growth").alias("latest_yoy"), F.col("latest.vs_target").alias("latest_vs_target"),
        F.coalesce(F.col("latest.exceeds_target"), F.lit(False)).alias("latest_exceeds"),
        F.col("top_1pct_spend_share").alias("top_1pct_share"),
        F.col("top_5pct_spend_share").alias("top_5pct_share"),
        F.col("top_10pct_spend_share").alias("top_10pct_share"),
    )
