"""What drives growth: categories, providers' categories, and price versus utilization.

These compare the first two measured years (``params.y0`` and ``params.y1``) with conditional
aggregation: one pass over the claims yields both years side by side, no pivot discovery job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.exprs import capped, growth, ratio
from claimscope.functions.frames import with_totals
from claimscope.operators.cleaning import UNCLASSIFIED
from claimscope.params import DEFAULT, Params


def entity_category(claims: DataFrame, enrollment: DataFrame, entity: str, params: Params = DEFAULT) -> DataFrame:
    """Truncated PMPM of each ``entity``'s categories in ``y0`` and ``y1``, and its growth.

    ``entity`` is a column of both facts (``provider_org_id``, ``payer_id``). The denominator is
    all of the entity's member-months in that year. A pair seen in one year only is kept with
    nulls for the other.
    """
    y0, y1 = params.y0, params.y1
    c = claims.where(F.col(entity).isNotNull() & F.col("year").isin(y0, y1))
    trunc = capped("allowed_amount", params.truncation)
    pairs = c.groupBy(entity, "service_category").agg(
        F.sum(F.when(F.col("year") == y0, trunc)).alias("t0"),
        F.sum(F.when(F.col("year") == y1, trunc)).alias("t1"),
    )
    mm = enrollment.where(F.col(entity).isNotNull() & F.col("year").isin(y0, y1)).groupBy(entity).agg(
        F.count_if(F.col("year") == y0).alias("mm0"), F.count_if(F.col("year") == y1).alias("mm1")
    )
    p = pairs.join(mm, entity, "left")
    return p.select(
        entity, "service_category",
        ratio("t0", "mm0").alias("pmpm_start"), ratio("t1", "mm1").alias("pmpm_end"),
    ).withColumn("growth", growth("pmpm_end", "pmpm_start"))


def provider_category(claims: DataFrame, enrollment: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Truncated PMPM of each provider's categories in ``y0`` and ``y1``, and its growth."""
    return entity_category(claims, enrollment, "provider_org_id", params)


def payer_category(claims: DataFrame, enrollment: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Truncated PMPM of each payer's categories in ``y0`` and ``y1``, and its growth: which
    categories carry a payer's cost growth."""
    return entity_category(claims, enrollment, "payer_id", params)


def price_volume(claims: DataFrame, enrollment: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Split each category's ``y0``-to-``y1`` PMPM growth into utilization and price points.

    Utilization is claims per member-month, price is capped dollars per claim, both over the
    year's total member-months. ``util_pts`` is the utilization growth and ``price_pts`` the rest
    of the PMPM growth. Categories without claims in both years are skipped.
    """
    y0, y1 = params.y0, params.y1
    trunc = capped("allowed_amount", params.truncation)
    c = claims.where(F.col("year").isin(y0, y1)).groupBy("service_category").agg(
        F.count_if(F.col("year") == y0).alias("n0"), F.count_if(F.col("year") == y1).alias("n1"),
        F.sum(F.when(F.col("year") == y0, trunc)).alias("t0"),
        F.sum(F.when(F.col("year") == y1, trunc)).alias("t1"),
    ).where((F.col("n0") > 0) & (F.col("n1") > 0))
    mm = enrollment.agg(F.count_if(F.col("year") == y0).alias("mm0"), F.count_if(F.col("year") == y1).alias("mm1"))
    p = with_totals(c, mm)
    p = p.select(
        "service_category",
        growth(ratio("n1", "mm1"), ratio("n0", "mm0")).alias("util_growth"),
        growth(ratio("t1", "n1"), ratio("t0", "n0")).alias("price_growth"),
        growth(ratio("t1", "mm1"), ratio("t0", "mm0")).alias("pmpm_growth"),
    )
    return p.withColumn("util_pts", F.col("util_growth")).withColumn(
        "price_pts", F.col("pmpm_growth") - F.col("util_pts")
    )


def growth_profile(pairs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per provider: categories above target, and the category behind most of its PMPM increase.

    ``top_category`` has the largest positive PMPM change (ties: smallest name) and its share of
    all positive change; both are null when nothing rose.
    """
    p = pairs.where(F.col("service_category") != UNCLASSIFIED)
    delta = F.col("pmpm_end") - F.col("pmpm_start")
    p = p.withColumn("delta", delta)
    rising = F.col("delta") > 0
    agg = p.groupBy("provider_org_id").agg(
        F.count_if(F.col("growth") > params.target_growth_rate).alias("n_above_target"),
        F.count_distinct("service_category").alias("n_categories"),
        F.min(F.when(rising, F.struct((-F.col("delta")).alias("neg"), F.col("service_category").alias("c")))).alias(
            "top"),
        F.sum(F.when(rising, F.col("delta"))).alias("rise"),
    )
    return agg.select(
        "provider_org_id", F.col("n_above_target").cast("bigint"), F.col("n_categories").cast("bigint"),
        F.col("top.c").alias("top_category"),
        ratio(-F.col("top.neg"), "rise").alias("top_category_dollar_share"),
    )


def category_drivers(trends: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Categories ranked by ``y0``-to-``y1`` truncated-PMPM growth (nulls last), flagged above target."""
    y0, y1 = params.y0, params.y1
    t = trends.where((F.col("service_category") != UNCLASSIFIED) & F.col("year").isin(y0, y1))
    c = t.groupBy("service_category").agg(
        F.max(F.when(F.col("year") == y0, F.col("truncated_pmpm"))).alias("p0"),
        F.max(F.when(F.col("year") == y1, F.col("truncated_pmpm"))).alias("p1"),
    ).withColumn("pmpm_growth", growth("p1", "p0"))
    rank = F.row_number().over(Window.orderBy(F.col("pmpm_growth").desc_nulls_last(), F.col("service_category")))
    return c.select(
        "service_category", "pmpm_growth",
        F.coalesce(F.col("pmpm_growth") > params.target_growth_rate, F.lit(False)).alias("above_target"),
        rank.cast("int").alias("rank"),
    )


def utilization_ranking(trends: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Categories ranked by claims per 1,000 member-months in ``y1`` (ties by name)."""
    t = trends.where((F.col("service_category") != UNCLASSIFIED) & (F.col("year") == params.y1))
    rank = F.row_number().over(
        Window.orderBy(F.col("utilization_per_1000_mm").desc_nulls_last(), F.col("service_category"))
    )
    return t.select("service_category", "utilization_per_1000_mm", rank.cast("int").alias("rank"))


def provider_cagr(provider_growth: DataFrame) -> DataFrame:
    """One row per provider of a provider-growth table with its CAGR and flag."""
    return provider_growth.groupBy("provider_org_id").agg(
        F.max("provider_org_name").alias("provider_org_name"),
        F.max("cagr_truncated").alias("cagr_truncated"),
        F.max("cagr_exceeds_target").alias("cagr_exceeds_target"),
    )


def top_provider_drivers(
    provider_growth: DataFrame, pairs: DataFrame, service_category: DataFrame, params: Params = DEFAULT,
    value: str = "growth",
) -> DataFrame:
    """For the ``top_providers`` fastest-growing providers, each lookup category's growth.

    ``value`` is ``growth`` (percent) or ``change`` (PMPM dollars). The grid is the top-N list
    (at most N rows after an ordered limit, gathered into one row) spread over the category
    lookup, left-joined to the pairs.
    """
    ranked = provider_cagr(provider_growth).where(F.col("cagr_truncated").isNotNull())
    top = ranked.orderBy(F.col("cagr_truncated").desc(), F.col("provider_org_id")).limit(params.top_providers)
    top = top.withColumn(
        "provider_rank",
        F.row_number().over(Window.orderBy(F.col("cagr_truncated").desc(), F.col("provider_org_id"))).cast("int"),
    )
    leaders = top.agg(F.collect_list(F.struct("provider_org_id", "provider_rank")).alias("_top"))
    grid = with_totals(service_category.select("service_category"), leaders).select(
        F.inline("_top"), "service_category"
    )
    if value == "growth":
        v = F.col("growth") * 100.0
    else:
        v = F.col("pmpm_end") - F.col("pmpm_start")
    return grid.join(pairs, ["provider_org_id", "service_category"], "left").select(
        "provider_org_id", "provider_rank", "service_category", v.alias("value_pct" if value == "growth" else "value")
    )


def growth_pattern(provider_growth: DataFrame, profile: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Label each above-target provider's growth as broad-based, concentrated or mixed."""
    above = provider_cagr(provider_growth).where(F.col("cagr_exceeds_target")).select("provider_org_id")
    p = above.join(profile, "provider_org_id").withColumn("breadth", ratio("n_above_target", "n_categories"))
    pattern = (
        F.when(F.col("breadth") >= params.broad_based_breadth, F.lit("broad-based"))
        .when(F.col("top_category_dollar_share") >= params.concentrated_share, F.lit("concentrated"))
        .otherwise(F.lit("mixed"))
    )
    return p.select("provider_org_id", "breadth", "top_category", "top_category_dollar_share",
                    pattern.alias("pattern"))


def driver_type(drivers: DataFrame, decomposition: DataFrame) -> DataFrame:
    """For the two fastest-growing categories, whether price or utilization leads their growth."""
    top = drivers.where(F.col("rank") <= 2).select("service_category", "rank")
    d = top.join(decomposition.select("service_category", "util_pts", "price_pts"), "service_category")
    lead = F.col("rank") == F.min("rank").over(Window.partitionBy())
    return d.select(
        "service_category", "rank", "util_pts", "price_pts",
        F.when(F.col("price_pts") > F.col("util_pts"), F.lit("price")).otherwise(F.lit("utilization")).alias("driver"),
        lead.alias("lead"),
    )
