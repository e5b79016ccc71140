"""How concentrated spend is among members and providers.

Member-level rankings (top shares, the Lorenz curve, the Gini coefficient) use the exact
bucketed ranking of ``ranking``: no period's members are ever ordered on one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.exprs import SUM_MONEY, capped, decimal_sum, ratio
from claimscope.functions.frames import merge_rows, with_totals
from claimscope.operators.ranking import rank_weighted_sum, smallest_sum, tie_groups
from claimscope.params import DEFAULT, Params

ALL = "All"


RANKS_PER_RUN = 4096


def _pct_name(p: float) -> str:
    return f"{round(p * 100)}pct"


def member_period_totals(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Allowed total per member per year and over all years (period ``All``), in one aggregate.

    ``high_cost`` is the member's allowed on claims above the threshold, uncapped.
    """
    hc = F.when(F.col("allowed_amount") > F.lit(Decimal(params.truncation)), F.col("allowed_amount"))
    c = claims.select("member_id", "year", "allowed_amount", hc.alias("hc"))
    per = c.groupingSets([["year", "member_id"], ["member_id"]], "year", "member_id").agg(
        F.grouping("year").alias("_all"), decimal_sum("allowed_amount").alias("x"), decimal_sum("hc").alias("hc")
    )
    period = F.when(F.col("_all") == 1, F.lit(ALL)).otherwise(F.col("year").cast("string"))
    return per.select(period.alias("period"), "member_id", "x", "hc")


def _top_shares(groups: DataFrame, totals: DataFrame, partition: list[str], params: Params) -> DataFrame:
    """Share of the total held by the top ``k = max(1, floor(n * p))`` values, per fraction."""
    g = groups.join(totals, partition) if partition else with_totals(groups, totals)
    aggs = []
    for p in params.top_fractions:
        k = F.greatest(F.lit(1), F.floor(F.col("n_members") * F.lit(p))).cast("bigint")
        aggs.append(F.sum(smallest_sum(g, "x", F.col("n_members") - k)).alias(f"_low_{_pct_name(p)}"))
    low = g.groupBy(*partition).agg(*aggs)
    out = totals.join(low, partition, "left") if partition else merge_rows(totals, low)
    for p in params.top_fractions:
        name = _pct_name(p)
        top = F.col("total_allowed") - F.coalesce(F.col(f"_low_{name}"), F.lit(0))
        out = out.withColumn(f"top_{name}_spend_share", ratio(top, "total_allowed")).drop(f"_low_{name}")
    return out


def spend_concentration(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per year and overall: claimants, spend, top 1/5/10% shares and high-cost claim share."""
    members = member_period_totals(claims, params)
    totals = members.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.sum("x").cast(SUM_MONEY).alias("total_allowed"),
        F.sum("hc").alias("hc_total"),
    )
    groups = tie_groups(members, ["period"], "x", "member_id")
    out = _top_shares(groups, totals, ["period"], params)
    share_cols = [f"top_{_pct_name(p)}_spend_share" for p in params.top_fractions]
    return out.select(
        "period", "n_members", "total_allowed", *share_cols,
        ratio("hc_total", "total_allowed").alias("high_cost_claim_spend_share"),
    )


def member_totals(claims: DataFrame) -> DataFrame:
    """Each claimant's all-years allowed total, floored at 0 (for the Lorenz curve)."""
    return claims.groupBy("member_id").agg(
        F.greatest(decimal_sum("allowed_amount"), F.lit(Decimal(0))).cast(SUM_MONEY).alias("x")
    )


def _lorenz_base(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    members = member_totals(claims)
    totals = members.agg(F.count(F.lit(1)).alias("n_members"), F.sum("x").alias("total_allowed"))
    return tie_groups(members, [], "x", "member_id"), totals


def lorenz_curve(claims: DataFrame) -> DataFrame:
    """Cumulative member share against cumulative spend share, from rank 0 to n (ascending spend).

    Each tie group expands to its members' ranks in runs of at most ``RANKS_PER_RUN``, dealt over all
    tasks. Without claimants the curve has no points.
    """
    groups, totals = _lorenz_base(claims)
    one = F.lit(1).cast("bigint")
    runs = groups.select("x", "n", "n_before", "total_before", F.explode(F.sequence(one, F.col("n").cast("bigint"), F.lit(RANKS_PER_RUN).cast("bigint"))).alias("from"))
    j = F.explode(F.sequence(F.col("from"), F.least(F.col("from") + RANKS_PER_RUN - 1, F.col("n").cast("bigint")))).alias("j")
    rows = runs.repartition("x", "n_before", "from").select("x", "n_before", "total_before", j).select(
        (F.col("n_before") + F.col("j")).alias("rank"),
        (F.col("total_before") + F.col("x") * F.col("j").cast("decimal(20,0)")).alias("cum"),
    )
    origin = totals.where("n_members > 0").select(F.lit(0).cast("bigint").alias("rank"), F.lit(0).cast("decimal(38,2)").alias("cum"))
    curve = rows.unionByName(origin)
    return with_totals(curve, totals).select(
        F.col("rank").cast("bigint"),
        ratio("rank", "n_members").alias("member_share"),
        ratio("cum", "total_allowed").alias("spend_share"),
    )


def gini(claims: DataFrame) -> DataFrame:
    """Gini coefficient of claimant spend: ``2 * sum(i * x_i) / (n * sum x) - (n + 1) / n``."""
    groups, totals = _lorenz_base(claims)
    g = merge_rows(totals, groups.agg(F.sum(rank_weighted_sum("x")).alias("s")))
    n = F.col("n_members").cast("double")
    value = F.lit(2.0) * ratio("s", F.col("n_members") * F.col("total_allowed")) - (n + F.lit(1.0)) / n
    return g.select(F.col("n_members").cast("bigint"),
                    F.when(F.col("total_allowed") != 0, value).alias("gini"))


def gini_by_period(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Claimants, spend and Gini coefficient per year and overall; the overall row is there without claims too."""
    members = member_period_totals(claims, params)
    ranked = tie_groups(members, ["period"], "x", "member_id").groupBy("period").agg(
        F.sum("n").cast("bigint").alias("n_members"), F.sum("total").cast(SUM_MONEY).alias("total_allowed"),
        F.sum(rank_weighted_sum("x")).alias("s"),
    )
    overall = claims.sparkSession.range(1).select(F.lit(ALL).alias("period"))
    every = ranked.join(overall, "period", "full")
    n, total = F.coalesce("n_members", F.lit(0)).cast("bigint"), F.coalesce("total_allowed", F.lit(0)).cast(SUM_MONEY)
    value = F.lit(2.0) * ratio("s", F.col("n_members") * F.col("total_allowed")) - ratio(F.col("n_members") + 1, "n_members")
    return every.select("period", n.alias("n_members"), total.alias("total_allowed"),
                        F.when(F.col("total_allowed") != 0, value).alias("gini"))


def lorenz_points(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The Lorenz curve read at member share ``q`` (linear interpolation) and the top shares."""
    groups, totals = _lorenz_base(claims)
    g = with_totals(groups, totals)
    r = F.col("n_members") * F.lit(params.lorenz_quantile)
    fr = F.floor(r).cast("bigint")
    frac = (r - fr).cast("double")
    nxt = fr + 1
    inside = (F.col("n_before") < nxt) & (nxt <= F.col("n_before") + F.col("n"))
    parts = g.agg(
        F.sum(smallest_sum(g, "x", fr)).alias("full"),
        F.sum(F.when(inside, frac * F.col("x").cast("double"))).alias("partial"),
    )
    out = merge_rows(_top_shares(groups, totals, [], params), parts)
    at_q = (F.coalesce(F.col("full").cast("double"), F.lit(0.0)) + F.coalesce("partial", F.lit(0.0)))
    return out.select(
        F.when(F.col("total_allowed") != 0, at_q / F.col("total_allowed").cast("double")).alias("spend_at_q"),
        *[F.col(f"top_{_pct_name(p)}_spend_share").alias(f"top_{_pct_name(p)}_share") for p in params.top_fractions],
    )


def attributed_provider(enrollment: DataFrame) -> DataFrame:
    """Each member's provider in their earliest enrolled month with a provider (ties: smallest id).

    A ``min(struct(month, provider))`` per member: combined map-side, so no member's rows are
    gathered whole.
    """
    e = enrollment.where(F.col("provider_org_id").isNotNull())
    first = e.groupBy("member_id").agg(F.min(F.struct("enrollment_month", "provider_org_id")).alias("f"))
    return first.select("member_id", F.col("f.provider_org_id").alias("provider_org_id"))


def facility_case_mix(claims: DataFrame, enrollment: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per provider: share of claimants versus share of high-cost members, raw versus capped PMPM.

    Claimants are attributed by enrollment; PMPM uses the provider named on each claim over all of
    the provider's member-months.
    """
    t = F.lit(Decimal(params.truncation))
    claimants = claims.groupBy("member_id").agg(decimal_sum("allowed_amount").alias("total"))
    assigned = claimants.join(attributed_provider(enrollment), "member_id").withColumn("high", F.col("total") > t)
    panel = assigned.groupBy("provider_org_id").agg(
        F.count(F.lit(1)).alias("members"), F.count_if("high").alias("high_cost_members")
    )
    overall = assigned.agg(F.count(F.lit(1)).alias("all_members"), F.count_if("high").alias("all_high"))
    spend = claims.where(F.col("provider_org_id").isNotNull()).groupBy("provider_org_id").agg(
        decimal_sum("allowed_amount").alias("raw"), decimal_sum(capped("allowed_amount", params.truncation)).alias("trunc")
    )
    mm = enrollment.where(F.col("provider_org_id").isNotNull()).groupBy("provider_org_id").agg(
        F.count(F.lit(1)).alias("mm")
    )
    zero = F.lit(Decimal(0))
    p = with_totals(panel, overall).join(spend, "provider_org_id", "left").join(mm, "provider_org_id", "left")
    p = (
        p.withColumn("panel_share", ratio("members", "all_members"))
        .withColumn("high_cost_share", ratio("high_cost_members", "all_high"))
        .withColumn("raw_pmpm", ratio(F.coalesce("raw", zero), "mm"))
        .withColumn("truncated_pmpm", ratio(F.coalesce("trunc", zero), "mm"))
    )
    return p.select(
        "provider_org_id", F.col("members").cast("bigint"), F.col("high_cost_members").cast("bigint"),
        "panel_share", "high_cost_share", ratio("high_cost_share", "panel_share").alias("concentration_index"),
        "raw_pmpm", "truncated_pmpm", ratio("raw_pmpm", "truncated_pmpm").alias("case_mix_load"),
    )


def facility_outliers(case_mix: DataFrame, provider_org: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Providers ranked by high-cost share (nulls last, ties by id), over-concentration flag, leader.

    The rank window runs over one row per provider - a dimension-sized table.
    """
    names = provider_org.select("provider_org_id", "provider_org_name")
    rank = F.row_number().over(
        Window.orderBy(F.col("high_cost_share").desc_nulls_last(), F.col("provider_org_id"))
    )
    out = case_mix.join(names, "provider_org_id", "left").withColumn("rank", rank.cast("int"))
    return out.select(
        "provider_org_id", "provider_org_name", "high_cost_share", "concentration_index", "rank",
        F.coalesce(F.col("concentration_index") >= params.over_concentration_index, F.lit(False)).alias(
            "over_concentrated"),
        (F.col("rank") == 1).alias("leader"),
    )
