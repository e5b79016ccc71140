"""Growth seen in other ways than year by year: rolling periods, a stable population, late claims.

All of them reduce the facts to one row per month (and payer) first; what follows runs on those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.exprs import (
    SUM_MONEY, capped, decimal_sum, growth, month_label, month_ordinal, ordinal_label, ratio,
)
from claimscope.operators.cleaning import enrolled_claims, first_copies, in_window, label_claims, valid_amounts
from claimscope.operators.growth import cost_growth, program_summary
from claimscope.params import DEFAULT, Params


def _month(date: str) -> Column:
    """Months since year 0 of a date, as ``month_ordinal`` gives for a label."""
    return F.year(date) * 12 + F.month(date) - 1


def _window(params: Params) -> tuple[int, int]:
    return params.first_year * 12, params.last_year * 12 + 11


def rolling_growth(claims: DataFrame, enrollment: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per payer and month: truncated PMPM of the twelve months up to it, and its growth over a year.

    Every payer of ``enrollment`` has a row for each month in which a whole period has passed, also where
    months lack claims or members.
    """
    first, last = _window(params)
    ends = F.explode(F.sequence(F.lit(first + 11), F.lit(last))).alias("end")
    covering = F.explode(F.sequence("month", F.col("month") + 11)).alias("end")
    members = enrollment.where("payer_id is not null").groupBy("payer_id", month_ordinal("enrollment_month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    spent = claims.where("payer_id is not null").groupBy("payer_id", _month("service_date").alias("month")).agg(
        decimal_sum(capped("allowed_amount", params.truncation)).alias("x"))
    exposure = members.select("payer_id", "n", covering).groupBy("payer_id", "end").agg(F.sum("n").alias("n"))
    spend = spent.select("payer_id", "x", covering).groupBy("payer_id", "end").agg(F.sum("x").alias("x"))
    periods = members.select("payer_id").distinct().select("payer_id", ends)
    periods = periods.join(exposure, ["payer_id", "end"], "left").join(spend, ["payer_id", "end"], "left").select(
        "payer_id", "end", F.coalesce("n", F.lit(0)).cast("bigint").alias("member_months"),
        F.coalesce("x", F.lit(0)).cast(SUM_MONEY).alias("truncated_allowed"))
    periods = periods.withColumn("truncated_pmpm", ratio("truncated_allowed", "member_months"))
    earlier = F.lag("truncated_pmpm", 12).over(Window.partitionBy("payer_id").orderBy("end"))
    periods = periods.withColumn("growth", growth("truncated_pmpm", earlier))
    return periods.select(
        "payer_id", ordinal_label("end").alias("end_month"), "member_months", "truncated_allowed", "truncated_pmpm",
        "growth", F.coalesce(F.col("growth") > params.target_growth_rate, F.lit(False)).alias("exceeds_target"))


def continuous_cohort_growth(claims: DataFrame, enrollment: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per year: truncated PMPM and growth of the members covered in every measured month, beside all members'.

    A member's covered months form a set of at most one entry per measured month, built map-side.
    """
    first, last = _window(params)
    month = month_ordinal("enrollment_month")
    covered = enrollment.where(month.between(first, last)).groupBy("member_id").agg(F.size(F.collect_set(month)).alias("months"))
    cohort = covered.where(F.col("months") == last - first + 1).select("member_id")
    spent = claims.join(cohort, "member_id", "semi").groupBy("year").agg(
        F.count(F.lit(1)).alias("cohort_claims"), decimal_sum(capped("allowed_amount", params.truncation)).alias("x"))
    years = cohort.agg(F.count(F.lit(1)).alias("cohort_members")).select(
        F.explode(F.array(*[F.lit(y) for y in sorted(params.years)])).alias("year"), "cohort_members")
    everyone = program_summary(claims, enrollment, params).select("year", F.col("truncated_pmpm").alias("full_pmpm"))
    rows = years.join(spent, "year", "left").join(everyone, "year", "left")
    rows = rows.withColumn("cohort_pmpm", ratio(F.coalesce("x", F.lit(0)), F.col("cohort_members") * 12))
    by_year = Window.orderBy("year")  # one row per measured year
    rows = rows.withColumn("cohort_growth", growth("cohort_pmpm", F.lag("cohort_pmpm").over(by_year))).withColumn(
        "full_growth", growth("full_pmpm", F.lag("full_pmpm").over(by_year)))
    return rows.select(
        "year", "cohort_members", F.coalesce("cohort_claims", F.lit(0)).cast("bigint").alias("cohort_claims"),
        "cohort_pmpm", "full_pmpm", "cohort_growth", "full_growth",
        F.coalesce(F.col("cohort_growth") > params.target_growth_rate, F.lit(False)).alias("exceeds_target"))


def completed_spend(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per service month: spend received by the last measured month, and its estimate once all claims are in.

    A development factor says by how much the months old enough to tell grew from one month of delay to the
    next; a month's estimate applies the factors of the delays it has yet to see. ``actual`` also counts
    what was received later, to test the estimate. Claims without a receipt date are left out.
    """
    first, last = _window(params)
    oldest = last - first
    service = _month("service_date")
    age = F.lit(last) - F.col("month")
    cells = claims.where("received_date is not null").groupBy(
        service.alias("month"), F.greatest(_month("received_date") - service, F.lit(0)).alias("lag")
    ).agg(decimal_sum("allowed_amount").alias("x"))
    by_delay = cells.where(F.col("lag") <= age).select("month", "x", F.explode(F.sequence("lag", age)).alias("k"))
    before = by_delay.where(F.col("k") < age).groupBy("k").agg(F.sum("x").alias("before"))
    after = by_delay.where(F.col("k") > 0).groupBy((F.col("k") - 1).alias("k")).agg(F.sum("x").alias("after"))
    factor = F.when(F.col("before") != 0, ratio("after", "before")).otherwise(F.lit(1.0))
    factors = before.join(after, "k").select(factor.alias("factor"), F.explode(F.sequence(F.lit(0), "k")).alias("age"))
    completion = factors.groupBy("age").agg(F.product("factor").alias("completion_factor"))
    received = cells.groupBy("month").agg(
        decimal_sum(F.when(F.col("lag") <= age, F.col("x"))).alias("reported"), decimal_sum("x").alias("actual"))
    months = claims.sparkSession.range(oldest + 1).select((F.col("id") + first).cast("int").alias("month"))
    months = months.withColumn("age", age)
    money = lambda c: F.coalesce(c, F.lit(0)).cast(SUM_MONEY)
    rows = months.join(received, "month", "left").join(completion, "age", "left").select(
        ordinal_label("month").alias("service_month"), "age", money("reported").alias("reported"),
        F.coalesce("completion_factor", F.lit(1.0)).alias("completion_factor"), money("actual").alias("actual"))
    estimated = F.col("reported").cast("double") * F.col("completion_factor")
    return rows.select("service_month", "age", "reported", "completion_factor", estimated.alias("estimated"), "actual")


def restated_growth(claims: DataFrame, claim_batch: DataFrame, enrollment: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per payer and year: cost growth as published on 1 April of the next year, and as all claims show it now.

    A publication knows the claims rows whose batch was loaded before its day; rows of an unknown batch count
    as loaded. Of a repeated claim each publication sees the first copy it knows, so one pass keeps the first
    copy per publication. ``late_rows`` counts the rows loaded on or after the day of publication.
    """
    now = 0
    editions = {now: "_all", **{y: f"_known_{y}" for y in sorted(params.years)}}
    loaded = claim_batch.groupBy("batch_id").agg(F.min("loaded_at").alias("_loaded_at"))
    known = {name: F.coalesce(F.col("_loaded_at") < F.lit(f"{y + 1}-04-01").cast("timestamp"), F.lit(True))
             for y, name in editions.items() if y != now}
    rows = claims.join(loaded, "batch_id", "left").withColumns({"_all": F.lit(True), **known}).select(*claims.columns, *editions.values())
    edition = lambda y: F.explode(y).alias("edition")
    clean = label_claims(enrolled_claims(valid_amounts(in_window(first_copies(rows, list(editions.values())), params), params), enrollment))
    seen = F.filter(F.array(*[F.when(F.col(name), F.lit(y)) for y, name in editions.items()]), lambda y: y.isNotNull())
    figures = cost_growth(
        clean.select("*", edition(seen)), enrollment.select("*", edition(F.array(*map(F.lit, editions)))), ["edition", "payer_id"], params)

    def columns(prefix: str) -> list[Column]:
        return [F.col("truncated_pmpm").alias(f"{prefix}_pmpm"), F.col("yoy_growth").alias(f"{prefix}_growth"),
                F.col("exceeds_target").alias(f"{prefix}_exceeds")]

    published = figures.where("edition = year").select("payer_id", "year", *columns("published"))
    restated = figures.where(F.col("edition") == now).select("payer_id", "year", *columns("restated"))
    year = F.year("service_date")
    in_time = F.coalesce(*[F.when(year == y, F.col(name)) for y, name in editions.items() if y != now])
    late = rows.groupBy("payer_id", year.alias("year")).agg(F.count_if(~in_time).alias("late_rows"))
    exceeds = lambda prefix: F.coalesce(F.col(f"{prefix}_exceeds"), F.lit(False))
    return published.join(restated, ["payer_id", "year"], "full").join(late, ["payer_id", "year"], "left").select(
        "payer_id", "year", "published_pmpm", "restated_pmpm", "published_growth", "restated_growth",
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        (exceeds("published") != exceeds("restated")).alias("standing_changed"))


def risk_adjusted_growth(claims: DataFrame, enrollment: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per provider and year: truncated PMPM against what its members' age and coverage would lead to.

    A claim counts for the provider and segment (age band with line of business) of its member's enrollment in
    the month of service; of several such rows, the smallest. The expected PMPM applies the year's rate of each
    segment to the provider's member-months. Claims are added up per member and month before they meet
    enrollment; all that follows runs on one row per provider, year and segment.
    """
    cell = ["provider_org_id", "year", "age_band", "line_of_business"]
    columns = [c for c in enrollment.columns if c not in ("member_id", "enrollment_month")]
    months = enrollment.groupBy("member_id", "enrollment_month").agg(F.min(F.struct(*columns)).alias("attributed"))
    spent = claims.groupBy("member_id", month_label("service_date").alias("enrollment_month")).agg(
        decimal_sum(capped("allowed_amount", params.truncation)).alias("spend"))
    spent = spent.join(months, ["member_id", "enrollment_month"]).select(*[f"attributed.{c}" for c in cell], "spend", F.lit(0).alias("n"))
    covered = enrollment.select(*cell, F.lit(0).cast(SUM_MONEY).alias("spend"), F.lit(1).alias("n"))
    cells = spent.unionByName(covered).where("year is not null").groupBy(*cell).agg(
        decimal_sum("spend").alias("spend"), F.sum("n").alias("n"))
    over = lambda *keys: Window.partitionBy(*keys)
    rate = lambda w: ratio(F.sum("spend").over(w), F.sum("n").over(w))
    rates = cells.withColumn("segment_pmpm", rate(over("year", "age_band", "line_of_business"))).withColumn("year_pmpm", rate(over("year")))
    providers = rates.where("provider_org_id is not null").groupBy("provider_org_id", "year").agg(
        F.sum("n").alias("member_months"), ratio(F.sum("spend"), F.sum("n")).alias("pmpm"),
        ratio(F.sum(F.col("segment_pmpm") * F.col("n")), F.sum("n")).alias("expected_pmpm"), F.max("year_pmpm").alias("year_pmpm"))
    providers = providers.withColumn("risk_score", ratio("expected_pmpm", "year_pmpm")).withColumn(
        "adjusted_pmpm", ratio("pmpm", "risk_score"))
    earlier = F.lag("adjusted_pmpm").over(over("provider_org_id").orderBy("year"))
    return providers.withColumn("adjusted_growth", growth("adjusted_pmpm", earlier)).select(
        "provider_org_id", "year", "member_months", "pmpm", "expected_pmpm", "risk_score", "adjusted_pmpm", "adjusted_growth",
        F.coalesce(F.col("adjusted_growth") > params.target_growth_rate, F.lit(False)).alias("exceeds_target"))
