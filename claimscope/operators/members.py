"""One row per member and year: coverage and spend side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.exprs import SUM_MONEY
from claimscope.operators.growth import spend_aggregates
from claimscope.params import DEFAULT, Params

DOLLARS = ["total_allowed", "total_allowed_trunc", "total_paid", "member_cost_share"]
ATTRIBUTES = ["payer_id", "provider_org_id", "age_band", "line_of_business"]


def member_years(claims: DataFrame, enrollment: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Coverage and spend of every member in every year with an enrollment row or an (analytic) claim.

    Payer, provider, age band and line of business are those of the year's last covered month; of several
    rows in it, the smallest by their columns, nulls first. ``high_cost`` looks at all years together.
    Both facts are reduced per member before they meet.
    """
    keys = ["member_id", "year"]
    order = [c for c in enrollment.columns if c not in (*keys, "enrollment_month")]
    months = enrollment.groupBy(*keys, "enrollment_month").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*order)).alias("row"))
    covered = months.groupBy(*keys).agg(F.sum("n").alias("member_months"), F.max_by("row", "enrollment_month").alias("row"))
    covered = covered.select(*keys, "member_months", *[f"row.{c}" for c in ATTRIBUTES])

    by_category = claims.groupBy(*keys, "service_category").agg(*spend_aggregates(params))
    largest = F.min(F.struct((-F.col("total_allowed")).alias("x"), "service_category"))["service_category"]
    spent = by_category.groupBy(*keys).agg(F.sum("claims").alias("claims"), *[F.sum(c).alias(c) for c in DOLLARS],
                                           largest.alias("top_category"))
    rows = covered.join(spent, keys, "full")
    total = F.sum("total_allowed").over(Window.partitionBy("member_id"))  # a member has one row per year
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return rows.select(
        *keys, count("member_months"), *ATTRIBUTES, count("claims"),
        *[F.coalesce(c, F.lit(0)).cast(SUM_MONEY).alias(c) for c in DOLLARS], "top_category",
        F.coalesce(total > params.truncation, F.lit(False)).alias("high_cost"))
