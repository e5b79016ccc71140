"""Declared schemas of the seven input tables.

Every raw column is nullable: validation has to see bad rows, so nothing is rejected on read.
Money is ``decimal(18,2)`` so that sums are exact and independent of summation order.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CLAIMS = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("payer_id", T.StringType()),
        T.StructField("provider_org_id", T.StringType()),
        T.StructField("line_of_business", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("enrollment_month", T.StringType()),
        T.StructField("service_category", T.StringType()),
        T.StructField("condition_group", T.StringType()),
        T.StructField("allowed_amount", MONEY),
        T.StructField("paid_amount", MONEY),
        T.StructField("member_cost_share", MONEY),
        T.StructField("claim_status", T.StringType()),
        T.StructField("received_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

ENROLLMENT = T.StructType(
    [
        T.StructField("member_id", T.StringType()),
        T.StructField("payer_id", T.StringType()),
        T.StructField("provider_org_id", T.StringType()),
        T.StructField("enrollment_month", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("line_of_business", T.StringType()),
    ]
)

CLAIM_BATCH = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("payer_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PAYER = T.StructType(
    [
        T.StructField("payer_id", T.StringType()),
        T.StructField("payer_name", T.StringType()),
        T.StructField("payer_type", T.StringType()),
        T.StructField("base_pmpm", T.DoubleType()),
        T.StructField("annual_trend", T.DoubleType()),
    ]
)

PROVIDER_ORG = T.StructType(
    [
        T.StructField("provider_org_id", T.StringType()),
        T.StructField("provider_org_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("org_type", T.StringType()),
        T.StructField("org_trend_adj", T.DoubleType()),
    ]
)

SERVICE_CATEGORY = T.StructType(
    [
        T.StructField("service_category", T.StringType()),
        T.StructField("category_group", T.StringType()),
        T.StructField("share", T.DoubleType()),
        T.StructField("mean_allowed", T.DoubleType()),
        T.StructField("extra_trend", T.DoubleType()),
        T.StructField("util_per_1k_tracked", T.BooleanType()),
    ]
)

CONDITION_GROUP = T.StructType([T.StructField("condition_group", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "claims": CLAIMS,
    "enrollment": ENROLLMENT,
    "claim_batch": CLAIM_BATCH,
    "payer": PAYER,
    "provider_org": PROVIDER_ORG,
    "service_category": SERVICE_CATEGORY,
    "condition_group": CONDITION_GROUP,
}

# The claims columns that cleaning and the cost metrics carry (the enrollment month the claim was
# priced against is only used by the raw read).
CLAIM_COLUMNS: list[str] = [f.name for f in CLAIMS.fields if f.name != "enrollment_month"]
