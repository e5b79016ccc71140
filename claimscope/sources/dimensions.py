"""Lookup tables: built from configured lists, and checked against the facts that use them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.sources.schemas import CONDITION_GROUP, PAYER, PROVIDER_ORG, SERVICE_CATEGORY
from claimscope.sources.tables import Tables


def _rows(items: Sequence[Mapping[str, object]], names: list[str]) -> list[tuple]:
    return [tuple(item.get(n) for n in names) for item in items]


def build_dimensions(
    spark: SparkSession,
    payers: Sequence[Mapping[str, object]],
    providers: Sequence[Mapping[str, object]],
    categories: Sequence[Mapping[str, object]],
    conditions: Sequence[str],
) -> Tables:
    """The four lookup tables from configured lists (one mapping per entry, keyed by column name).

    A category's ``share`` is kept as configured; operators that need normalized shares divide
    by the total themselves.
    """
    return Tables(
        payer=spark.createDataFrame(_rows(payers, PAYER.fieldNames()), PAYER),
        provider_org=spark.createDataFrame(_rows(providers, PROVIDER_ORG.fieldNames()), PROVIDER_ORG),
        service_category=spark.createDataFrame(_rows(categories, SERVICE_CATEGORY.fieldNames()), SERVICE_CATEGORY),
        condition_group=spark.createDataFrame([(c,) for c in conditions], CONDITION_GROUP),
    )


def dimension_usage(tables: Tables) -> DataFrame:
    """Every lookup entry in one long table with how many raw claims rows and enrollment rows use it.

    ``in_lookup`` is false for keys the facts use but the lookup lacks (exact text), which is how
    unknown payers, providers, odd category spellings and condition groups show up.
    Columns: ``dimension, key, label, in_lookup, claims_rows, enrollment_rows``.
    """
    specs = [
        ("payer", "payer_id", tables.payer.select("payer_id", F.col("payer_name").alias("label")), True),
        ("provider_org", "provider_org_id",
         tables.provider_org.select("provider_org_id", F.col("provider_org_name").alias("label")), True),
        ("service_category", "service_category",
         tables.service_category.select("service_category", F.col("category_group").alias("label")), False),
        ("condition_group", "condition_group",
         tables.condition_group.select("condition_group", F.col("condition_group").alias("label")), False),
    ]
    out = None
    for name, key, lookup, in_enrollment in specs:
        used = tables.claims.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("claims_rows"))
        j = lookup.withColumn("in_lookup", F.lit(True)).join(used, key, "full")
        if in_enrollment:
            mm = tables.enrollment.where(F.col(key).isNotNull()).groupBy(key).agg(
                F.count(F.lit(1)).alias("enrollment_rows"))
            j = j.join(mm, key, "full")
        else:
            j = j.withColumn("enrollment_rows", F.lit(None).cast("bigint"))
        part = j.select(
            F.lit(name).alias("dimension"), F.col(key).alias("key"), "label",
            F.coalesce("in_lookup", F.lit(False)).alias("in_lookup"),
            F.coalesce("claims_rows", F.lit(0)).cast("bigint").alias("claims_rows"),
            (F.coalesce("enrollment_rows", F.lit(0)) if in_enrollment else F.col("enrollment_rows"))
            .cast("bigint").alias("enrollment_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out
