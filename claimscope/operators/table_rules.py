"""Data-quality rules that compare several rows or tables; each gives the entities it judges, for ``quality.TableRule``.

An entity is one row of ``entity_id``, ``flagged`` and ``detail``, free text about the finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.sources.tables import Tables


def repeated_member_months(tables: Tables) -> DataFrame:
    """Covered months of members, flagged if enrollment has them on several rows."""
    rows = tables.enrollment.groupBy("member_id", "enrollment_month").agg(F.count(F.lit(1)).alias("rows"))
    return rows.select(F.concat_ws("|", "member_id", "enrollment_month").alias("entity_id"), (F.col("rows") > 1).alias("flagged"),
                       F.concat(F.lit("on "), F.col("rows").cast("string"), F.lit(" enrollment rows")).alias("detail"))


def unlisted_categories(tables: Tables) -> DataFrame:
    """Claim ids, flagged if a row names a service category that the lookup lacks, letter by letter."""
    listed = tables.service_category.select("service_category", F.lit(True).alias("listed")).distinct()
    unlisted = F.when(F.col("service_category").isNotNull() & F.col("listed").isNull(), F.col("service_category"))
    claims = tables.claims.select("claim_id", "service_category").join(listed, "service_category", "left")
    found = claims.groupBy("claim_id").agg(F.min(unlisted).alias("category"))
    return found.select(F.col("claim_id").alias("entity_id"), F.col("category").isNotNull().alias("flagged"),
                        F.concat(F.lit("unlisted category '"), "category", F.lit("'")).alias("detail"))


def misdeclared_batches(tables: Tables) -> DataFrame:
    """Submitted batches, flagged if they delivered more or fewer claims rows than declared."""
    delivered = tables.claims.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    batches = tables.claim_batch.join(delivered, "batch_id", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("no"))
    return batches.select(F.col("batch_id").cast("string").alias("entity_id"), (~F.col("rows").eqNullSafe(F.col("declared_rows"))).alias("flagged"),
                          F.concat(text("rows"), F.lit(" rows delivered, "), text("declared_rows"), F.lit(" declared")).alias("detail"))


def years_without_claims(tables: Tables) -> DataFrame:
    """Years in which a member was covered in all twelve months, flagged if no claim was served in them."""
    months = tables.enrollment.groupBy("member_id", F.substring("enrollment_month", 1, 4).alias("year"))
    covered = months.agg(F.count_distinct("enrollment_month").alias("months")).where("months = 12")
    served = tables.claims.select("member_id", F.year("service_date").cast("string").alias("year"), F.lit(True).alias("served")).distinct()
    return covered.join(served, ["member_id", "year"], "left").select(
        F.concat_ws("|", "member_id", "year").alias("entity_id"), F.col("served").isNull().alias("flagged"),
        F.lit("covered in all months, no claim served").alias("detail"))
