"""Publishing tables for stored SQL, and running stored SQL with named parameters.

``publish_tables`` registers payer, provider_org, service_category, enrollment and the analytic
claims (with the service date also as ISO text) under those names. Given a folder it first
writes them there - analytic claims partitioned by ``year`` so that year filters prune files -
and registers views over the written files, which also cuts the lineage of the cleaning plan.
Stored SQL lives in ``plans/sql`` and binds ``:name`` parameters through ``spark.sql(args=...)``.
"""

from __future__ import annotations

from decimal import Decimal
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators.cleaning import analytic_claims
from claimscope.params import DEFAULT, Params
from claimscope.sources.schemas import CLAIM_COLUMNS
from claimscope.sources.sinks import read_output, write_tables
from claimscope.sources.tables import Tables

PUBLISHED = ("payer", "provider_org", "service_category", "enrollment", "analytic_claims")
STORED = {
    "member_months": "member_months.sql",
    "pmpm_by_payer": "pmpm_by_payer.sql",
    "service_category_trends": "service_category_trends.sql",
}


def published_claims(tables: Tables, params: Params = DEFAULT) -> DataFrame:
    """Analytic claims with ``year`` and the service date as ISO text, as published for SQL."""
    a = analytic_claims(tables.claims, tables.enrollment, params)
    return a.select(*CLAIM_COLUMNS, F.date_format("service_date", "yyyy-MM-dd").alias("service_date_text"), "year")


def publish_tables(
    spark: SparkSession, tables: Tables, params: Params = DEFAULT, folder: str | None = None
) -> DataFrame:
    """Register the five SQL tables, replacing earlier ones; return ``(table_name, row_count)``."""
    frames = {
        "payer": tables.payer,
        "provider_org": tables.provider_org,
        "service_category": tables.service_category,
        "enrollment": tables.enrollment,
        "analytic_claims": published_claims(tables, params),
    }
    if folder is not None:
        paths = write_tables(frames, folder, partition_by={"analytic_claims": ["year"]})
        frames = {name: read_output(spark, paths[name]) for name in frames}
    counts = None
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
        c = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def stored_sql(name: str) -> str:
    """The text of a stored query by name (see ``STORED``)."""
    return resources.files("claimscope.plans").joinpath("sql", STORED[name]).read_text()


def run_sql(spark: SparkSession, query: str, args: dict[str, object] | None = None) -> DataFrame:
    """Run a stored query (by name) or SQL text with ``:name`` parameters over the published tables."""
    text = stored_sql(query) if query in STORED else query
    return spark.sql(text, args=args or {})


def default_args(params: Params = DEFAULT) -> dict[str, object]:
    """Parameters of the stored queries; the threshold is a decimal so sums stay decimal."""
    return {"trunc": Decimal(params.truncation)}
