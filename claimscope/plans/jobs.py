"""Batch entry points: validation, metric tables and the whole claims job.

Each writes its outputs under one folder (replacing earlier copies) and returns what it wrote
with row counts read back from the committed files. Failed checks never stop a job. The whole
job publishes the analytic claims first and computes the metrics from the written copy, so the
cleaning plan runs once and a lost executor recomputes from files, not from the raw lineage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions.frames import merge_rows
from claimscope.operators import growth, quality
from claimscope.operators.members import member_years
from claimscope.params import DEFAULT, Params
from claimscope.plans.catalog import published_claims
from claimscope.plans.metric_tables import OUTPUT_NAMES, metric_tables
from claimscope.plans.views import (
    ADJUSTED, RAW, Facts, ViewBases, bases_from_marked, flagged_cells, marked_claims, normalize_view, pooled_facts,
)
from claimscope.sources.releases import WHOLE, current_parts, new_data, put_in_force
from claimscope.sources.schemas import CLAIM_COLUMNS
from claimscope.sources.sinks import read_output, staging, write_outputs, write_table
from claimscope.sources.tables import Tables

VALIDATION_OUTPUTS = ("validation_summary", "data_quality_issues")


def write_sources(spark: SparkSession, tables: Tables, folder: str) -> DataFrame:
    """Write each present source table to ``folder/<table>``; return ``(table_name, row_count)``."""
    frames = {n: getattr(tables, n) for n in
              ("claims", "enrollment", "payer", "provider_org", "service_category", "condition_group", "claim_batch")
              if getattr(tables, n) is not None}
    return write_outputs(spark, frames, folder, name_column="table_name")


def write_validation(spark: SparkSession, tables: Tables, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Write the validation summary and the issue detail (also when empty)."""
    frames = {
        "validation_summary": quality.validation_summary(tables, params),
        "data_quality_issues": quality.issue_detail(tables, params),
    }
    return write_outputs(spark, frames, folder)


def write_metrics(
    spark: SparkSession, tables: Tables, folder: str, params: Params = DEFAULT, view: str = RAW,
    bases: ViewBases | None = None,
) -> DataFrame:
    """Write the six metric tables of one view under their output names.

    The facts are added up once, by all keys together; the five growth tables come from these sums.
    """
    with staging(spark, folder) as store:
        bases = bases or stored_view(tables, store, params, view)
        pooled = _with_sums(bases.pooled, store, "pooled", params)
        payer = pooled if bases.payer is bases.pooled else _with_sums(bases.payer, store, "payer", params)
        frames = metric_tables(tables, params, view, ViewBases(pooled, payer, bases.cells))
        return write_outputs(spark, {OUTPUT_NAMES[k]: v for k, v in frames.items()}, folder)


def _with_sums(facts: Facts, store: Callable[[DataFrame, str], DataFrame], name: str, params: Params) -> Facts:
    sums = Facts(store(growth.spend_cells(facts.claims, params), f"{name}_spend"), store(growth.month_cells(facts.enrollment), f"{name}_months"))
    return replace(facts, sums=sums)


def stored_view(tables: Tables, store: Callable[[DataFrame, str], DataFrame], params: Params, view: str) -> ViewBases:
    """The bases of one view over stored claims; only the adjusted view has to look for incomplete payer-years."""
    if normalize_view(view) == ADJUSTED:
        return stored_bases(tables, store, params)[ADJUSTED]
    facts = pooled_facts(tables, params, RAW)
    submitted = Facts(store(facts.claims, "analytic_claims"), facts.enrollment)
    return ViewBases(submitted, submitted, None)


def stored_bases(tables: Tables, store: Callable[[DataFrame, str], DataFrame], params: Params = DEFAULT) -> dict[str, ViewBases]:
    """The bases of both views over stored claims: one read, one dedupe and one enrollment join for all tables.

    Which payer-years count as incomplete has to be known first; that takes a scan of three claims columns.
    """
    cells = store(flagged_cells(tables, params), "flagged_payer_years")
    return bases_from_marked(tables, store(marked_claims(tables, params, cells), "analytic_claims"), cells)


def write_member_years(spark: SparkSession, tables: Tables, path: str, params: Params = DEFAULT) -> DataFrame:
    """Write the member-year table divided by year, replacing an earlier run's; return the stored rows."""
    rows = member_years(pooled_facts(tables, params, RAW).claims, tables.enrollment, params)
    write_table(rows, path, partition_by=["year"])
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def validation_job(spark: SparkSession, tables: Tables, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Run the 13 checks, write summary and detail, and return one row of counts."""
    write_validation(spark, tables, folder, params)
    summary = read_output(spark, os.path.join(folder, "validation_summary"))
    s = summary.agg(
        F.count_if(F.col("status") == "FAIL").cast("bigint").alias("checks_failed"),
        F.count_if(F.col("status") == "REVIEW").cast("bigint").alias("checks_review"),
        F.count_if(F.col("status") == "PASS").cast("bigint").alias("checks_passed"),
    )
    c = tables.claims.agg(F.count(F.lit(1)).alias("raw_claims"))
    e = tables.enrollment.agg(F.count(F.lit(1)).alias("member_months"))
    return merge_rows(s, c, e)


def metric_tables_job(spark: SparkSession, tables: Tables, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Compute both views from one read of the claims; write the unadjusted six to ``folder`` and the adjusted
    six to ``folder/adjusted`` for the findings. Returns ``(view, output_name, row_count)``."""
    with staging(spark, folder) as store:
        bases = stored_bases(tables, store, params)
        raw = write_metrics(spark, tables, folder, params, RAW, bases[RAW])
        adjusted = write_metrics(spark, tables, os.path.join(folder, ADJUSTED), params, ADJUSTED, bases[ADJUSTED])
    return raw.select(F.lit(RAW).alias("view"), "*").unionByName(adjusted.select(F.lit(ADJUSTED).alias("view"), "*"))


def batch_job(spark: SparkSession, tables: Tables, folder: str, params: Params = DEFAULT) -> DataFrame:
    """The whole claims job over the raw tables, writing every result table under ``folder``.

    1. the 13 checks on the raw tables -> ``validation_summary``, ``data_quality_issues``;
    2. analytic claims, published partitioned by year -> ``analytic_claims``;
    3. the six unadjusted metric tables, computed from the published claims.

    Steps 1 and 2 only read the raw tables, so they run side by side. The tables take effect together at the end, for
    ``releases.read_released``: a run stopped before leaves those of the run before it in force.
    """
    with new_data(spark, folder) as new:
        data = os.path.join(folder, new)
        claims_path = os.path.join(data, "analytic_claims")
        with ThreadPoolExecutor(max_workers=2) as pool:
            checks = pool.submit(write_validation, spark, tables, data, params)
            publish_job = pool.submit(write_table, published_claims(tables, params), claims_path, "parquet", ["year"])
            validation = checks.result()
            publish_job.result()
        stored = read_output(spark, claims_path)
        published = stored.select(*CLAIM_COLUMNS, F.col("year").cast("int"))
        claims_count = spark.createDataFrame([("analytic_claims", stored.count())], "output_name string, row_count bigint")
        facts = Facts(published, tables.enrollment)
        metrics = write_metrics(spark, tables, data, params, RAW, ViewBases(facts, facts, None))
        outputs = (*VALIDATION_OUTPUTS, "analytic_claims", *OUTPUT_NAMES.values())
        put_in_force(spark, folder, current_parts(spark, folder) | {(name, WHOLE): f"{new}/{name}" for name in outputs})
    return validation.unionByName(claims_count).unionByName(metrics)
