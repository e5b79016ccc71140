"""Replacing incomplete payer-years of a stored claims table by what the payer sent again.

The table is stored by payer and service year. A replacement writes only the payer-years it names and puts them in
force together; all others keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import findings, growth
from claimscope.operators.quality import flagged_payer_years
from claimscope.params import DEFAULT, Params
from claimscope.plans.views import ADJUSTED, payer_year_facts
from claimscope.sources.releases import current_parts, new_data, put_in_force, read_released, write_parts
from claimscope.sources.schemas import CLAIMS
from claimscope.sources.tables import Tables

TABLE = "claims"


def _payer_year(payer: Column, year: Column) -> Column:
    """Name of the part that holds a payer's claims of a year."""
    return F.concat_ws(", ", F.coalesce(F.concat(F.lit("payer "), payer), F.lit("no payer")), F.coalesce(year.cast("string"), F.lit("no year")))


def _part() -> Column:
    return _payer_year(F.col("payer_id"), F.year("service_date"))


def store_claims(claims: DataFrame, root: str) -> None:
    """Store a claims table by payer-year, in place of the one there."""
    spark = claims.sparkSession
    with new_data(spark, root) as folder:
        others = {key: path for key, path in current_parts(spark, root).items() if key[0] != TABLE}
        put_in_force(spark, root, others | write_parts(claims, root, folder, TABLE, _part()))


def stored_claims(spark: SparkSession, root: str) -> DataFrame:
    return read_released(spark, root, TABLE, CLAIMS)


def replace_payer_years(resubmission: DataFrame, cells: DataFrame, root: str) -> None:
    """Put the resubmitted claims of the payer-years ``cells`` in place of the stored ones.

    ``cells`` holds ``(payer_id, year)``, at most one row per payer and year. A payer-year without resubmitted claims
    ends up empty; resubmitted claims of other payer-years are left out. Doing it again changes nothing.
    """
    spark = resubmission.sparkSession
    replaced = [r.part for r in cells.select(_payer_year(F.col("payer_id"), F.col("year")).alias("part")).distinct().collect()]
    with new_data(spark, root) as folder:
        kept = {key: path for key, path in current_parts(spark, root).items() if key[0] != TABLE or key[1] not in replaced}
        put_in_force(spark, root, kept | write_parts(resubmission.where(_part().isin(replaced)), root, folder, TABLE, _part()))


def judge_payers(tables: Tables, params: Params = DEFAULT) -> DataFrame:
    """``payer_verdicts`` with its incomplete payer-years found in the same tables."""
    cells = flagged_payer_years(tables.claims, tables.enrollment, params)
    facts = payer_year_facts(tables, params, ADJUSTED, cells)
    return findings.payer_verdicts(growth.payer_growth(facts.claims, facts.enrollment, tables.payer, params, cells))


def replacement_report(before: Tables, after: Tables, cells: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """What replacing the payer-years ``cells`` changed: claims, cost growth and verdict of each payer concerned."""
    report = cells.groupBy("payer_id").agg(F.count(F.lit(1)).alias("replaced_years"))
    states = {"before": before, "after": after}
    for state, tables in states.items():
        counts = tables.claims.groupBy("payer_id").agg(F.count(F.lit(1)).alias(f"claims_{state}"))
        verdicts = judge_payers(tables, params).select(
            "payer_id", F.col("cagr_truncated").alias(f"cagr_{state}"), F.col("verdict").alias(f"verdict_{state}"))
        report = report.join(counts, "payer_id", "left").join(verdicts, "payer_id", "left")
    return report.fillna(0, ["claims_before", "claims_after"]).select(
        "payer_id", "replaced_years", *[f"{name}_{state}" for name in ("claims", "cagr", "verdict") for state in states])
