"""The six metric tables of one view, built over shared bases.

In the adjusted view, payer trend drops only the flagged payer-years and marks those payers
incomplete; the other five tables use the pooled panel without any flagged payer. The flags are
computed once from the raw tables and shared by both filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators import concentration, growth
from claimscope.params import DEFAULT, Params
from claimscope.plans.views import RAW, ViewBases, normalize_view, view_bases
from claimscope.sources.tables import Tables

# Query name of each metric table and the name it is written under.
OUTPUT_NAMES = {
    "payer_growth": "payer_cost_growth_summary",
    "provider_growth": "provider_cost_growth_summary",
    "lob_growth": "line_of_business_summary",
    "category_trends": "service_category_trends",
    "spend_concentration": "high_cost_concentration",
    "program_summary": "executive_summary_metrics",
}


def metric_tables(
    tables: Tables, params: Params = DEFAULT, view: str = RAW, bases: ViewBases | None = None,
) -> dict[str, DataFrame]:
    """The six metric tables, keyed by query name. ``bases`` may be passed in already stored.

    The growth tables take sums of the facts where ``bases`` has them; concentration needs the claims of each member.
    """
    bases = bases or view_bases(tables, params, normalize_view(view))
    pooled, payer = bases.pooled.sums or bases.pooled, bases.payer.sums or bases.payer
    return {
        "payer_growth": growth.payer_growth(payer.claims, payer.enrollment, tables.payer, params, bases.cells),
        "provider_growth": growth.provider_growth(pooled.claims, pooled.enrollment, tables.provider_org, params),
        "lob_growth": growth.lob_growth(pooled.claims, pooled.enrollment, params),
        "category_trends": growth.category_trends(pooled.claims, pooled.enrollment, params),
        "spend_concentration": concentration.spend_concentration(bases.pooled.claims, params),
        "program_summary": growth.program_summary(pooled.claims, pooled.enrollment, params),
    }


def row_counts(frames: dict[str, DataFrame], names: dict[str, str] | None = None) -> DataFrame:
    """``(output_name, row_count)`` of several lazy frames, as one plan.

    Identical sub-plans (such as the shared cleaning shuffle) are reused by Spark's exchange
    reuse, so the raw tables are read once per base rather than once per table.
    """
    out = None
    for key, df in frames.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit((names or {}).get(key, key)).alias("output_name"), "row_count"
        )
        out = c if out is None else out.unionByName(c)
    return out
