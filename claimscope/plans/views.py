"""The two views every metric can be computed in.

* ``raw`` (unadjusted): analytic claims of the submitted tables.
* ``adjusted``: incomplete submissions held out. Flagged payer-years come from the volume check
  on the raw tables. Payer-level trend drops only the flagged payer-years; pooled measures
  (provider, line of business, category, concentration, program) drop every payer with a
  flagged year, for all years, so the panel is consistent across years.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators.cleaning import (
    COMPLETE_PAYER, COMPLETE_YEAR, analytic_claims, first_copies, in_window, label_claims, mark_complete, valid_amounts,
    without_payer_years, without_payers,
)
from claimscope.operators.quality import flagged_payer_years
from claimscope.params import DEFAULT, Params
from claimscope.sources.tables import Tables

RAW = "raw"
ADJUSTED = "adjusted"
SUBMITTED = "_submitted"
VIEWS = (RAW, ADJUSTED)


@dataclass(frozen=True)
class Facts:
    """Analytic claims and the enrollment they are measured against; ``sums`` holds both added up by all growth keys."""

    claims: DataFrame
    enrollment: DataFrame
    sums: Facts | None = None


def normalize_view(view: str) -> str:
    v = view.lower()
    if v in ("raw", "unadjusted"):
        return RAW
    if v == ADJUSTED:
        return ADJUSTED
    raise ValueError(f"unknown view {view!r}; use 'raw' (unadjusted) or 'adjusted'")


def flagged_cells(tables: Tables, params: Params = DEFAULT) -> DataFrame:
    """Payer-years flagged as incomplete, from the raw tables."""
    return flagged_payer_years(tables.claims, tables.enrollment, params)


def pooled_facts(tables: Tables, params: Params = DEFAULT, view: str = RAW, cells: DataFrame | None = None) -> Facts:
    """Facts for pooled measures: in the adjusted view, flagged payers are removed in all years."""
    if normalize_view(view) == RAW:
        return Facts(analytic_claims(tables.claims, tables.enrollment, params), tables.enrollment)
    cells = flagged_cells(tables, params) if cells is None else cells
    c, e = without_payers(tables.claims, tables.enrollment, cells)
    return Facts(analytic_claims(c, e, params), e)


@dataclass(frozen=True)
class ViewBases:
    """Everything the six metric tables of one view read: pooled facts, payer-trend facts and,
    in the adjusted view, the flagged payer-years."""

    pooled: Facts
    payer: Facts
    cells: DataFrame | None


def view_bases(tables: Tables, params: Params = DEFAULT, view: str = RAW, cells: DataFrame | None = None) -> ViewBases:
    """The bases of one view; in the unadjusted view pooled and payer facts are the same."""
    if normalize_view(view) == RAW:
        f = pooled_facts(tables, params, RAW)
        return ViewBases(f, f, None)
    cells = flagged_cells(tables, params) if cells is None else cells
    return ViewBases(pooled_facts(tables, params, ADJUSTED, cells), payer_year_facts(tables, params, ADJUSTED, cells),
                     cells)


def payer_year_facts(tables: Tables, params: Params = DEFAULT, view: str = RAW, cells: DataFrame | None = None) -> Facts:
    """Facts for payer-level trend: in the adjusted view only flagged payer-years are removed."""
    if normalize_view(view) == RAW:
        return Facts(analytic_claims(tables.claims, tables.enrollment, params), tables.enrollment)
    cells = flagged_cells(tables, params) if cells is None else cells
    c, e = without_payer_years(tables.claims, tables.enrollment, cells)
    return Facts(analytic_claims(c, e, params), e)


def marked_claims(tables: Tables, params: Params, cells: DataFrame) -> DataFrame:
    """The analytic claims of every base of both views, read and deduplicated once.

    Copies of a claim can name different payers, and a member can be enrolled with several, so a base may
    keep another copy or miss a claim that the others have. Three marks tell which bases hold a row.
    """
    marks = [SUBMITTED, COMPLETE_PAYER, COMPLETE_YEAR]
    claims = mark_complete(tables.claims, cells, F.year("service_date")).withColumn(SUBMITTED, F.lit(True))
    members = mark_complete(tables.enrollment, cells, F.col("year")).withColumn(SUBMITTED, F.lit(True))
    members = members.groupBy("member_id").agg(*[F.bool_or(m).alias(f"{m}_member") for m in marks])
    kept = valid_amounts(in_window(first_copies(claims, marks), params), params).join(members, "member_id")
    return label_claims(kept.withColumns({m: F.col(m) & F.col(f"{m}_member") for m in marks}).drop(*[f"{m}_member" for m in marks]))


def bases_from_marked(tables: Tables, marked: DataFrame, cells: DataFrame) -> dict[str, ViewBases]:
    """The bases of both views over the rows of ``marked_claims``."""
    claims = {m: marked.where(m).drop(SUBMITTED, COMPLETE_PAYER, COMPLETE_YEAR) for m in (SUBMITTED, COMPLETE_PAYER, COMPLETE_YEAR)}
    enrollment = mark_complete(tables.enrollment, cells, F.col("year"))
    complete = lambda m: Facts(claims[m], enrollment.where(m).select(tables.enrollment.columns))
    submitted = Facts(claims[SUBMITTED], tables.enrollment)
    return {RAW: ViewBases(submitted, submitted, None),
            ADJUSTED: ViewBases(complete(COMPLETE_PAYER), complete(COMPLETE_YEAR), cells)}
