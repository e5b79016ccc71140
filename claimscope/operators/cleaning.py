"""Cleaning: from raw submitted claims to the analytic claim base.

Order matters and is kept on purpose: duplicates are resolved first (the first submitted copy
wins, even if it is invalid), then the window, amount and enrollment filters run, and finally
the claims are labelled. Completeness filters (flagged payer-years or payers) apply to the raw
facts before cleaning.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions.frames import with_totals
from claimscope.functions.key_marks import mark_keys
from claimscope.params import DEFAULT, Params
from claimscope.sources.schemas import CLAIM_COLUMNS

UNCLASSIFIED = "Unclassified"
REPEATED, UNKNOWN = "_repeated", "_unknown_member"


def carried_columns(df: DataFrame) -> list[str]:
    """The claim columns present in ``df``, in the canonical order (operators tolerate gaps)."""
    return [c for c in CLAIM_COLUMNS if c in df.columns]


def copy_order(columns: list[str]) -> list[str]:
    """The columns that order the copies of a claim: its batch, then the others in table order."""
    return [c for c in columns if c == "batch_id"] + [c for c in columns if c not in ("claim_id", "batch_id")]


def mark_repeated(claims: DataFrame) -> DataFrame:
    """``claims`` with a mark on every row whose ``claim_id`` is on several rows, and on few others.

    Only hashes of the ids are shuffled, to be counted.
    """
    rows = claims.groupBy(F.xxhash64("claim_id").alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
    return mark_keys(claims, "claim_id", rows.where("_rows > 1").select("_hash"), REPEATED)


def _compare_copies(claims: DataFrame) -> DataFrame:
    """The first copy of each claim, found by comparing all rows."""
    key = copy_order(claims.columns)
    first = claims.groupBy("claim_id").agg(F.min(F.struct(*key)).alias("first"))
    return first.select("claim_id", *[F.col(f"first.{c}").alias(c) for c in key]).select(carried_columns(claims))


def dedupe_claims(claims: DataFrame) -> DataFrame:
    """Keep one row per ``claim_id``: the first submitted copy.

    The first copy is the one from the smallest ``batch_id``; copies within one batch are ordered
    by their remaining columns in table order, nulls first. The kept row is returned unchanged.

    Ids are counted first. A claim on a single row, as nearly all are, is kept where it lies: it is neither shuffled nor
    compared, only the columns its reader needs are read, and its filters reach the scan. The few repeated ones are
    compared by ``min(struct(batch_id, ...))``, which combines map-side, so an id repeated millions of times never lands
    whole on one task.
    """
    rows = mark_repeated(claims)
    copies = _compare_copies(rows.where(REPEATED).select(claims.columns))
    return rows.where(~F.col(REPEATED)).select(carried_columns(claims)).unionByName(copies)


def first_copies(claims: DataFrame, subsets: list[str]) -> DataFrame:
    """``dedupe_claims`` within each of several subsets of the rows.

    ``subsets`` names boolean columns of ``claims``, each telling which rows a subset holds. A copy that comes
    first in any of them is one row of the result, where the same columns tell in which ones it does.
    As there, only repeated claims are shuffled and compared, all subsets at once.
    """
    key = copy_order([c for c in claims.columns if c not in subsets])
    rows = mark_repeated(claims)
    repeated = rows.where(REPEATED)
    firsts = repeated.groupBy("claim_id").agg(*[F.min(F.when(F.col(s), F.struct(*key))).alias(s) for s in subsets])
    copies = firsts.select("claim_id", *subsets, F.explode(F.array_distinct(F.array(*subsets))).alias("copy"))
    out = copies.where("copy is not null").select(
        "claim_id", *[F.col(f"copy.{c}").alias(c) for c in key], *[F.col(s).eqNullSafe(F.col("copy")).alias(s) for s in subsets])
    columns = [*carried_columns(out), *subsets]
    single = rows.where(~F.col(REPEATED)).withColumns({s: F.coalesce(s, F.lit(False)) for s in subsets})
    return single.where(reduce(Column.__or__, map(F.col, subsets))).select(columns).unionByName(out.select(columns))


def in_window(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Keep claims served from 1 January of the first year to 31 December of the last; null dates go."""
    lo = F.lit(params.window_start).cast("date")
    hi = F.lit(params.window_end).cast("date")
    return claims.where(F.col("service_date").between(lo, hi))


def valid_amounts(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Keep claims with both amounts present, neither negative, and paid at most allowed plus a cent.

    The comparison is exact decimal arithmetic, so 0.06 allowed with 0.07 paid passes.
    """
    allowed, paid = F.col("allowed_amount"), F.col("paid_amount")
    tol = F.lit(Decimal(params.overpay_tolerance))
    return claims.where(
        allowed.isNotNull() & paid.isNotNull() & (allowed >= 0) & (paid >= 0) & (paid <= allowed + tol)
    )


def enrolled_members(enrollment: DataFrame) -> DataFrame:
    """Distinct member ids of enrollment (reduced map-side before any join)."""
    return enrollment.select("member_id").where(F.col("member_id").isNotNull()).distinct()


def mark_unknown(claims: DataFrame, members: DataFrame) -> DataFrame:
    """``claims`` with a mark on every row whose member is not one of ``members``, and on few others.

    Only distinct member ids are shuffled.
    """
    unknown = claims.select("member_id").distinct().join(members, "member_id", "left_anti")
    return mark_keys(claims, "member_id", unknown.select(F.xxhash64("member_id").alias("_hash")), UNKNOWN)


def enrolled_claims(claims: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Keep claims of members enrolled in any month (rows are never multiplied).

    Few claims are of unknown members. Only rows that may be are joined with the enrolled ones.
    """
    members = enrolled_members(enrollment)
    rows = mark_unknown(claims, members)
    unsure = rows.where(UNKNOWN).join(members, "member_id", "left_semi")
    return rows.where(~F.col(UNKNOWN)).select(claims.columns).unionByName(unsure.select(claims.columns))


def label_claims(claims: DataFrame) -> DataFrame:
    """Null category becomes ``Unclassified``; ``year`` is the service year."""
    return claims.withColumn(
        "service_category", F.coalesce(F.col("service_category"), F.lit(UNCLASSIFIED))
    ).withColumn("year", F.year("service_date"))


def analytic_claims(claims: DataFrame, enrollment: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The cleaned claim base every cost metric uses.

    Dedupe first, then the window, amount and enrollment filters, then labels. Claims with a null
    payer or provider stay (they count in program totals), as do claims received before service
    or dated in an uncovered month: those are reported by validation, not removed.

    Nearly all claims are on a single row and of an enrolled member. They are never shuffled; the others, with all copies
    of each, are compared and joined with enrollment.
    """
    members = enrolled_members(enrollment)
    rows = mark_unknown(mark_repeated(claims), members)
    plain = ~F.col(REPEATED) & ~F.col(UNKNOWN)
    clean = lambda base: valid_amounts(in_window(base, params), params)
    others = clean(_compare_copies(rows.where(~plain).select(claims.columns))).join(members, "member_id", "left_semi")
    columns = carried_columns(claims)
    return label_claims(clean(rows.where(plain).select(columns)).unionByName(others.select(columns)))


COMPLETE_PAYER = "_complete_payer"
COMPLETE_YEAR = "_complete_year"


def mark_complete(facts: DataFrame, cells: DataFrame, year: Column) -> DataFrame:
    """``facts`` with two marks: no year of the row's payer is flagged, and its own payer-year is not.

    Rows without a payer have both marks, rows without a year the second. The flagged ``(payer_id, year)``
    cells, at most one per payer and year, are gathered into one row, so the facts are not shuffled.
    """
    cell = lambda y: F.when(F.col("payer_id").isNotNull() & y.isNotNull(), F.concat_ws("|", "payer_id", y.cast("string")))
    flagged = cells.agg(F.collect_set("payer_id").alias("_payers"), F.collect_set(cell(F.col("year"))).alias("_cells"))
    unlisted = lambda listed, value: ~F.coalesce(F.array_contains(listed, value), F.lit(False))
    return with_totals(facts, flagged).select(
        *facts.columns, unlisted("_payers", F.col("payer_id")).alias(COMPLETE_PAYER), unlisted("_cells", cell(year)).alias(COMPLETE_YEAR))


def _complete(claims: DataFrame, enrollment: DataFrame, cells: DataFrame, mark: str) -> tuple[DataFrame, DataFrame]:
    return (mark_complete(claims, cells, F.year("service_date")).where(mark).select(claims.columns),
            mark_complete(enrollment, cells, F.col("year")).where(mark).select(enrollment.columns))


def without_payer_years(claims: DataFrame, enrollment: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove flagged ``(payer_id, year)`` cells from both facts; claims match on their service year."""
    return _complete(claims, enrollment, cells, COMPLETE_YEAR)


def without_payers(claims: DataFrame, enrollment: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove every payer that has a flagged year from both facts, in all years."""
    return _complete(claims, enrollment, cells, COMPLETE_PAYER)
