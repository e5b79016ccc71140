"""Data-quality checks on the raw submission, and the reports built from them.

Each check reads the raw tables (duplicates included) and yields:

* its **findings** - the flagged rows in the check's own columns (the check's query output);
* its **issue count** and **denominator** - one row;
* its **detail** - ``(entity_type, entity_id, detail)`` rows for the stacked issue report.

``run_checks`` computes all counts with as few passes as possible: the seven row-local rules are
``count_if`` columns of one aggregate over claims, unpivoted into rows, and the six table-level
rules add one aggregate each. Results are tiny (13 rows), so reports over them are cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.exprs import month_label, month_ordinal, ratio
from claimscope.functions.frames import merge_rows, with_totals
from claimscope.operators.cleaning import enrolled_members
from claimscope.params import DEFAULT, Params
from claimscope.sources.tables import Tables

SEVERITY_ORDER = ("CRITICAL", "HIGH", "MEDIUM", "LOW", "INFO")


@dataclass(frozen=True)
class Rule:
    """Metadata of one check. ``resolved`` says whether cleaning removes or repairs what it flags."""

    check_id: str
    check_name: str
    dimension: str
    severity: str
    resolved: bool
    entity_type: str
    handling: str
    description: str
    follow_up: str


@dataclass(frozen=True)
class RowRule:
    """A check that flags claims rows one at a time by a predicate; counts fuse into one pass."""

    rule: Rule
    predicate: Callable[[Params], Column]
    columns: Callable[[Params], list[Column]]
    detail: Callable[[Params], Column]


@dataclass(frozen=True)
class UserRule:
    """A data-quality rule of the user's own: a SQL condition on one row of ``claims`` or ``enrollment``.

    A row is flagged where the condition is true, not where it is null.
    """

    check_id: str
    table: str
    severity: str
    condition: str


@dataclass(frozen=True)
class TableRule:
    """A rule of the user's own over any tables, such as one that compares rows with each other or with a lookup.

    ``entities`` gives a row for everything the rule judges: ``entity_id``, ``flagged`` and ``detail``, text about
    the finding. Their number is the rule's denominator. ``dimension`` names the tables in the summary.
    """

    check_id: str
    dimension: str
    severity: str
    entity_type: str
    entities: Callable[[Tables], DataFrame]

    def findings(self, tables: Tables) -> DataFrame:
        """The flagged entities in the columns of the issue detail."""
        labels = zip(ISSUE_COLUMNS, (self.check_id, self.check_id, self.severity, self.entity_type), strict=False)
        return self.entities(tables).where("flagged").select(*[F.lit(v).alias(n) for n, v in labels], "entity_id", "detail")

    def counts(self, tables: Tables) -> DataFrame:
        """One row with the number of flagged and of all entities."""
        return self.entities(tables).agg(F.count_if("flagged").alias("issue_count"), F.count(F.lit(1)).alias("denominator"))


def _money(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


# --- rule metadata ------------------------------------------------------------------------

DQ001 = Rule("DQ001", "Duplicate claim IDs", "claims", "CRITICAL", True, "claim",
             "Cleaning keeps the first submitted copy of each claim and drops the rest.",
             "A claim_id occurs on more than one claims row; the count is the surplus rows.",
             "Ask the sender to stop resubmitting accepted claims, or to send corrections as adjustments.")
DQ002 = Rule("DQ002", "Negative amounts", "claims", "CRITICAL", True, "claim",
             "Cleaning drops claims with a negative allowed or paid amount.",
             "Allowed or paid amount below zero.",
             "Confirm whether these are reversals and request them as adjustment records.")
DQ003 = Rule("DQ003", "Paid above allowed", "claims", "CRITICAL", True, "claim",
             "Cleaning drops claims paid above allowed by more than one cent.",
             "Paid amount exceeds the allowed amount by more than a cent.",
             "Review the sender's pricing extract for overpayment or field swaps.")
DQ004 = Rule("DQ004", "Missing payer", "claims", "HIGH", False, "claim",
             "Kept: counted in program totals, absent from payer cuts.",
             "payer_id is null.",
             "Ask the sender to populate payer_id on every claim line.")
DQ005 = Rule("DQ005", "Missing provider organisation", "claims", "MEDIUM", False, "claim",
             "Kept: counted in totals, absent from provider cuts.",
             "provider_org_id is null.",
             "Request provider attribution for the affected claims.")
DQ006 = Rule("DQ006", "Missing service category", "claims", "MEDIUM", True, "claim",
             "Cleaning relabels the category as Unclassified.",
             "service_category is null.",
             "Map the sender's service codes to the category list.")
DQ007 = Rule("DQ007", "Invalid dates", "claims", "HIGH", True, "claim",
             "Claims without an in-window service date are dropped; in-window claims received before service are kept.",
             "Service date missing or outside the measured years, or receipt before service.",
             "Check date fields in the sender's extract.")
DQ008 = Rule("DQ008", "Orphan claims", "claims", "HIGH", True, "claim",
             "Cleaning drops claims of members who never appear in enrollment.",
             "The claim's member_id appears in no enrollment row.",
             "Reconcile member identifiers between the claims and enrollment files.")
DQ009 = Rule("DQ009", "Claims outside enrollment", "claims", "HIGH", True, "claim",
             "Reported only: claims of enrolled members in an uncovered month stay in the analytic base.",
             "Enrolled member, but no enrollment row in the month of service.",
             "Check retroactive terminations and eligibility spans with the sender.")
DQ010 = Rule("DQ010", "Enrollment gaps", "enrollment", "MEDIUM", False, "member",
             "Kept: gaps are legitimate coverage breaks unless the sender says otherwise.",
             "A member's enrolled months do not cover the span from first to last month.",
             "Confirm coverage breaks with the sender.")
DQ011 = Rule("DQ011", "High-cost claims", "claims", "LOW", True, "claim",
             "Trend measures cap each claim at the truncation threshold.",
             "Allowed amount above the high-cost review threshold.",
             "Spot-check catastrophic claims for keying errors.")
DQ012 = Rule("DQ012", "Thin payer-provider cells", "claims+enrollment", "HIGH", False, "payer-provider-year",
             "Reported only: provider cells are not removed.",
             "Cell with enough member-months but claims per member-month under half the pair's median.",
             "Ask whether the sender's provider-level submission is complete.")
DQ013 = Rule("DQ013", "Claim volume swings", "claims+enrollment", "HIGH", True, "payer-year",
             "The adjusted view removes flagged payer-years (payer trend) or the whole payer (pooled measures).",
             "Claims per member-month dropped or jumped sharply from the payer's previous year.",
             "Ask the payer to confirm the submission is complete; request a resubmission if not.")

RULES: tuple[Rule, ...] = (DQ001, DQ002, DQ003, DQ004, DQ005, DQ006, DQ007, DQ008, DQ009, DQ010, DQ011, DQ012, DQ013)


# --- row-local rules ----------------------------------------------------------------------

def _date_reason(params: Params) -> Column:
    sd, rd = F.col("service_date"), F.col("received_date")
    lo = F.lit(params.window_start).cast("date")
    hi = F.lit(params.window_end).cast("date")
    return (
        F.when(sd.isNull() | ~sd.between(lo, hi), F.lit("service"))
        .when(rd.isNotNull() & (rd < sd), F.lit("received"))
    )


ROW_RULES: tuple[RowRule, ...] = (
    RowRule(
        DQ002,
        lambda p: (F.col("allowed_amount") < 0) | (F.col("paid_amount") < 0),
        lambda p: [F.col("claim_id"), F.col("allowed_amount"), F.col("paid_amount")],
        lambda p: F.concat(F.lit("allowed "), _money("allowed_amount"), F.lit(", paid "), _money("paid_amount")),
    ),
    RowRule(
        DQ003,
        lambda p: F.col("allowed_amount").isNotNull() & F.col("paid_amount").isNotNull()
        & (F.col("allowed_amount") >= 0)
        & (F.col("paid_amount") > F.col("allowed_amount") + F.lit(p.overpay_tolerance)),
        lambda p: [F.col("claim_id"), F.col("allowed_amount"), F.col("paid_amount")],
        lambda p: F.concat(F.lit("paid "), _money("paid_amount"), F.lit(" above allowed "), _money("allowed_amount")),
    ),
    RowRule(
        DQ004,
        lambda p: F.col("payer_id").isNull(),
        lambda p: [F.col("claim_id")],
        lambda p: F.lit("payer_id is null"),
    ),
    RowRule(
        DQ005,
        lambda p: F.col("provider_org_id").isNull(),
        lambda p: [F.col("claim_id")],
        lambda p: F.lit("provider_org_id is null"),
    ),
    RowRule(
        DQ006,
        lambda p: F.col("service_category").isNull(),
        lambda p: [F.col("claim_id")],
        lambda p: F.lit("service_category is null"),
    ),
    RowRule(
        DQ007,
        lambda p: _date_reason(p).isNotNull(),
        lambda p: [F.col("claim_id"), _date_reason(p).alias("reason")],
        lambda p: F.when(_date_reason(p) == "service", F.lit("service date missing or outside the measured years"))
        .otherwise(F.lit("received before service")),
    ),
    RowRule(
        DQ011,
        lambda p: F.col("allowed_amount") > F.lit(p.high_cost_review_amount),
        lambda p: [F.col("claim_id"), F.bround(F.col("allowed_amount"), 0).cast("bigint").alias("allowed_dollars")],
        lambda p: F.concat(F.lit("allowed "), _money("allowed_amount")),
    ),
)
_ROW_RULE = {r.rule.check_id: r for r in ROW_RULES}


def row_rule_applies(check_id: str, params: Params = DEFAULT) -> Column:
    """Whether a row-local rule flags a claims row; null where it can't tell."""
    return _ROW_RULE[check_id].predicate(params)


def row_rule_findings(claims: DataFrame, check_id: str, params: Params = DEFAULT) -> DataFrame:
    """Flagged claims rows of one row-local rule, in that check's columns."""
    r = _ROW_RULE[check_id]
    return claims.where(r.predicate(params)).select(r.columns(params))


def dq_negative(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Claims rows with a negative allowed or paid amount (a null amount is not negative)."""
    return row_rule_findings(claims, "DQ002", params)


def dq_overpaid(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Claims rows paid above allowed by more than a cent, compared exactly."""
    return row_rule_findings(claims, "DQ003", params)


def dq_no_payer(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Claims rows without a payer."""
    return row_rule_findings(claims, "DQ004", params)


def dq_no_provider(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Claims rows without a provider organisation."""
    return row_rule_findings(claims, "DQ005", params)


def dq_no_category(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Claims rows without a service category (odd spellings are not flagged)."""
    return row_rule_findings(claims, "DQ006", params)


def dq_bad_dates(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Claims rows with a missing or out-of-window service date, else received before service."""
    return row_rule_findings(claims, "DQ007", params)


def dq_high_cost(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Claims rows above the high-cost review amount, with whole dollars rounded half to even."""
    return row_rule_findings(claims, "DQ011", params)


# --- table-level rules --------------------------------------------------------------------

def dq_duplicates(claims: DataFrame) -> DataFrame:
    """Claim ids on two or more rows, with their row counts (a map-side combined count)."""
    return (
        claims.groupBy("claim_id").agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def dq_orphans(claims: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Claims rows whose member never appears in enrollment."""
    return claims.join(enrolled_members(enrollment), "member_id", "left_anti").select("claim_id", "member_id")


# An enrollment month label that names a calendar month exactly as a service month is written.
CANONICAL_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def covered_months(enrollment: DataFrame) -> DataFrame:
    """Per enrolled member, the set of month numbers (``year * 12 + month - 1``) they were covered.

    Every member with an enrollment row appears, also one whose month labels are all unreadable
    (with an empty set). A set holds at most one entry per calendar month, so it stays small
    however many rows or copies a member has, and it is built map-side before the shuffle.
    """
    label = F.col("enrollment_month")
    month = F.when(label.rlike(CANONICAL_MONTH), month_ordinal(label))
    return enrollment.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.collect_set(month).alias("months")
    )


def dq_uncovered(claims: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Claims of enrolled members dated (any year) in a month with no enrollment row for them.

    One join of the dated claims with each member's covered-month set: the inner join keeps only
    enrolled members, and the set lookup replaces an anti join on member and month text.
    """
    d = F.col("service_date")
    dated = claims.where(d.isNotNull()).select(
        "claim_id", "member_id", "service_date", (F.year(d) * 12 + F.month(d) - 1).alias("_month")
    )
    joined = dated.join(covered_months(enrollment), "member_id")
    return joined.where(~F.array_contains("months", F.col("_month"))).select(
        "claim_id", month_label("service_date").alias("service_month")
    )


def dq_coverage_gaps(enrollment: DataFrame) -> DataFrame:
    """Members whose calendar span from first to last month exceeds their enrollment row count."""
    ordinal = month_ordinal("enrollment_month")
    spans = enrollment.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("months"),
        (F.max(ordinal) - F.min(ordinal) + 1).cast("bigint").alias("span"),
    )
    return spans.where(F.col("span") > F.col("months"))


def volume_cells(claims: DataFrame, enrollment: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Claims and member-months of every payer, provider and year, from one pass over each table.

    Rows without a payer or year are left out, those without a provider form a cell of their own. Both volume
    checks build on these cells.
    """
    year, none = F.year("service_date"), F.lit(0).cast("bigint")
    served = claims.where(year.isin(list(params.years)) & F.col("payer_id").isNotNull())
    covered = enrollment.where(F.col("year").isNotNull() & F.col("payer_id").isNotNull())
    claim_cells = served.groupBy("payer_id", "provider_org_id", year.alias("year")).agg(F.count(F.lit(1)).alias("claims"))
    month_cells = covered.groupBy("payer_id", "provider_org_id", "year").agg(F.count(F.lit(1)).alias("member_months"))
    return claim_cells.withColumn("member_months", none).unionByName(month_cells.withColumn("claims", none))


def _volume_by(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Claims, member-months and claims per member-month by ``keys`` and year."""
    sums = cells.groupBy(*keys, "year").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("claims", "member_months")])
    return sums.withColumn("cpm", ratio("claims", "member_months"))


def thin_cells(cells: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Every payer-provider-year of ``volume_cells`` with its claims per member-month, pair median and flag.

    The median is exact and per pair; a pair has one cell per year, so each window is tiny. Rows without a provider
    are no pair: their cells are never flagged and don't count.
    """
    keys = ["payer_id", "provider_org_id"]
    cells = _volume_by(cells, keys)
    cells = cells.withColumn("norm", F.median("cpm").over(Window.partitionBy(*keys)))
    flag = F.col("provider_org_id").isNotNull() & (F.col("member_months") >= params.min_member_months) & (
        F.col("cpm") < F.lit(params.completeness_ratio) * F.col("norm")
    )
    return cells.withColumn("flagged", F.coalesce(flag, F.lit(False)))


def dq_thin_cells(claims: DataFrame, enrollment: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Payer-provider-years with many member-months but far fewer claims than the pair's median."""
    return thin_cells(volume_cells(claims, enrollment, params), params).where("flagged").select(
        "payer_id", "provider_org_id", "year", "claims", "member_months", "cpm", "norm"
    )


def volume_swings(cells: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Every payer-year of ``volume_cells`` with its change in claims per member-month from the previous cell.

    ``previous`` is the payer's next lower year present; a rise from zero is flagged with a null
    change. ``defined`` marks the cells that count in the check's denominator.
    """
    cells = _volume_by(cells, ["payer_id"])
    prior = F.lag("cpm").over(Window.partitionBy("payer_id").orderBy("year"))
    cells = cells.withColumn("prior_cpm", prior).withColumn("change", ratio("cpm", "prior_cpm") - F.lit(1.0))
    from_zero = (F.col("prior_cpm") == 0) & (F.col("cpm") > 0)
    swing = (F.col("change") < -params.volume_drop) | (F.col("change") > params.volume_spike)
    return cells.withColumn("flagged", F.coalesce(swing, F.lit(False)) | F.coalesce(from_zero, F.lit(False))).withColumn(
        "defined", F.col("change").isNotNull() | F.coalesce(from_zero, F.lit(False))
    )


def dq_volume_swings(claims: DataFrame, enrollment: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Payer-years whose claims per member-month dropped or jumped sharply."""
    return volume_swings(volume_cells(claims, enrollment, params), params).where("flagged").select(
        "payer_id", "year", "claims", "member_months", "cpm", "change"
    )


def flagged_payer_years(claims: DataFrame, enrollment: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The payer-years the volume check marks as incomplete submissions (drops and spikes)."""
    return dq_volume_swings(claims, enrollment, params).select("payer_id", "year")


# --- counts and reports -------------------------------------------------------------------

def _one(check_id: str, agg: DataFrame) -> DataFrame:
    return agg.select(
        F.lit(check_id).alias("check_id"),
        F.coalesce(F.col("issue_count"), F.lit(0)).cast("bigint").alias("issue_count"),
        F.coalesce(F.col("denominator"), F.lit(0)).cast("bigint").alias("denominator"),
    )


def with_coverage(claims: DataFrame, enrollment: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of every claims row, and what its member's enrollment says of it: ``orphan`` and ``uncovered``."""
    date = F.col("service_date")
    rows = claims.select("member_id", (F.year(date) * 12 + F.month(date) - 1).alias("_month"), *columns)
    unknown = F.col("months").isNull()
    return rows.join(covered_months(enrollment), "member_id", "left").withColumn("orphan", unknown).withColumn(
        "uncovered", F.coalesce(~unknown & ~F.array_contains("months", F.col("_month")), F.lit(False))).drop("months", "_month")


def check_counts(tables: Tables, params: Params = DEFAULT) -> DataFrame:
    """``(check_id, issue_count, denominator)`` for all 13 checks; always 13 rows.

    One pass over the claims serves all rules on single rows and on their members' enrollment.
    """
    claims, enrollment = tables.claims, tables.enrollment
    flags = [F.coalesce(r.predicate(params), F.lit(False)).alias(r.rule.check_id) for r in ROW_RULES]
    rows = with_coverage(claims, enrollment, *flags).withColumnsRenamed({"orphan": "DQ008", "uncovered": "DQ009"})
    ids = [*[r.rule.check_id for r in ROW_RULES], "DQ008", "DQ009"]
    by_row = rows.agg(F.count(F.lit(1)).alias("denominator"), *[F.count_if(c).alias(c) for c in ids])
    repeats = claims.groupBy("claim_id").agg(F.count(F.lit(1)).alias("rows"))
    cells = volume_cells(claims, enrollment, params)
    parts = [
        _one("DQ001", repeats.agg(F.sum(F.col("rows") - 1).alias("issue_count"), F.sum("rows").alias("denominator"))),
        _one("DQ010", merge_rows(dq_coverage_gaps(enrollment).agg(F.count(F.lit(1)).alias("issue_count")),
                                enrollment.agg(F.count_distinct("member_id").alias("denominator")))),
        _one("DQ012", thin_cells(cells, params).agg(
            F.count_if("flagged").alias("issue_count"), F.count("provider_org_id").alias("denominator"))),
        _one("DQ013", volume_swings(cells, params).agg(
            F.count_if("flagged").alias("issue_count"), F.count_if("defined").alias("denominator"))),
    ]
    out = by_row.unpivot("denominator", ids, "check_id", "issue_count").select(
        "check_id", F.col("issue_count").cast("bigint"), F.col("denominator").cast("bigint"))
    for p in parts:
        out = out.unionByName(p)
    return out


def rules_frame(spark, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rule metadata as a small DataFrame (one row per check)."""
    rows = [
        (r.check_id, r.check_name, r.dimension, r.severity, r.resolved, r.entity_type, r.handling, r.description,
         r.follow_up, SEVERITY_ORDER.index(r.severity) + 1)
        for r in rules
    ]
    schema = ("check_id string, check_name string, dimension string, severity string, resolved boolean, "
              "entity_type string, handling string, description string, recommended_follow_up string, "
              "severity_rank int")
    return spark.createDataFrame(rows, schema)


def run_checks(tables: Tables, params: Params = DEFAULT) -> DataFrame:
    """One row per check with its dimension, severity, issue count and denominator."""
    meta = rules_frame(tables.claims.sparkSession)
    return check_counts(tables, params).join(meta, "check_id").select(
        "check_id", "dimension", "severity", "issue_count", "denominator"
    )


def _status() -> Column:
    return (
        F.when(F.col("issue_count") == 0, F.lit("PASS"))
        .when(F.col("severity").isin("LOW", "INFO"), F.lit("REVIEW"))
        .otherwise(F.lit("FAIL"))
    )


def _affected_pct() -> Column:
    return F.coalesce(F.bround(ratio(F.col("issue_count") * 100, "denominator"), 4), F.lit(0.0))


def validation_summary(tables: Tables, params: Params = DEFAULT) -> DataFrame:
    """One row per check: status, affected percentage, resolved count, notes and a rank.

    Status is PASS at zero issues, REVIEW for a LOW or INFO finding, else FAIL. The rank orders by
    severity, then issue count descending, then check id. The window spans the 13 check rows only.
    """
    meta = rules_frame(tables.claims.sparkSession)
    s = check_counts(tables, params).join(meta, "check_id")
    rank = F.row_number().over(
        Window.orderBy(F.col("severity_rank"), F.col("issue_count").desc(), F.col("check_id"))
    )
    return s.select(
        "check_id", "check_name", "dimension", "severity", _status().alias("status"), "issue_count", "denominator",
        _affected_pct().alias("affected_pct"), "handling",
        F.when(F.col("resolved"), F.col("issue_count")).otherwise(F.lit(0)).cast("bigint").alias("resolved_count"),
        "description", "recommended_follow_up", rank.cast("int").alias("rank"),
    )


SUMMARY_COLUMNS = ["check_id", "dimension", "severity", "status", "issue_count", "denominator", "affected_pct",
                   "resolved_count"]


def _user_rows(counts: DataFrame, dimension: str) -> DataFrame:
    """Summary rows of user rules from ``(check_id, severity, issue_count, denominator)``."""
    return counts.withColumn("dimension", F.lit(dimension)).withColumn("status", _status()).withColumn(
        "affected_pct", _affected_pct()).withColumn("resolved_count", F.lit(0).cast("bigint")).select(SUMMARY_COLUMNS)


def custom_checks(tables: Tables, rules: Sequence[UserRule | TableRule], params: Params = DEFAULT) -> DataFrame:
    """The summary of the 13 checks with one more row per user rule, also for one without findings.

    The rules on single rows of a table share one pass over it.
    """
    out = validation_summary(tables, params).select(SUMMARY_COLUMNS)
    row_rules = [r for r in rules if isinstance(r, UserRule)]
    for table in sorted({r.table for r in row_rules}):
        own = [r for r in row_rules if r.table == table]
        counts = getattr(tables, table).agg(
            F.count(F.lit(1)).alias("denominator"), *[F.count_if(F.expr(r.condition)).alias(r.check_id) for r in own]
        )
        severity = F.create_map(*[F.lit(v) for r in own for v in (r.check_id, r.severity)])[F.col("check_id")]
        rows = counts.unpivot("denominator", [r.check_id for r in own], "check_id", "issue_count")
        out = out.unionByName(_user_rows(rows.withColumn("severity", severity), table))
    for r in rules:
        if isinstance(r, TableRule):
            counts = r.counts(tables).select(F.lit(r.check_id).alias("check_id"), F.lit(r.severity).alias("severity"), "*")
            out = out.unionByName(_user_rows(counts, r.dimension))
    return out


def rule_findings(tables: Tables, rules: Sequence[TableRule]) -> DataFrame:
    """Every entity that the rules flag, without limit, each with its rule's ``denominator``."""
    found = [with_totals(r.findings(tables).drop("check_name"), r.counts(tables).select("denominator")) for r in rules]
    return reduce(DataFrame.unionByName, found)


ISSUE_COLUMNS = ["check_id", "check_name", "severity", "entity_type", "entity_id", "detail"]


def _hits(rows: DataFrame, entity_id: str, found: list[tuple[list[Column], Column, Column]]) -> DataFrame:
    """One pass over ``rows``: an issue for each ``(labels, predicate, detail)`` whose predicate is true."""
    names = ISSUE_COLUMNS[:4]
    issues = [F.when(predicate, F.struct(*[c.alias(n) for c, n in zip(labels, names, strict=True)], detail.alias("detail")))
              for labels, predicate, detail in found]
    hit = F.explode(F.filter(F.array(*issues), lambda h: h.isNotNull())).alias("hit")
    return rows.select(F.col(entity_id).alias("entity_id"), hit).select("hit.*", "entity_id").select(ISSUE_COLUMNS)


def _labels(rule: Rule) -> list[Column]:
    return [F.lit(v) for v in (rule.check_id, rule.check_name, rule.severity, rule.entity_type)]


def table_issues(tables: Tables, params: Params = DEFAULT) -> list[DataFrame]:
    """The flagged entities of each check that looks beyond single claims rows."""
    claims, enrollment = tables.claims, tables.enrollment
    counts = F.concat(F.lit("claims "), F.col("claims").cast("string"), F.lit(", member-months "),
                      F.col("member_months").cast("string"))
    found = [
        (DQ001, dq_duplicates(claims), F.col("claim_id"),
         F.concat(F.lit("claim_id on "), F.col("occurrences").cast("string"), F.lit(" rows"))),
        (DQ010, dq_coverage_gaps(enrollment), F.col("member_id"),
         F.concat(F.col("months").cast("string"), F.lit(" months enrolled over a "), F.col("span").cast("string"),
                  F.lit("-month span"))),
        (DQ012, dq_thin_cells(claims, enrollment, params),
         F.concat_ws("|", "payer_id", "provider_org_id", F.col("year").cast("string")), counts),
        (DQ013, dq_volume_swings(claims, enrollment, params),
         F.concat_ws("|", "payer_id", F.col("year").cast("string")), counts),
    ]
    return [rows.select(*[c.alias(n) for c, n in zip([*_labels(rule), entity, detail], ISSUE_COLUMNS, strict=True)])
            for rule, rows, entity, detail in found]


def issue_detail(tables: Tables, params: Params = DEFAULT, rules: Sequence[UserRule | TableRule] = ()) -> DataFrame:
    """Up to ``detail_rows_per_check`` detail rows per check or user rule, the first by entity id then detail.

    All rules on single rows share one pass over their table. Members' coverage is looked up in a pass of its own, as
    that join may shuffle the claims: only their ids and dates take part. Each task keeps only its own first rows
    of a check before they meet, so no check's findings are gathered whole.
    """
    own = {"claims": [(_labels(r.rule), r.predicate(params), r.detail(params)) for r in ROW_RULES], "enrollment": []}
    for r in [r for r in rules if isinstance(r, UserRule)]:
        entity = "claim" if r.table == "claims" else "member"
        own[r.table].append(([F.lit(v) for v in (r.check_id, r.check_id, r.severity, entity)], F.expr(r.condition), F.lit(r.condition)))
    coverage = [
        (_labels(DQ008), F.col("orphan"), F.concat(F.lit("member "), F.col("member_id"), F.lit(" not in enrollment"))),
        (_labels(DQ009), F.col("uncovered"), F.concat(F.lit("no enrollment in "), month_label("service_date")))]
    covered = with_coverage(tables.claims, tables.enrollment, F.col("claim_id"), F.col("service_date"))
    found = [_hits(tables.claims, "claim_id", own["claims"]), _hits(covered, "claim_id", coverage), *table_issues(tables, params),
             *[r.findings(tables) for r in rules if isinstance(r, TableRule)]]
    if own["enrollment"]:
        found.append(_hits(tables.enrollment, "member_id", own["enrollment"]))
    first = Window.partitionBy("check_id").orderBy(F.col("entity_id").asc_nulls_last(), F.col("detail").asc_nulls_last())
    issues = reduce(DataFrame.unionByName, found).withColumn("place", F.row_number().over(first))
    return issues.where(F.col("place") <= params.detail_rows_per_check).select(ISSUE_COLUMNS)


def issue_rates(summary: DataFrame) -> DataFrame:
    """Claim-level checks that found issues, ranked by affected share (ties by check id)."""
    s = summary.where((F.col("dimension") == "claims") & (F.col("issue_count") > 0))
    rank = F.row_number().over(Window.orderBy(F.col("affected_pct").desc(), F.col("check_id")))
    return s.select("check_id", "severity", "issue_count", "affected_pct", rank.cast("int").alias("rank"))


def issue_resolution(summary: DataFrame) -> DataFrame:
    """Found and resolved counts of claim-level checks that found issues, plus a total row."""
    s = summary.where((F.col("dimension") == "claims") & (F.col("issue_count") > 0))
    rows = s.select("check_id", F.col("issue_count").alias("found"), F.col("resolved_count").alias("resolved"))
    total = s.agg(
        F.lit(None).cast("string").alias("check_id"),
        F.coalesce(F.sum("issue_count"), F.lit(0)).cast("bigint").alias("found"),
        F.coalesce(F.sum("resolved_count"), F.lit(0)).cast("bigint").alias("resolved"),
    )
    return rows.unionByName(total)


def quality_scorecard(summary: DataFrame, claims: DataFrame) -> DataFrame:
    """One row: checks by status, issue totals (overlapping checks add up), clean share of claims."""
    agg = summary.agg(
        F.count_if(F.col("status") == "FAIL").alias("checks_failed"),
        F.count_if(F.col("status") == "REVIEW").alias("checks_review"),
        F.count_if(F.col("status") == "PASS").alias("checks_passed"),
        F.coalesce(F.sum("issue_count"), F.lit(0)).cast("bigint").alias("total_issues"),
        F.coalesce(F.sum(F.when(F.col("severity") == "CRITICAL", F.col("issue_count"))), F.lit(0)).cast("bigint")
        .alias("critical_issues"),
        F.coalesce(F.sum(F.when(F.col("dimension") == "claims", F.col("issue_count"))), F.lit(0)).cast("bigint")
        .alias("claim_found"),
        F.coalesce(F.sum(F.when(F.col("dimension") == "claims", F.col("resolved_count"))), F.lit(0)).cast("bigint")
        .alias("claim_resolved"),
    )
    n = claims.agg(F.count(F.lit(1)).alias("n_claims"))
    return merge_rows(agg, n).select(
        F.col("checks_failed").cast("bigint"), F.col("checks_review").cast("bigint"),
        F.col("checks_passed").cast("bigint"), "total_issues", "critical_issues",
        (F.lit(1.0) - ratio("critical_issues", "n_claims")).alias("clean_share"),
        "claim_found", "claim_resolved",
    )
