"""Ready-to-run queries over a folder of input tables.

Each function takes a Spark session and the folder holding the Parquet tables
(``claims.parquet``, ``enrollment.parquet``, ...), runs one operator with the default
parameters and returns its lazy result in a fixed set of columns. They are the command-line and
scheduling surface of the library; the operators they call take DataFrames and parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import (
    cleaning, concentration, drivers, findings, quality, table_rules, transforms, trends,
)
from claimscope.params import DEFAULT
from claimscope.plans import catalog, jobs
from claimscope.plans.metric_tables import metric_tables as build_metric_tables
from claimscope.plans.metric_tables import row_counts
from claimscope.plans.views import ADJUSTED, RAW, flagged_cells, payer_year_facts, pooled_facts
from claimscope.sources.dimensions import dimension_usage
from claimscope.sources.schemas import CLAIM_COLUMNS
from claimscope.sources.sinks import output_root
from claimscope.sources.tables import Tables, load_tables, read_table, table_path

FACTS = ("claims", "enrollment")


def _tables(spark: SparkSession, data_dir: str, *names: str) -> Tables:
    return load_tables(spark, data_dir, names or FACTS)


def _claims(df: DataFrame) -> DataFrame:
    return df.select(CLAIM_COLUMNS)


# --- data-quality checks --------------------------------------------------------------------

def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim ids submitted on more than one row, with their row counts."""
    return quality.dq_duplicates(_tables(spark, data_dir, "claims").claims)


def dq_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows with a negative allowed or paid amount."""
    return quality.dq_negative(_tables(spark, data_dir, "claims").claims)


def dq_overpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows paid above allowed by more than a cent."""
    return quality.dq_overpaid(_tables(spark, data_dir, "claims").claims)


def dq_no_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows without a payer."""
    return quality.dq_no_payer(_tables(spark, data_dir, "claims").claims)


def dq_no_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows without a provider organisation."""
    return quality.dq_no_provider(_tables(spark, data_dir, "claims").claims)


def dq_no_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows without a service category."""
    return quality.dq_no_category(_tables(spark, data_dir, "claims").claims)


def dq_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows with a missing or out-of-window service date, or received before service."""
    return quality.dq_bad_dates(_tables(spark, data_dir, "claims").claims)


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows of members absent from enrollment."""
    t = _tables(spark, data_dir)
    return quality.dq_orphans(t.claims, t.enrollment)


def dq_uncovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims of enrolled members in a month they were not covered."""
    t = _tables(spark, data_dir)
    return quality.dq_uncovered(t.claims, t.enrollment)


def dq_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose enrolled months are not contiguous."""
    return quality.dq_coverage_gaps(_tables(spark, data_dir, "enrollment").enrollment)


def dq_high_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows above the high-cost review threshold."""
    return quality.dq_high_cost(_tables(spark, data_dir, "claims").claims)


def dq_thin_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer-provider-years with far fewer claims per member-month than the pair's median."""
    t = _tables(spark, data_dir)
    return quality.dq_thin_cells(t.claims, t.enrollment)


def dq_volume_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer-years whose claims per member-month swung sharply from the previous year."""
    t = _tables(spark, data_dir)
    return quality.dq_volume_swings(t.claims, t.enrollment)


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue count and denominator of all 13 checks."""
    return quality.run_checks(_tables(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per check with status, affected share and resolved count."""
    return quality.validation_summary(_tables(spark, data_dir))


def issue_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 1,000 detail rows per check."""
    return quality.issue_detail(_tables(spark, data_dir))


def issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-level checks with findings, ranked by affected share."""
    return quality.issue_rates(quality.validation_summary(_tables(spark, data_dir)))


def issue_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Found versus resolved counts of claim-level checks, with a total."""
    return quality.issue_resolution(quality.validation_summary(_tables(spark, data_dir)))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data-quality scorecard."""
    t = _tables(spark, data_dir)
    return quality.quality_scorecard(quality.validation_summary(t), t.claims)


REVIEW_RULES = (
    quality.UserRule("USR01", "claims", "HIGH", "claim_status = 'Denied' AND paid_amount > 0"),
    quality.UserRule("USR02", "claims", "MEDIUM", "abs(allowed_amount - (paid_amount + member_cost_share)) > 0.01"),
    quality.UserRule("USR03", "claims", "LOW", "datediff(received_date, service_date) > 365"),
    quality.UserRule("USR04", "enrollment", "MEDIUM", "provider_org_id IS NULL"),
)


CROSS_TABLE_RULES = (
    quality.TableRule("USR11", "enrollment", "MEDIUM", "member-month", table_rules.repeated_member_months),
    quality.TableRule("USR12", "claims", "MEDIUM", "claim", table_rules.unlisted_categories),
    quality.TableRule("USR13", "claims+claim_batch", "HIGH", "batch", table_rules.misdeclared_batches),
    quality.TableRule("USR14", "claims+enrollment", "LOW", "member-year", table_rules.years_without_claims),
)


def cross_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that rules over several rows or tables flag."""
    return quality.rule_findings(_tables(spark, data_dir, "claims", "enrollment", "claim_batch", "service_category"), CROSS_TABLE_RULES)


def custom_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 checks and four rules of a claims reviewer in one summary."""
    return quality.custom_checks(_tables(spark, data_dir), REVIEW_RULES)


# --- cleaning ---------------------------------------------------------------------------------

def dedupe_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per claim id: the first submitted copy."""
    return _claims(cleaning.dedupe_claims(_tables(spark, data_dir, "claims").claims))


def in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows served inside the measured years."""
    return _claims(cleaning.in_window(_tables(spark, data_dir, "claims").claims))


def valid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows with usable amounts."""
    return _claims(cleaning.valid_amounts(_tables(spark, data_dir, "claims").claims))


def enrolled_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows of members enrolled in any month."""
    t = _tables(spark, data_dir)
    return _claims(cleaning.enrolled_claims(t.claims, t.enrollment))


def label_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows with Unclassified for a missing category and the service year."""
    return cleaning.label_claims(_tables(spark, data_dir, "claims").claims).select(*CLAIM_COLUMNS, "year")


def analytic_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned claim base of the cost metrics."""
    t = _tables(spark, data_dir)
    return cleaning.analytic_claims(t.claims, t.enrollment).select(*CLAIM_COLUMNS, "year")


def flagged_payer_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer-years marked as incomplete submissions."""
    return flagged_cells(_tables(spark, data_dir))


def without_payer_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims without the flagged payer-years (enrollment is filtered alike)."""
    t = _tables(spark, data_dir)
    claims, _ = cleaning.without_payer_years(t.claims, t.enrollment, flagged_cells(t))
    return _claims(claims)


def without_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims without any payer that has a flagged year (enrollment is filtered alike)."""
    t = _tables(spark, data_dir)
    claims, _ = cleaning.without_payers(t.claims, t.enrollment, flagged_cells(t))
    return _claims(claims)


# --- growth -------------------------------------------------------------------------------------


def rolling_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payer's cost growth over rolling twelve-month periods."""
    f = pooled_facts(_tables(spark, data_dir), DEFAULT, RAW)
    return trends.rolling_growth(f.claims, f.enrollment)


def continuous_cohort_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost growth of the members covered throughout the measured years, beside that of all members."""
    f = pooled_facts(_tables(spark, data_dir), DEFAULT, RAW)
    return trends.continuous_cohort_growth(f.claims, f.enrollment)


def completed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service month's spend so far and its estimate once late claims are in."""
    return trends.completed_spend(pooled_facts(_tables(spark, data_dir), DEFAULT, RAW).claims)


def restated_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payer's growth as first published beside the growth that all claims show now."""
    t = _tables(spark, data_dir, "claims", "claim_batch", "enrollment")
    return trends.restated_growth(t.claims, t.claim_batch, t.enrollment)


def risk_adjusted_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's cost growth after adjusting for the age and coverage mix of its members."""
    f = pooled_facts(_tables(spark, data_dir), DEFAULT, RAW)
    return trends.risk_adjusted_growth(f.claims, f.enrollment)


# --- drivers ------------------------------------------------------------------------------------

def provider_category(spark: SparkSession, data_dir: str, view: str = ADJUSTED) -> DataFrame:
    """Truncated PMPM of each provider's categories in the first two years, and its growth."""
    f = pooled_facts(_tables(spark, data_dir), DEFAULT, view)
    return drivers.provider_category(f.claims, f.enrollment)


def payer_category_growth(spark: SparkSession, data_dir: str, view: str = ADJUSTED) -> DataFrame:
    """Truncated PMPM of each payer's categories in the first two years, and its growth.

    Payer-level, so the adjusted view drops only the flagged payer-years, as payer trend does.
    """
    f = payer_year_facts(_tables(spark, data_dir), DEFAULT, view)
    return drivers.payer_category(f.claims, f.enrollment)


def price_volume(spark: SparkSession, data_dir: str, view: str = ADJUSTED) -> DataFrame:
    """Utilization and price parts of each category's PMPM growth."""
    f = pooled_facts(_tables(spark, data_dir), DEFAULT, view)
    return drivers.price_volume(f.claims, f.enrollment)


def growth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: categories above target and the category driving its increase."""
    f = pooled_facts(_tables(spark, data_dir), DEFAULT, ADJUSTED)
    return drivers.growth_profile(drivers.provider_category(f.claims, f.enrollment))


# --- concentration ------------------------------------------------------------------------------

def spend_concentration(spark: SparkSession, data_dir: str, view: str = RAW) -> DataFrame:
    """Top-spender and high-cost-claim shares of spend per year and overall."""
    f = pooled_facts(_tables(spark, data_dir), DEFAULT, view)
    return concentration.spend_concentration(f.claims)


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lorenz curve of claimant spend (unadjusted)."""
    f = pooled_facts(_tables(spark, data_dir), DEFAULT, RAW)
    return concentration.lorenz_curve(f.claims)


def gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient of claimant spend (unadjusted)."""
    f = pooled_facts(_tables(spark, data_dir), DEFAULT, RAW)
    return concentration.gini(f.claims)


def concentration_by_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient of claimant spend per year, with and without payers of incomplete submissions."""
    t = _tables(spark, data_dir)
    raw, adjusted = (concentration.gini_by_period(pooled_facts(t, DEFAULT, v).claims).select(F.lit(v).alias("view"), "*")
                     for v in (RAW, ADJUSTED))
    return raw.unionByName(adjusted)


def lorenz_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Lorenz curve at the 95th member percentile and the top-spender shares (unadjusted)."""
    f = pooled_facts(_tables(spark, data_dir), DEFAULT, RAW)
    return concentration.lorenz_points(f.claims)


def facility_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimant and high-cost shares and raw versus capped PMPM per provider (unadjusted)."""
    f = pooled_facts(_tables(spark, data_dir), DEFAULT, RAW)
    return concentration.facility_case_mix(f.claims, f.enrollment)


def facility_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers ranked by high-cost share with the over-concentration flag (unadjusted)."""
    t = _tables(spark, data_dir, "claims", "enrollment", "provider_org")
    f = pooled_facts(t, DEFAULT, RAW)
    return concentration.facility_outliers(concentration.facility_case_mix(f.claims, f.enrollment), t.provider_org)


# --- findings -----------------------------------------------------------------------------------


def data_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row inventory of members, member-months, claims, payers, providers and categories."""
    t = _tables(spark, data_dir, "claims", "enrollment", "payer", "provider_org")
    return findings.data_inventory(t, pooled_facts(t, DEFAULT, RAW).claims)


# --- sources, SQL and jobs ----------------------------------------------------------------------

def _out(spark: SparkSession, name: str) -> str:
    return os.path.join(output_root(spark), "claimscope", name)


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claims read in the declared schema (unreadable dates and amounts become null)."""
    return read_table(spark, table_path(data_dir, "claims"), "claims")


COSTLY_CLAIMS_BY_PAYER = """
SELECT payer_id, count(*) AS claims, sum(allowed_amount) AS total_allowed
FROM analytic_claims
WHERE allowed_amount > :trunc AND year = :year
GROUP BY payer_id
"""


def dimensions(spark: SparkSession, data_dir: str, configured: Tables | None = None) -> DataFrame:
    """Every entry of the lookup tables in one long table, with how often the facts use it.

    ``configured`` are lookups made from lists by ``build_dimensions``; without them the folder's own are taken.
    """
    lookups = configured or load_tables(spark, data_dir, ("payer", "provider_org", "service_category", "condition_group"))
    facts = _tables(spark, data_dir)
    return dimension_usage(lookups.replace(claims=facts.claims, enrollment=facts.enrollment))


def write_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six source tables to the output folder; return their row counts."""
    t = load_tables(spark, data_dir, ("claims", "enrollment", "payer", "provider_org", "service_category",
                                      "condition_group"))
    return jobs.write_sources(spark, t, _out(spark, "sources"))


def write_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write validation summary and issue detail; return their row counts."""
    return jobs.write_validation(spark, _tables(spark, data_dir), _out(spark, "validation"))


def write_metrics(spark: SparkSession, data_dir: str, view: str = RAW) -> DataFrame:
    """Write the six metric tables of a view; return their row counts."""
    t = _tables(spark, data_dir, "claims", "enrollment", "payer", "provider_org")
    return jobs.write_metrics(spark, t, _out(spark, f"metrics_{view}"), DEFAULT, view)


def metric_tables(spark: SparkSession, data_dir: str, view: str = RAW) -> DataFrame:
    """Row counts of the six metric tables of a view, computed as one plan."""
    t = _tables(spark, data_dir, "claims", "enrollment", "payer", "provider_org")
    return row_counts(build_metric_tables(t, DEFAULT, view))


def validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and write the data-quality checks; one row of status counts and table sizes."""
    return jobs.validation_job(spark, _tables(spark, data_dir), _out(spark, "validation_job"))


def metric_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both views, write them, and return 12 row counts."""
    t = _tables(spark, data_dir, "claims", "enrollment", "payer", "provider_org")
    return jobs.metric_tables_job(spark, t, _out(spark, "metric_tables_job"))


def batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole claims job; one row per table written."""
    t = _tables(spark, data_dir, "claims", "enrollment", "payer", "provider_org", "service_category")
    return jobs.batch_job(spark, t, _out(spark, "batch_job"))


def member_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every member's coverage and spend per year, divided by year; return the written rows."""
    return jobs.write_member_years(spark, _tables(spark, data_dir), _out(spark, "member_years"))


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five SQL tables (written, analytic claims partitioned by year)."""
    t = _tables(spark, data_dir, "claims", "enrollment", "payer", "provider_org", "service_category")
    return catalog.publish_tables(spark, t, DEFAULT, _out(spark, "published"))


def _published(spark: SparkSession, data_dir: str) -> None:
    t = _tables(spark, data_dir, "claims", "enrollment", "payer", "provider_org", "service_category")
    catalog.publish_tables(spark, t, DEFAULT)


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL text with two parameters: each payer's claims above the threshold in the last measured year."""
    _published(spark, data_dir)
    return catalog.run_sql(spark, COSTLY_CLAIMS_BY_PAYER, {**catalog.default_args(), "year": DEFAULT.last_year})


def sql_member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored SQL: member-months by payer and year."""
    _published(spark, data_dir)
    return catalog.run_sql(spark, "member_months")


def sql_payer_pmpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored SQL: payer-year spend and PMPMs with the truncation parameter."""
    _published(spark, data_dir)
    return catalog.run_sql(spark, "pmpm_by_payer", catalog.default_args())


def sql_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored SQL: category-year spend, truncated PMPM and utilization."""
    _published(spark, data_dir)
    return catalog.run_sql(spark, "service_category_trends", catalog.default_args())


# --- transforms ---------------------------------------------------------------------------------

TRANSFORMED = [c for c in CLAIM_COLUMNS if c != "condition_group"]


def expand_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage spans (with an optional gap month) expanded to member-months."""
    e = _tables(spark, data_dir, "enrollment").enrollment
    return transforms.expand_coverage(transforms.coverage_spans(e))


def enrich_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment rows with line of business, region, base PMPM and trend rates."""
    t = _tables(spark, data_dir, "enrollment", "payer", "provider_org")
    return transforms.enrich_members(t.enrollment, t.payer, t.provider_org)


def expected_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected claims and dollars per payer, provider, year and category."""
    t = _tables(spark, data_dir, "enrollment", "payer", "provider_org", "service_category")
    return transforms.expected_cost(t.enrollment, t.payer, t.provider_org, t.service_category)


def split_cost_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with cost share and paid recomputed from the line-of-business rates."""
    return transforms.split_cost_share(_tables(spark, data_dir, "claims").claims).select(TRANSFORMED)


def sample_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 2% cohort of members with one enrolled month each."""
    return transforms.sample_cohort(_tables(spark, data_dir, "enrollment").enrollment)


def reattribute_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims after moving 45% of high-cost members to ORG0042 (enrollment moves alike)."""
    t = _tables(spark, data_dir, "claims", "enrollment", "provider_org")
    claims, _ = transforms.reattribute_members(t.claims, t.enrollment, t.provider_org)
    return claims.select(TRANSFORMED)


def inject_field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with field defects planted at the configured rates."""
    return transforms.inject_field_faults(_tables(spark, data_dir, "claims").claims).select(TRANSFORMED)


def inject_row_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with orphan copies and exact duplicates appended."""
    t = _tables(spark, data_dir)
    return transforms.inject_row_faults(t.claims, t.enrollment).select(TRANSFORMED)


def thin_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with 55% of PAY007's 2023 rows kept."""
    return transforms.thin_submission(_tables(spark, data_dir, "claims").claims).select(TRANSFORMED)


__all__ = [n for n, v in list(globals().items()) if callable(v) and getattr(v, "__module__", "") == __name__ and not n.startswith("_")]
