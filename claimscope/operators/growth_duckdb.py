"""Independent DuckDB formulations of the growth metrics, used by the tests to cross-check the
Spark plans. Default parameters: years 2021-2023, T 50,000, target 0.034."""

from __future__ import annotations

from claimscope.operators.cleaning_duckdb import payer_year_facts, pooled_facts, raw_facts

SPEND = """CAST(coalesce(sum(allowed_amount), 0) AS DECIMAL(28,2)) AS total_allowed,
       CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(28,2)) AS total_paid,
       CAST(coalesce(sum(member_cost_share), 0) AS DECIMAL(28,2)) AS member_cost_share,
       CAST(coalesce(sum(least(allowed_amount, 50000)), 0) AS DECIMAL(28,2)) AS total_allowed_trunc,
       count(*) AS claims"""


def cost_growth_sql(facts: str, keys: list[str]) -> str:
    """Cost growth of one entity (``keys``) over the facts CTE ``facts``; returns the query body."""
    k = ", ".join(keys)
    non_null = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    on = " AND ".join(f"s.{c} = m.{c}" for c in [*keys, "year"])
    sel = ", ".join(f"s.{c}" for c in keys)
    return f"""WITH {facts},
cg_spend AS (SELECT {k}, year, {SPEND} FROM analytic WHERE {non_null} GROUP BY {k}, year),
cg_mm AS (SELECT {k}, year, count(*) AS member_months FROM fact_enrollment
          WHERE {non_null} AND year IS NOT NULL GROUP BY {k}, year),
cg_cells AS (
    SELECT {sel}, s.year, s.total_allowed, s.total_paid, s.member_cost_share, s.total_allowed_trunc, s.claims,
           m.member_months,
           CAST(s.total_allowed AS DOUBLE) / m.member_months AS allowed_pmpm,
           CAST(s.total_paid AS DOUBLE) / m.member_months AS paid_pmpm,
           CAST(s.total_allowed_trunc AS DOUBLE) / m.member_months AS truncated_pmpm
    FROM cg_spend s JOIN cg_mm m ON {on}
    WHERE m.member_months > 0
),
cg_lag AS (
    SELECT *, lag(truncated_pmpm) OVER (PARTITION BY {k} ORDER BY year) AS prior_truncated_pmpm FROM cg_cells
),
cg_ends AS (
    SELECT {k}, min(year) AS first_year, max(year) AS last_year, count(*) AS points,
           arg_min(truncated_pmpm, year) AS first_value, arg_max(truncated_pmpm, year) AS last_value
    FROM cg_cells GROUP BY {k}
),
cg_cagr AS (
    SELECT {k}, first_year, last_year,
           CASE WHEN points >= 2 AND first_value > 0 AND last_year > first_year
                THEN pow(last_value / first_value, 1.0 / (last_year - first_year)) - 1 END AS cagr_truncated
    FROM cg_ends
),
cost_growth AS (
    SELECT l.*, truncated_pmpm / nullif(prior_truncated_pmpm, 0) - 1 AS yoy_growth,
           truncated_pmpm / nullif(prior_truncated_pmpm, 0) - 1 - 0.034 AS vs_target,
           coalesce(truncated_pmpm / nullif(prior_truncated_pmpm, 0) - 1 > 0.034,
                    prior_truncated_pmpm = 0 AND truncated_pmpm > 0, false) AS exceeds_target,
           g.cagr_truncated, coalesce(g.cagr_truncated > 0.034, false) AS cagr_exceeds_target,
           g.first_year, g.last_year
    FROM cg_lag l JOIN cg_cagr g USING ({k})
)"""


GROWTH_COLUMNS = (
    "total_allowed, total_paid, member_cost_share, total_allowed_trunc, claims, member_months, allowed_pmpm, "
    "paid_pmpm, truncated_pmpm, prior_truncated_pmpm, yoy_growth, vs_target, exceeds_target, cagr_truncated, "
    "cagr_exceeds_target"
)

MEMBER_MONTHS_BY_PAYER_YEAR = """
SELECT payer_id, year, count(*) AS member_months FROM enrollment
WHERE payer_id IS NOT NULL AND year IS NOT NULL GROUP BY payer_id, year
"""

MEMBER_MONTHS_BY_SEGMENT = """
SELECT year, age_band, region, line_of_business, count(*) AS member_months FROM enrollment
WHERE year IS NOT NULL AND age_band IS NOT NULL AND region IS NOT NULL AND line_of_business IS NOT NULL
GROUP BY year, age_band, region, line_of_business
"""

SPEND_BY_PAYER_YEAR = f"""
WITH {raw_facts()}
SELECT payer_id, year, {SPEND} FROM analytic WHERE payer_id IS NOT NULL GROUP BY payer_id, year
"""

PAYER_PROVIDER_COST_GROWTH = f"""
{cost_growth_sql(raw_facts(), ["payer_id", "provider_org_id"])}
SELECT payer_id, provider_org_id, year, {GROWTH_COLUMNS} FROM cost_growth
"""

PAYER_CAGR = f"""
{cost_growth_sql(raw_facts(), ["payer_id"])}
SELECT payer_id, CAST(first_year AS INTEGER) AS first_year, CAST(last_year AS INTEGER) AS last_year, cagr_truncated
FROM cg_cagr
"""

PAYER_COST_GROWTH = f"""
{cost_growth_sql(raw_facts(), ["payer_id"])}
SELECT g.payer_id, g.year, {GROWTH_COLUMNS}, p.payer_name, p.payer_type, true AS complete_submission
FROM cost_growth g LEFT JOIN payer p USING (payer_id)
"""

PAYER_COST_GROWTH_ADJUSTED = f"""
{cost_growth_sql(payer_year_facts(), ["payer_id"])}
SELECT g.payer_id, g.year, {GROWTH_COLUMNS}, p.payer_name, p.payer_type,
       g.payer_id NOT IN (SELECT payer_id FROM flagged) AS complete_submission
FROM cost_growth g LEFT JOIN payer p USING (payer_id)
"""


def provider_cost_growth_sql(facts: str) -> str:
    return f"""
{cost_growth_sql(facts, ["provider_org_id"])}
SELECT g.provider_org_id, g.year, {GROWTH_COLUMNS}, o.provider_org_name, o.region
FROM cost_growth g LEFT JOIN provider_org o USING (provider_org_id)
"""


PROVIDER_COST_GROWTH = provider_cost_growth_sql(raw_facts())
PROVIDER_COST_GROWTH_ADJUSTED = provider_cost_growth_sql(pooled_facts())

LOB_COST_GROWTH = f"""
{cost_growth_sql(raw_facts(), ["line_of_business"])}
SELECT line_of_business, year, {GROWTH_COLUMNS} FROM cost_growth
"""


def category_trends_sql(facts: str) -> str:
    return f"""WITH {facts},
ct_spend AS (SELECT service_category, year, {SPEND} FROM analytic GROUP BY service_category, year),
ct_mm AS (SELECT year, count(*) AS member_months FROM fact_enrollment WHERE year IS NOT NULL GROUP BY year),
ct_cells AS (
    SELECT s.*, m.member_months,
           CAST(s.total_allowed AS DOUBLE) / nullif(m.member_months, 0) AS allowed_pmpm,
           CAST(s.total_allowed_trunc AS DOUBLE) / nullif(m.member_months, 0) AS truncated_pmpm,
           CAST(s.claims AS DOUBLE) / nullif(m.member_months, 0) * 1000.0 AS utilization_per_1000_mm
    FROM ct_spend s LEFT JOIN ct_mm m USING (year)
),
category_trends AS (
    SELECT *,
           truncated_pmpm / nullif(lag(truncated_pmpm) OVER w, 0) - 1 AS yoy_pmpm_growth,
           utilization_per_1000_mm / nullif(lag(utilization_per_1000_mm) OVER w, 0) - 1 AS yoy_util_growth,
           truncated_pmpm / nullif(lag(truncated_pmpm) OVER w, 0) - 1 - 0.034 AS vs_target
    FROM ct_cells WINDOW w AS (PARTITION BY service_category ORDER BY year)
)"""


CATEGORY_TRENDS_COLUMNS = (
    "service_category, year, total_allowed, total_paid, member_cost_share, total_allowed_trunc, claims, "
    "member_months, allowed_pmpm, truncated_pmpm, utilization_per_1000_mm, yoy_pmpm_growth, yoy_util_growth, "
    "vs_target"
)

CATEGORY_TRENDS = f"""
{category_trends_sql(raw_facts())}
SELECT {CATEGORY_TRENDS_COLUMNS} FROM category_trends
"""


def program_summary_sql(facts: str) -> str:
    return f"""WITH {facts},
ps_spend AS (SELECT year, {SPEND} FROM analytic GROUP BY year),
ps_mm AS (SELECT year, count(*) AS member_months FROM fact_enrollment WHERE year IS NOT NULL GROUP BY year),
ps_cells AS (
    SELECT s.*, m.member_months,
           CAST(s.total_allowed AS DOUBLE) / nullif(m.member_months, 0) AS allowed_pmpm,
           CAST(s.total_paid AS DOUBLE) / nullif(m.member_months, 0) AS paid_pmpm,
           CAST(s.total_allowed_trunc AS DOUBLE) / nullif(m.member_months, 0) AS truncated_pmpm
    FROM ps_spend s LEFT JOIN ps_mm m USING (year)
),
program_summary AS (
    SELECT year, total_allowed AS total_medical_expense, total_paid, member_cost_share, total_allowed_trunc,
           claims, member_months, allowed_pmpm, paid_pmpm, truncated_pmpm,
           truncated_pmpm / nullif(lag(truncated_pmpm) OVER (ORDER BY year), 0) - 1 AS yoy_growth,
           0.034 AS target
    FROM ps_cells
)"""


PROGRAM_SUMMARY_SELECT = """
SELECT year, total_medical_expense, total_paid, member_cost_share, total_allowed_trunc, claims, member_months,
       allowed_pmpm, paid_pmpm, truncated_pmpm, yoy_growth, CAST(target AS DOUBLE) AS target,
       yoy_growth - 0.034 AS vs_target, coalesce(yoy_growth > 0.034, false) AS exceeds_target
FROM program_summary
"""

PROGRAM_SUMMARY = program_summary_sql(raw_facts()) + PROGRAM_SUMMARY_SELECT

PAYER_PROVIDER_CAGR_PCT = f"""
{cost_growth_sql(pooled_facts(), ["payer_id", "provider_org_id"])}
SELECT payer_id, provider_org_id, cagr_truncated * 100.0 AS cagr_pct FROM cg_cagr
"""
