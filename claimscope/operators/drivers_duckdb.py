"""Independent DuckDB formulations of the growth drivers and findings, used by the tests to
cross-check the Spark plans. Default parameters: y0 2021, y1 2022, T 50,000, target 0.034, the
adjusted view (every payer with a flagged year held out) unless a name says otherwise."""

from __future__ import annotations

from claimscope.operators.cleaning_duckdb import payer_year_facts, pooled_facts
from claimscope.operators.growth_duckdb import category_trends_sql, provider_cost_growth_sql

PROVIDER_CATEGORY_CTE = """
pc_sums AS (
    SELECT provider_org_id, service_category,
           count(*) FILTER (WHERE year = 2021) AS n0, count(*) FILTER (WHERE year = 2022) AS n1,
           sum(least(allowed_amount, 50000)) FILTER (WHERE year = 2021) AS t0,
           sum(least(allowed_amount, 50000)) FILTER (WHERE year = 2022) AS t1
    FROM analytic WHERE provider_org_id IS NOT NULL AND year IN (2021, 2022)
    GROUP BY provider_org_id, service_category
),
pc_mm AS (
    SELECT provider_org_id, count(*) FILTER (WHERE year = 2021) AS mm0, count(*) FILTER (WHERE year = 2022) AS mm1
    FROM fact_enrollment WHERE provider_org_id IS NOT NULL GROUP BY provider_org_id
),
pc_pmpm AS (
    SELECT s.provider_org_id, s.service_category,
           CASE WHEN n0 > 0 THEN CAST(t0 AS DOUBLE) / nullif(mm0, 0) END AS pmpm_start,
           CASE WHEN n1 > 0 THEN CAST(t1 AS DOUBLE) / nullif(mm1, 0) END AS pmpm_end
    FROM pc_sums s LEFT JOIN pc_mm m USING (provider_org_id)
),
provider_category AS (
    SELECT *, pmpm_end / nullif(pmpm_start, 0) - 1 AS growth FROM pc_pmpm
)"""

PROVIDER_CATEGORY = f"""
WITH {pooled_facts()},{PROVIDER_CATEGORY_CTE}
SELECT provider_org_id, service_category, pmpm_start, pmpm_end, growth FROM provider_category
"""

PAYER_CATEGORY = f"""
WITH {payer_year_facts()},
pay_sums AS (
    SELECT payer_id, service_category,
           count(*) FILTER (WHERE year = 2021) AS n0, count(*) FILTER (WHERE year = 2022) AS n1,
           sum(least(allowed_amount, 50000)) FILTER (WHERE year = 2021) AS t0,
           sum(least(allowed_amount, 50000)) FILTER (WHERE year = 2022) AS t1
    FROM analytic WHERE payer_id IS NOT NULL AND year IN (2021, 2022)
    GROUP BY payer_id, service_category
),
pay_mm AS (
    SELECT payer_id, count(*) FILTER (WHERE year = 2021) AS mm0, count(*) FILTER (WHERE year = 2022) AS mm1
    FROM fact_enrollment WHERE payer_id IS NOT NULL GROUP BY payer_id
),
pay_pmpm AS (
    SELECT s.payer_id, s.service_category,
           CASE WHEN n0 > 0 THEN CAST(t0 AS DOUBLE) / nullif(mm0, 0) END AS pmpm_start,
           CASE WHEN n1 > 0 THEN CAST(t1 AS DOUBLE) / nullif(mm1, 0) END AS pmpm_end
    FROM pay_sums s LEFT JOIN pay_mm m USING (payer_id)
)
SELECT payer_id, service_category, pmpm_start, pmpm_end, pmpm_end / nullif(pmpm_start, 0) - 1 AS growth
FROM pay_pmpm
"""

PRICE_VOLUME = f"""
WITH {pooled_facts()},
pv_sums AS (
    SELECT service_category,
           count(*) FILTER (WHERE year = 2021) AS n0, count(*) FILTER (WHERE year = 2022) AS n1,
           sum(least(allowed_amount, 50000)) FILTER (WHERE year = 2021) AS t0,
           sum(least(allowed_amount, 50000)) FILTER (WHERE year = 2022) AS t1
    FROM analytic WHERE year IN (2021, 2022) GROUP BY service_category
    HAVING count(*) FILTER (WHERE year = 2021) > 0 AND count(*) FILTER (WHERE year = 2022) > 0
),
pv_mm AS (
    SELECT count(*) FILTER (WHERE year = 2021) AS mm0, count(*) FILTER (WHERE year = 2022) AS mm1
    FROM fact_enrollment
),
pv AS (
    SELECT service_category,
           (CAST(n1 AS DOUBLE) / nullif(mm1, 0)) / nullif(CAST(n0 AS DOUBLE) / nullif(mm0, 0), 0) - 1 AS util_growth,
           (CAST(t1 AS DOUBLE) / n1) / nullif(CAST(t0 AS DOUBLE) / n0, 0) - 1 AS price_growth,
           (CAST(t1 AS DOUBLE) / nullif(mm1, 0)) / nullif(CAST(t0 AS DOUBLE) / nullif(mm0, 0), 0) - 1 AS pmpm_growth
    FROM pv_sums, pv_mm
)
SELECT service_category, util_growth, price_growth, pmpm_growth, util_growth AS util_pts,
       pmpm_growth - util_growth AS price_pts
FROM pv
"""

GROWTH_PROFILE_CTE = """
gp_pairs AS (
    SELECT *, pmpm_end - pmpm_start AS delta FROM provider_category WHERE service_category <> 'Unclassified'
),
gp_top AS (
    SELECT provider_org_id, service_category AS top_category, delta,
           row_number() OVER (PARTITION BY provider_org_id ORDER BY delta DESC, service_category) AS r
    FROM gp_pairs WHERE delta > 0
),
growth_profile AS (
    SELECT p.provider_org_id, count(*) FILTER (WHERE p.growth > 0.034) AS n_above_target,
           count(*) AS n_categories, any_value(t.top_category) AS top_category,
           any_value(t.delta) / sum(CASE WHEN p.delta > 0 THEN p.delta END) AS top_category_dollar_share
    FROM gp_pairs p LEFT JOIN gp_top t ON t.provider_org_id = p.provider_org_id AND t.r = 1
    GROUP BY p.provider_org_id
)"""

GROWTH_PROFILE = f"""
WITH {pooled_facts()},{PROVIDER_CATEGORY_CTE},{GROWTH_PROFILE_CTE}
SELECT provider_org_id, n_above_target, n_categories, top_category, top_category_dollar_share FROM growth_profile
"""

CATEGORY_DRIVERS_CTE = """
category_drivers AS (
    SELECT service_category, pmpm_growth, coalesce(pmpm_growth > 0.034, false) AS above_target,
           CAST(row_number() OVER (ORDER BY pmpm_growth DESC NULLS LAST, service_category) AS INTEGER) AS rank
    FROM (
        SELECT service_category,
               any_value(truncated_pmpm) FILTER (WHERE year = 2022)
                 / nullif(any_value(truncated_pmpm) FILTER (WHERE year = 2021), 0) - 1 AS pmpm_growth
        FROM category_trends WHERE service_category <> 'Unclassified' AND year IN (2021, 2022)
        GROUP BY service_category
    )
)"""

CATEGORY_DRIVERS = f"""
{category_trends_sql(pooled_facts())},{CATEGORY_DRIVERS_CTE}
SELECT service_category, pmpm_growth, above_target, rank FROM category_drivers
"""

UTILIZATION_RANKING = f"""
{category_trends_sql(pooled_facts())}
SELECT service_category, utilization_per_1000_mm,
       CAST(row_number() OVER (ORDER BY utilization_per_1000_mm DESC NULLS LAST, service_category) AS INTEGER) AS rank
FROM category_trends WHERE year = 2022 AND service_category <> 'Unclassified'
"""

PROVIDER_VERDICTS = f"""
WITH pv AS (
    SELECT DISTINCT provider_org_id, provider_org_name, cagr_truncated, cagr_exceeds_target
    FROM ({provider_cost_growth_sql(pooled_facts())})
)
SELECT provider_org_id, provider_org_name, cagr_truncated, cagr_exceeds_target,
       CAST(row_number() OVER (ORDER BY cagr_truncated DESC NULLS LAST, provider_org_id) AS INTEGER) AS rank,
       count(*) FILTER (WHERE cagr_exceeds_target) OVER () AS n_above, count(*) OVER () AS n_total
FROM pv
"""

GROWTH_PATTERN = f"""
WITH {pooled_facts()},{PROVIDER_CATEGORY_CTE},{GROWTH_PROFILE_CTE},
above AS (
    SELECT DISTINCT provider_org_id FROM ({provider_cost_growth_sql(pooled_facts())}) WHERE cagr_exceeds_target
)
SELECT g.provider_org_id, CAST(n_above_target AS DOUBLE) / n_categories AS breadth, top_category,
       top_category_dollar_share,
       CASE WHEN CAST(n_above_target AS DOUBLE) / n_categories >= 0.75 THEN 'broad-based'
            WHEN top_category_dollar_share >= 0.55 THEN 'concentrated' ELSE 'mixed' END AS pattern
FROM growth_profile g JOIN above a USING (provider_org_id)
"""

SUBMISSION_RECONCILIATION = """
WITH loaded AS (SELECT batch_id, count(*) AS n FROM claims GROUP BY batch_id)
SELECT b.batch_id, b.payer_id, b.declared_rows, coalesce(l.n, 0) AS loaded_rows,
       coalesce(l.n, 0) - b.declared_rows AS difference, coalesce(l.n, 0) - b.declared_rows = 0 AS matches
FROM claim_batch b LEFT JOIN loaded l USING (batch_id)
"""
