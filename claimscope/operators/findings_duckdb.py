"""Independent DuckDB formulations of the findings, used by the tests to cross-check the Spark
plans. Default parameters; the adjusted view for verdicts, drivers and headline figures."""

from __future__ import annotations

from claimscope.operators.cleaning_duckdb import pooled_facts, raw_facts
from claimscope.operators.concentration_duckdb import SPEND_CONCENTRATION
from claimscope.operators.drivers_duckdb import CATEGORY_DRIVERS, PRICE_VOLUME, PROVIDER_CATEGORY
from claimscope.operators.growth_duckdb import (
    PAYER_COST_GROWTH_ADJUSTED, PROGRAM_SUMMARY_SELECT, program_summary_sql, provider_cost_growth_sql,
)

PAYER_VERDICTS = f"""
SELECT payer_id, any_value(payer_name) AS payer_name, any_value(cagr_truncated) AS cagr_truncated,
       CASE WHEN NOT bool_and(complete_submission) THEN 'not assessed'
            WHEN bool_or(cagr_exceeds_target) THEN 'exceeded' ELSE 'within' END AS verdict
FROM ({PAYER_COST_GROWTH_ADJUSTED}) GROUP BY payer_id
"""

DRIVER_TYPE = f"""
WITH d AS ({CATEGORY_DRIVERS}), pv AS ({PRICE_VOLUME}),
top AS (
    SELECT d.service_category, d.rank, pv.util_pts, pv.price_pts
    FROM d JOIN pv USING (service_category) WHERE d.rank <= 2
)
SELECT service_category, rank, util_pts, price_pts,
       CASE WHEN price_pts > util_pts THEN 'price' ELSE 'utilization' END AS driver,
       rank = min(rank) OVER () AS lead
FROM top
"""

TOP_PROVIDER_DRIVERS = f"""
WITH pg AS ({provider_cost_growth_sql(pooled_facts())}),
ranked AS (
    SELECT provider_org_id, any_value(cagr_truncated) AS cagr FROM pg GROUP BY provider_org_id
),
top AS (
    SELECT provider_org_id,
           CAST(row_number() OVER (ORDER BY cagr DESC, provider_org_id) AS INTEGER) AS provider_rank
    FROM ranked WHERE cagr IS NOT NULL
    QUALIFY provider_rank <= 4
),
pc AS ({PROVIDER_CATEGORY})
SELECT t.provider_org_id, t.provider_rank, s.service_category, pc.growth * 100.0 AS value_pct
FROM top t CROSS JOIN service_category s
LEFT JOIN pc ON pc.provider_org_id = t.provider_org_id AND pc.service_category = s.service_category
"""

DATA_INVENTORY = f"""
WITH {raw_facts()}
SELECT (SELECT count(DISTINCT member_id) FROM enrollment) AS n_members,
       (SELECT count(*) FROM enrollment) AS n_member_months,
       (SELECT count(*) FROM claims) AS n_claims,
       (SELECT count(DISTINCT payer_id) FROM payer) AS n_payers,
       (SELECT count(DISTINCT provider_org_id) FROM provider_org) AS n_providers,
       (SELECT count(DISTINCT service_category) FROM analytic) AS n_categories
"""

HEADLINE_KPIS = f"""
WITH s AS ({program_summary_sql(pooled_facts())}{PROGRAM_SUMMARY_SELECT}),
c AS ({SPEND_CONCENTRATION.replace(raw_facts(), pooled_facts())}),
latest AS (SELECT * FROM s WHERE yoy_growth IS NOT NULL ORDER BY year DESC LIMIT 1)
SELECT CAST((SELECT min(year) FROM s) AS INTEGER) AS first_year,
       (SELECT truncated_pmpm FROM s ORDER BY year LIMIT 1) AS first_pmpm,
       CAST((SELECT max(year) FROM s) AS INTEGER) AS last_year,
       (SELECT truncated_pmpm FROM s ORDER BY year DESC LIMIT 1) AS last_pmpm,
       CAST((SELECT year FROM latest) AS INTEGER) AS latest_year,
       (SELECT yoy_growth FROM latest) AS latest_yoy,
       (SELECT vs_target FROM latest) AS latest_vs_target,
       coalesce((SELECT exceeds_target FROM latest), false) AS latest_exceeds,
       (SELECT top_1pct_spend_share FROM c WHERE period = 'All') AS top_1pct_share,
       (SELECT top_5pct_spend_share FROM c WHERE period = 'All') AS top_5pct_share,
       (SELECT top_10pct_spend_share FROM c WHERE period = 'All') AS top_10pct_share
"""
