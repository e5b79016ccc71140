"""Independent DuckDB formulations of the deterministic table transforms, used by the tests to
cross-check the Spark plans."""

from __future__ import annotations

ENRICHED_MEMBERS = """
SELECT e.member_id, e.enrollment_month, e.payer_id, e.provider_org_id,
       CASE p.payer_type WHEN 'Commercial' THEN 'Commercial' WHEN 'Medicaid' THEN 'Medicaid'
                         WHEN 'Medicare' THEN 'Medicare Advantage' END AS line_of_business,
       o.region, p.base_pmpm, p.annual_trend, o.org_trend_adj
FROM enrollment e
LEFT JOIN payer p ON p.payer_id = e.payer_id
LEFT JOIN provider_org o ON o.provider_org_id = e.provider_org_id
"""

EXPANDED_COVERAGE = """
WITH months AS (
    SELECT DISTINCT member_id, CAST(substr(enrollment_month, 1, 4) AS INTEGER) * 12
                               + CAST(substr(enrollment_month, 6, 2) AS INTEGER) - 1 AS m
    FROM enrollment WHERE regexp_full_match(enrollment_month, '[0-9]{4}-(0[1-9]|1[0-2])')
),
spans AS (
    SELECT member_id, min(m) AS s, max(m) AS e, count(*) AS n FROM months GROUP BY member_id
),
gaps AS (
    SELECT sp.member_id, g.m AS gap
    FROM spans sp, LATERAL (SELECT unnest(range(sp.s, sp.e + 1)) AS m) g
    WHERE sp.e - sp.s + 1 - sp.n = 1
      AND NOT EXISTS (SELECT 1 FROM months x WHERE x.member_id = sp.member_id AND x.m = g.m)
),
expanded AS (
    SELECT sp.member_id, g.m FROM spans sp, LATERAL (SELECT unnest(range(sp.s, sp.e + 1)) AS m) g
    WHERE NOT EXISTS (SELECT 1 FROM gaps x WHERE x.member_id = sp.member_id AND x.gap = g.m)
)
SELECT member_id, printf('%04d-%02d', m // 12, m % 12 + 1) AS enrollment_month, CAST(m // 12 AS INTEGER) AS year
FROM expanded
"""

EXPECTED_COST = """
WITH cells AS (
    SELECT payer_id, provider_org_id, year, count(*) AS member_months FROM enrollment
    WHERE payer_id IS NOT NULL AND provider_org_id IS NOT NULL AND year IS NOT NULL
    GROUP BY payer_id, provider_org_id, year
),
cats AS (
    SELECT service_category, share / sum(share) OVER () AS s, mean_allowed AS m, extra_trend AS e
    FROM service_category
),
w AS (SELECT sum(s * m) AS sm, sum(s * m * e) / sum(s * m) AS e_bar FROM cats),
grid AS (
    SELECT c.payer_id, c.provider_org_id, c.year, k.service_category, c.member_months,
           k.s * p.base_pmpm / w.sm * pow(1 + (p.annual_trend + o.org_trend_adj) / 2, c.year - 2021) AS claims_per_mm,
           k.m * pow(1 + (p.annual_trend + o.org_trend_adj) / 2, c.year - 2021)
               * pow(1 + k.e - w.e_bar, c.year - 2021) AS price
    FROM cells c JOIN payer p USING (payer_id) JOIN provider_org o USING (provider_org_id), cats k, w
)
SELECT payer_id, provider_org_id, year, service_category, member_months, claims_per_mm, price,
       claims_per_mm * member_months AS expected_claims, claims_per_mm * member_months * price AS expected_allowed
FROM grid
"""

SPLIT_COST_SHARE = """
WITH r AS (
    SELECT *, CASE line_of_business WHEN 'Commercial' THEN 0.18 WHEN 'Medicaid' THEN 0.01
                                    WHEN 'Medicare Advantage' THEN 0.08 END AS rate
    FROM claims
),
s AS (SELECT *, round_even(allowed_amount * rate, 2) AS share FROM r)
SELECT claim_id, member_id, payer_id, provider_org_id, line_of_business, region, service_date, service_category,
       allowed_amount,
       CAST(CASE WHEN allowed_amount IS NULL OR rate IS NULL THEN NULL
                 WHEN claim_status = 'Denied' THEN 0 ELSE allowed_amount - share END AS DECIMAL(18,2)) AS paid_amount,
       CAST(CASE WHEN allowed_amount IS NULL OR rate IS NULL THEN NULL
                 WHEN claim_status = 'Denied' THEN allowed_amount ELSE share END AS DECIMAL(18,2)) AS member_cost_share,
       claim_status, received_date, batch_id
FROM s
"""
