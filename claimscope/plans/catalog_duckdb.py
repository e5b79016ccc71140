"""Independent DuckDB formulations of the stored queries over the published tables, used by the
tests to cross-check them. The analytic claims are rebuilt from the raw tables; threshold 50,000."""

from __future__ import annotations

from claimscope.operators.cleaning_duckdb import raw_facts

MEMBER_MONTHS_BY_PAYER = """
SELECT payer_id, year, count(*) AS member_months FROM enrollment GROUP BY payer_id, year
"""

PAYER_PMPM = f"""
WITH {raw_facts()},
c AS (
    SELECT payer_id, year, CAST(sum(allowed_amount) AS DECIMAL(28,2)) AS total_allowed,
           CAST(sum(paid_amount) AS DECIMAL(28,2)) AS total_paid,
           CAST(sum(least(allowed_amount, 50000)) AS DECIMAL(28,2)) AS total_allowed_trunc, count(*) AS claims
    FROM analytic GROUP BY payer_id, year
),
e AS (SELECT payer_id, year, count(*) AS member_months FROM enrollment GROUP BY payer_id, year)
SELECT e.payer_id, e.year, e.member_months, c.total_allowed, c.total_paid, c.total_allowed_trunc, c.claims,
       CAST(c.total_allowed AS DOUBLE) / e.member_months AS allowed_pmpm,
       CAST(c.total_paid AS DOUBLE) / e.member_months AS paid_pmpm,
       CAST(c.total_allowed_trunc AS DOUBLE) / e.member_months AS truncated_pmpm
FROM c JOIN e ON c.payer_id = e.payer_id AND c.year = e.year
"""

CATEGORY_YEAR_TRENDS = f"""
WITH {raw_facts()},
c AS (
    SELECT service_category, year, count(*) AS claims, CAST(sum(allowed_amount) AS DECIMAL(28,2)) AS total_allowed,
           sum(least(allowed_amount, 50000)) AS trunc
    FROM analytic GROUP BY service_category, year
),
e AS (SELECT year, count(*) AS member_months FROM enrollment GROUP BY year)
SELECT c.service_category, c.year, e.member_months, c.claims, c.total_allowed,
       CAST(c.trunc AS DOUBLE) / e.member_months AS truncated_pmpm,
       CAST(c.claims AS DOUBLE) / e.member_months * 1000 AS utilization_per_1000_mm
FROM c JOIN e ON c.year = e.year
"""
