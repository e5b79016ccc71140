"""Independent DuckDB formulations of the rolling, cohort, completion, member-year and duplicate reports, used
by the tests to cross-check the Spark plans. Default parameters: years 2021-2023, T 50,000, target 0.034."""

from __future__ import annotations

from claimscope.operators.cleaning_duckdb import COPY_ORDER, analytic_cte, pooled_facts, raw_facts
from claimscope.operators.growth_duckdb import cost_growth_sql, program_summary_sql
from claimscope.operators.quality_duckdb import CHECK_COUNTS_CTE

ROLLING_PAYER_GROWTH = f"""
WITH {raw_facts()},
payers AS (SELECT DISTINCT payer_id FROM enrollment WHERE payer_id IS NOT NULL),
periods AS (
    SELECT payer_id, e AS ends, strftime(e, '%Y-%m') AS hi, strftime(e - INTERVAL 11 MONTH, '%Y-%m') AS lo
    FROM payers, generate_series(TIMESTAMP '2021-12-01', TIMESTAMP '2023-12-01', INTERVAL 1 MONTH) AS t(e)
),
mm AS (
    SELECT p.payer_id, p.ends, count(x.payer_id) AS member_months
    FROM periods p LEFT JOIN enrollment x ON x.payer_id = p.payer_id AND x.enrollment_month BETWEEN lo AND hi GROUP BY ALL
),
spent AS (
    SELECT p.payer_id, p.ends, CAST(coalesce(sum(least(allowed_amount, 50000)), 0) AS DECIMAL(28,2)) AS truncated_allowed
    FROM periods p LEFT JOIN analytic a ON a.payer_id = p.payer_id AND strftime(a.service_date, '%Y-%m') BETWEEN lo AND hi
    GROUP BY ALL
),
cells AS (
    SELECT *, CAST(truncated_allowed AS DOUBLE) / nullif(member_months, 0) AS truncated_pmpm
    FROM mm JOIN spent USING (payer_id, ends)
)
SELECT c.payer_id, strftime(c.ends, '%Y-%m') AS end_month, c.member_months, c.truncated_allowed, c.truncated_pmpm,
       c.truncated_pmpm / nullif(b.truncated_pmpm, 0) - 1 AS growth,
       coalesce(c.truncated_pmpm / nullif(b.truncated_pmpm, 0) - 1 > 0.034, false) AS exceeds_target
FROM cells c LEFT JOIN cells b ON b.payer_id = c.payer_id AND b.ends = c.ends - INTERVAL 12 MONTH
"""

CONTINUOUS_COHORT_GROWTH = f"""
{program_summary_sql(raw_facts())},
cohort AS (
    SELECT member_id FROM enrollment WHERE enrollment_month BETWEEN '2021-01' AND '2023-12'
    GROUP BY member_id HAVING count(DISTINCT enrollment_month) = 36
),
cells AS (
    SELECT CAST(y AS INTEGER) AS year, (SELECT count(*) FROM cohort) AS cohort_members,
           count(a.claim_id) AS cohort_claims, coalesce(sum(least(a.allowed_amount, 50000)), 0) AS x
    FROM range(2021, 2024) t(y)
    LEFT JOIN (SELECT * FROM analytic WHERE member_id IN (SELECT member_id FROM cohort)) a ON a.year = y GROUP BY y
),
pmpm AS (
    SELECT c.year, cohort_members, cohort_claims, CAST(x AS DOUBLE) / nullif(12 * cohort_members, 0) AS cohort_pmpm,
           p.truncated_pmpm AS full_pmpm
    FROM cells c LEFT JOIN program_summary p USING (year)
)
SELECT *, cohort_pmpm / nullif(lag(cohort_pmpm) OVER (ORDER BY year), 0) - 1 AS cohort_growth,
       full_pmpm / nullif(lag(full_pmpm) OVER (ORDER BY year), 0) - 1 AS full_growth,
       coalesce(cohort_pmpm / nullif(lag(cohort_pmpm) OVER (ORDER BY year), 0) - 1 > 0.034, false) AS exceeds_target
FROM pmpm
"""

COMPLETED_SPEND = f"""
WITH {raw_facts()},
received AS (
    SELECT year(service_date) * 12 + month(service_date) - 1 AS m, allowed_amount AS x,
           greatest(year(received_date) * 12 + month(received_date) - year(service_date) * 12 - month(service_date), 0) AS lag
    FROM analytic WHERE received_date IS NOT NULL
),
months AS (SELECT m, 2023 * 12 + 11 - m AS age FROM range(2021 * 12, 2024 * 12) t(m)),
grid AS (
    SELECT months.m, age, k, coalesce(sum(x), 0) AS c
    FROM months CROSS JOIN range(0, 36) t(k) LEFT JOIN received r ON r.m = months.m AND r.lag <= k GROUP BY ALL
),
factors AS (
    SELECT a.k, CASE WHEN sum(a.c) = 0 THEN 1 ELSE CAST(sum(b.c) AS DOUBLE) / CAST(sum(a.c) AS DOUBLE) END AS f
    FROM grid a JOIN grid b ON b.m = a.m AND b.k = a.k + 1 WHERE a.age > a.k GROUP BY a.k
),
complete AS (
    SELECT age, coalesce(product(f), 1.0) AS completion_factor FROM months LEFT JOIN factors ON k >= age GROUP BY age
)
SELECT printf('%04d-%02d', g.m // 12, g.m % 12 + 1) AS service_month, CAST(g.age AS INTEGER) AS age,
       CAST(g.c AS DECIMAL(28,2)) AS reported, completion_factor, CAST(g.c AS DOUBLE) * completion_factor AS estimated,
       CAST(coalesce((SELECT sum(x) FROM received r WHERE r.m = g.m), 0) AS DECIMAL(28,2)) AS actual
FROM grid g JOIN complete USING (age) WHERE g.k = g.age
"""

MEMBER_YEARS = f"""
WITH {raw_facts()},
last_rows AS (
    SELECT *, count(*) OVER (PARTITION BY member_id, year) AS member_months,
           row_number() OVER (PARTITION BY member_id, year ORDER BY enrollment_month DESC, payer_id NULLS FIRST,
               provider_org_id NULLS FIRST, age_band NULLS FIRST, region NULLS FIRST, line_of_business NULLS FIRST) AS place
    FROM enrollment
),
spent AS (
    SELECT member_id, year, count(*) AS claims, sum(allowed_amount) AS total_allowed,
           sum(least(allowed_amount, 50000)) AS total_allowed_trunc, sum(paid_amount) AS total_paid,
           sum(member_cost_share) AS member_cost_share
    FROM analytic GROUP BY member_id, year
),
categories AS (
    SELECT member_id, year, service_category AS top_category,
           row_number() OVER (PARTITION BY member_id, year ORDER BY sum(allowed_amount) DESC, service_category) AS place
    FROM analytic GROUP BY member_id, year, service_category
),
costly AS (SELECT member_id FROM analytic GROUP BY member_id HAVING sum(allowed_amount) > 50000)
SELECT member_id, year, coalesce(member_months, 0) AS member_months, payer_id, provider_org_id, age_band,
       line_of_business, coalesce(claims, 0) AS claims, CAST(coalesce(total_allowed, 0) AS DECIMAL(28,2)) AS total_allowed,
       CAST(coalesce(total_allowed_trunc, 0) AS DECIMAL(28,2)) AS total_allowed_trunc,
       CAST(coalesce(total_paid, 0) AS DECIMAL(28,2)) AS total_paid,
       CAST(coalesce(member_cost_share, 0) AS DECIMAL(28,2)) AS member_cost_share, top_category,
       member_id IN (SELECT member_id FROM costly) AS high_cost
FROM (SELECT * FROM last_rows WHERE place = 1) FULL JOIN spent USING (member_id, year)
LEFT JOIN (SELECT * EXCLUDE (place) FROM categories WHERE place = 1) USING (member_id, year)
"""


def _gini_by_period(facts: str, view: str) -> str:
    return f"""SELECT '{view}' AS view, * FROM (
WITH {facts},
members AS (
    SELECT CAST(year AS VARCHAR) AS period, member_id, sum(allowed_amount) AS x FROM analytic GROUP BY year, member_id
    UNION ALL SELECT 'All', member_id, sum(allowed_amount) FROM analytic GROUP BY member_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY x) AS i FROM members),
periods AS (SELECT DISTINCT period FROM members UNION SELECT 'All')
SELECT period, count(x) AS n_members, CAST(coalesce(sum(x), 0) AS DECIMAL(28,2)) AS total_allowed,
       2 * sum(i * CAST(x AS DOUBLE)) / nullif(count(x) * CAST(sum(x) AS DOUBLE), 0) - (count(x) + 1.0) / count(x) AS gini
FROM periods LEFT JOIN ranked USING (period) GROUP BY period)"""


GINI_BY_VIEW_AND_PERIOD = _gini_by_period(raw_facts(), "raw") + " UNION ALL " + _gini_by_period(pooled_facts(), "adjusted")

COMPARED_COLUMNS = (
    "member_id payer_id provider_org_id line_of_business region service_date enrollment_month service_category"
    " condition_group allowed_amount paid_amount member_cost_share claim_status received_date"
).split()
CHANGED = ", ".join(f"CASE WHEN count(DISTINCT {c}) + CAST(count({c}) < count(*) AS INTEGER) > 1 THEN '{c}' END" for c in COMPARED_COLUMNS)

REPEATED_CLAIMS = f"""
WITH copies AS (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY {COPY_ORDER}) AS place FROM claims),
found AS (
    SELECT claim_id, count(*) AS copies, count(DISTINCT batch_id) AS batches, concat_ws(',', {CHANGED}) AS changed_columns,
           CAST(coalesce(sum(allowed_amount) FILTER (WHERE place > 1), 0) AS DECIMAL(28,2)) AS surplus_allowed
    FROM copies GROUP BY claim_id HAVING count(*) > 1
)
SELECT claim_id, copies, batches, changed_columns,
       CASE WHEN changed_columns = '' AND batches = 1 THEN 'load error' WHEN changed_columns = '' THEN 'resubmission'
            WHEN batches = 1 THEN 'unclear' ELSE 'correction' END AS cause, surplus_allowed
FROM found
"""

SUMMARY_WITH_USER_RULES = f"""
WITH {CHECK_COUNTS_CTE},
own(check_id, dimension, severity, issue_count, denominator) AS (
    SELECT 'USR01', 'claims', 'HIGH', count(*) FILTER (WHERE claim_status = 'Denied' AND paid_amount > 0), count(*) FROM claims
    UNION ALL SELECT 'USR02', 'claims', 'MEDIUM',
        count(*) FILTER (WHERE abs(allowed_amount - paid_amount - member_cost_share) > 0.01), count(*) FROM claims
    UNION ALL SELECT 'USR03', 'claims', 'LOW', count(*) FILTER (WHERE received_date - service_date > 365), count(*) FROM claims
    UNION ALL SELECT 'USR04', 'enrollment', 'MEDIUM', count(*) FILTER (WHERE provider_org_id IS NULL), count(*) FROM enrollment
)
SELECT check_id, dimension, severity, status, issue_count, denominator, affected_pct, resolved_count FROM summary
UNION ALL
SELECT check_id, dimension, severity,
       CASE WHEN issue_count = 0 THEN 'PASS' WHEN severity = 'LOW' THEN 'REVIEW' ELSE 'FAIL' END,
       issue_count, denominator, coalesce(round_even(CAST(issue_count * 100 AS DOUBLE) / nullif(denominator, 0), 4), 0.0), 0
FROM own
"""


def _growth_as_of(year: int | None) -> str:
    """Payer growth on the claims rows loaded before 1 April after ``year``; on all rows without a year."""
    late = f"SELECT batch_id FROM claim_batch GROUP BY batch_id HAVING min(loaded_at) >= TIMESTAMP '{year + 1}-04-01'" if year else "SELECT -1"
    facts = f"""fact_claims AS (SELECT * FROM claims WHERE batch_id IS NULL OR batch_id NOT IN ({late})),
fact_enrollment AS (SELECT * FROM enrollment),{analytic_cte("fact_claims", "fact_enrollment")}"""
    only = f"WHERE year = {year}" if year else ""
    return f"({cost_growth_sql(facts, ['payer_id'])} SELECT payer_id, year, truncated_pmpm, yoy_growth, exceeds_target FROM cost_growth {only})"


PUBLISHED_AND_RESTATED_GROWTH = f"""
WITH published AS ({" UNION ALL ".join(f"SELECT * FROM {_growth_as_of(y)}" for y in (2021, 2022, 2023))}),
restated AS (SELECT * FROM {_growth_as_of(None)}),
loaded AS (SELECT batch_id, min(loaded_at) AS loaded_at FROM claim_batch GROUP BY batch_id),
late AS (
    SELECT c.payer_id, year(service_date) AS year, count(*) AS late_rows FROM claims c JOIN loaded USING (batch_id)
    WHERE loaded_at >= make_timestamp(year(service_date) + 1, 4, 1, 0, 0, 0) GROUP BY ALL
)
SELECT payer_id, CAST(year AS INTEGER) AS year, p.truncated_pmpm AS published_pmpm, r.truncated_pmpm AS restated_pmpm,
       p.yoy_growth AS published_growth, r.yoy_growth AS restated_growth, coalesce(late_rows, 0) AS late_rows,
       coalesce(p.exceeds_target, false) <> coalesce(r.exceeds_target, false) AS standing_changed
FROM published p FULL JOIN restated r USING (payer_id, year) LEFT JOIN late USING (payer_id, year)
"""

RISK_ADJUSTED_PROVIDER_GROWTH = f"""
WITH {raw_facts()},
attributed AS (
    SELECT * FROM enrollment QUALIFY row_number() OVER (PARTITION BY member_id, enrollment_month ORDER BY
        payer_id NULLS FIRST, provider_org_id NULLS FIRST, year NULLS FIRST, age_band NULLS FIRST,
        region NULLS FIRST, line_of_business NULLS FIRST) = 1
),
spent AS (
    SELECT e.provider_org_id, e.year, concat_ws('/', coalesce(e.age_band, '?'), coalesce(e.line_of_business, '?')) AS segment,
           least(a.allowed_amount, 50000) AS x
    FROM analytic a JOIN attributed e ON a.member_id = e.member_id AND strftime(a.service_date, '%Y-%m') = e.enrollment_month
),
months AS (
    SELECT provider_org_id, year, concat_ws('/', coalesce(age_band, '?'), coalesce(line_of_business, '?')) AS segment
    FROM enrollment WHERE year IS NOT NULL
),
rates AS (
    SELECT m.year, m.segment, CAST(coalesce(x, 0) AS DOUBLE) / n AS rate
    FROM (SELECT year, segment, count(*) AS n FROM months GROUP BY ALL) m
    LEFT JOIN (SELECT year, segment, sum(x) AS x FROM spent GROUP BY ALL) s ON s.year = m.year AND s.segment = m.segment
),
program AS (
    SELECT year, CAST(coalesce((SELECT sum(x) FROM spent s WHERE s.year = m.year), 0) AS DOUBLE) / count(*) AS overall
    FROM months m GROUP BY year
),
expected AS (
    SELECT provider_org_id, year, count(*) AS member_months, avg(rate) AS expected_pmpm
    FROM months JOIN rates USING (year, segment) WHERE provider_org_id IS NOT NULL GROUP BY ALL
),
adjusted AS (
    SELECT e.provider_org_id, e.year, member_months, CAST(coalesce(x, 0) AS DOUBLE) / member_months AS pmpm, expected_pmpm,
           expected_pmpm / nullif(overall, 0) AS risk_score
    FROM expected e JOIN program USING (year)
    LEFT JOIN (SELECT provider_org_id, year, sum(x) AS x FROM spent GROUP BY ALL) s
        ON s.provider_org_id = e.provider_org_id AND s.year = e.year
),
series AS (SELECT *, pmpm / nullif(risk_score, 0) AS adjusted_pmpm FROM adjusted),
grown AS (
    SELECT *, adjusted_pmpm / nullif(lag(adjusted_pmpm) OVER (PARTITION BY provider_org_id ORDER BY year), 0) - 1 AS adjusted_growth
    FROM series
)
SELECT provider_org_id, year, member_months, pmpm, expected_pmpm, risk_score, adjusted_pmpm, adjusted_growth,
       coalesce(adjusted_growth > 0.034, false) AS exceeds_target
FROM grown
"""
