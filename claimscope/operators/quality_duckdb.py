"""Independent DuckDB formulations of the data-quality checks, used by the tests to cross-check
the Spark plans. Default parameters: years 2021-2023, T 50,000, review multiple 1.0."""

from __future__ import annotations

from claimscope.operators.cleaning_duckdb import FLAGGED_CELLS_CTE

DUPLICATE_CLAIM_IDS = """
SELECT claim_id, count(*) AS occurrences FROM claims GROUP BY claim_id HAVING count(*) > 1
"""

NEGATIVE_AMOUNT_CLAIMS = """
SELECT claim_id, allowed_amount, paid_amount FROM claims WHERE allowed_amount < 0 OR paid_amount < 0
"""

OVERPAID_CLAIMS = """
SELECT claim_id, allowed_amount, paid_amount FROM claims
WHERE allowed_amount IS NOT NULL AND paid_amount IS NOT NULL AND allowed_amount >= 0
  AND paid_amount > allowed_amount + 0.01
"""

CLAIMS_WITHOUT_PAYER = "SELECT claim_id FROM claims WHERE payer_id IS NULL"

CLAIMS_WITHOUT_PROVIDER = "SELECT claim_id FROM claims WHERE provider_org_id IS NULL"

CLAIMS_WITHOUT_CATEGORY = "SELECT claim_id FROM claims WHERE service_category IS NULL"

CLAIMS_WITH_BAD_DATES = """
SELECT claim_id,
       CASE WHEN service_date IS NULL OR service_date NOT BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'
            THEN 'service' ELSE 'received' END AS reason
FROM claims
WHERE service_date IS NULL OR service_date NOT BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'
   OR (received_date IS NOT NULL AND received_date < service_date)
"""

ORPHAN_CLAIMS = """
SELECT claim_id, member_id FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM enrollment e WHERE e.member_id = c.member_id)
"""

UNCOVERED_CLAIMS = """
SELECT claim_id, strftime(service_date, '%Y-%m') AS service_month FROM claims c
WHERE service_date IS NOT NULL
  AND EXISTS (SELECT 1 FROM enrollment e WHERE e.member_id = c.member_id)
  AND NOT EXISTS (SELECT 1 FROM enrollment e WHERE e.member_id = c.member_id
                  AND e.enrollment_month = strftime(c.service_date, '%Y-%m'))
"""

MEMBERS_WITH_COVERAGE_GAPS = """
WITH spans AS (
    SELECT member_id, count(*) AS months,
           max(CAST(substr(enrollment_month, 1, 4) AS INTEGER) * 12 + CAST(substr(enrollment_month, 6, 2) AS INTEGER))
         - min(CAST(substr(enrollment_month, 1, 4) AS INTEGER) * 12 + CAST(substr(enrollment_month, 6, 2) AS INTEGER))
         + 1 AS span
    FROM enrollment GROUP BY member_id
)
SELECT member_id, months, CAST(span AS BIGINT) AS span FROM spans WHERE span > months
"""

HIGH_COST_CLAIMS = """
SELECT claim_id, CAST(round_even(allowed_amount, 0) AS BIGINT) AS allowed_dollars
FROM claims WHERE allowed_amount > 50000
"""

THIN_CELLS_CTE = """
tc_claims AS (
    SELECT payer_id, provider_org_id, CAST(year(service_date) AS INTEGER) AS year, count(*) AS claims
    FROM claims
    WHERE payer_id IS NOT NULL AND provider_org_id IS NOT NULL AND year(service_date) IN (2021, 2022, 2023)
    GROUP BY ALL
),
tc_mm AS (
    SELECT payer_id, provider_org_id, year, count(*) AS member_months FROM enrollment
    WHERE payer_id IS NOT NULL AND provider_org_id IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
),
tc_cells AS (
    SELECT coalesce(c.payer_id, e.payer_id) AS payer_id, coalesce(c.provider_org_id, e.provider_org_id) AS provider_org_id,
           coalesce(c.year, e.year) AS year, coalesce(c.claims, 0) AS claims,
           coalesce(e.member_months, 0) AS member_months,
           CAST(coalesce(c.claims, 0) AS DOUBLE) / nullif(coalesce(e.member_months, 0), 0) AS cpm
    FROM tc_claims c FULL JOIN tc_mm e
      ON c.payer_id = e.payer_id AND c.provider_org_id = e.provider_org_id AND c.year = e.year
),
tc_norm AS (
    SELECT *, median(cpm) OVER (PARTITION BY payer_id, provider_org_id) AS norm FROM tc_cells
)"""

THIN_PAYER_PROVIDER_CELLS = f"""
WITH {THIN_CELLS_CTE}
SELECT payer_id, provider_org_id, year, claims, member_months, cpm, norm FROM tc_norm
WHERE member_months >= 500 AND cpm < 0.5 * norm
"""

PAYER_VOLUME_SWINGS = f"""
WITH {FLAGGED_CELLS_CTE}
SELECT payer_id, year, claims, member_months, cpm, change FROM vol_change
WHERE coalesce(change < -0.30 OR change > 0.45, false) OR from_zero
"""

CHECK_COUNTS_CTE = f"""{FLAGGED_CELLS_CTE},{THIN_CELLS_CTE},
raw AS (SELECT count(*) AS n FROM claims),
counts(check_id, issue_count, denominator) AS (
    SELECT 'DQ001', coalesce((SELECT sum(occurrences - 1) FROM ({DUPLICATE_CLAIM_IDS})), 0), (SELECT n FROM raw)
    UNION ALL SELECT 'DQ002', (SELECT count(*) FROM ({NEGATIVE_AMOUNT_CLAIMS})), (SELECT n FROM raw)
    UNION ALL SELECT 'DQ003', (SELECT count(*) FROM ({OVERPAID_CLAIMS})), (SELECT n FROM raw)
    UNION ALL SELECT 'DQ004', (SELECT count(*) FROM ({CLAIMS_WITHOUT_PAYER})), (SELECT n FROM raw)
    UNION ALL SELECT 'DQ005', (SELECT count(*) FROM ({CLAIMS_WITHOUT_PROVIDER})), (SELECT n FROM raw)
    UNION ALL SELECT 'DQ006', (SELECT count(*) FROM ({CLAIMS_WITHOUT_CATEGORY})), (SELECT n FROM raw)
    UNION ALL SELECT 'DQ007', (SELECT count(*) FROM ({CLAIMS_WITH_BAD_DATES})), (SELECT n FROM raw)
    UNION ALL SELECT 'DQ008', (SELECT count(*) FROM ({ORPHAN_CLAIMS})), (SELECT n FROM raw)
    UNION ALL SELECT 'DQ009', (SELECT count(*) FROM ({UNCOVERED_CLAIMS})), (SELECT n FROM raw)
    UNION ALL SELECT 'DQ010', (SELECT count(*) FROM ({MEMBERS_WITH_COVERAGE_GAPS})),
                              (SELECT count(DISTINCT member_id) FROM enrollment)
    UNION ALL SELECT 'DQ011', (SELECT count(*) FROM ({HIGH_COST_CLAIMS})), (SELECT n FROM raw)
    UNION ALL SELECT 'DQ012', (SELECT count(*) FROM tc_norm WHERE member_months >= 500 AND cpm < 0.5 * norm),
                              (SELECT count(*) FROM tc_norm)
    UNION ALL SELECT 'DQ013', (SELECT count(*) FROM vol_change
                               WHERE coalesce(change < -0.30 OR change > 0.45, false) OR from_zero),
                              (SELECT count(*) FROM vol_change WHERE change IS NOT NULL OR from_zero)
),
rules(check_id, dimension, severity, severity_rank, resolved) AS (
    VALUES ('DQ001', 'claims', 'CRITICAL', 1, true), ('DQ002', 'claims', 'CRITICAL', 1, true),
           ('DQ003', 'claims', 'CRITICAL', 1, true), ('DQ004', 'claims', 'HIGH', 2, false),
           ('DQ005', 'claims', 'MEDIUM', 3, false), ('DQ006', 'claims', 'MEDIUM', 3, true),
           ('DQ007', 'claims', 'HIGH', 2, true), ('DQ008', 'claims', 'HIGH', 2, true),
           ('DQ009', 'claims', 'HIGH', 2, true), ('DQ010', 'enrollment', 'MEDIUM', 3, false),
           ('DQ011', 'claims', 'LOW', 4, true), ('DQ012', 'claims+enrollment', 'HIGH', 2, false),
           ('DQ013', 'claims+enrollment', 'HIGH', 2, true)
),
summary AS (
    SELECT r.check_id, r.dimension, r.severity, r.severity_rank,
           CAST(c.issue_count AS BIGINT) AS issue_count, CAST(c.denominator AS BIGINT) AS denominator,
           CASE WHEN c.issue_count = 0 THEN 'PASS' WHEN r.severity IN ('LOW', 'INFO') THEN 'REVIEW' ELSE 'FAIL' END
               AS status,
           coalesce(round_even(CAST(c.issue_count * 100 AS DOUBLE) / nullif(c.denominator, 0), 4), 0.0) AS affected_pct,
           CAST(CASE WHEN r.resolved THEN c.issue_count ELSE 0 END AS BIGINT) AS resolved_count
    FROM rules r JOIN counts c USING (check_id)
)"""

CHECK_COUNTS = f"""
WITH {CHECK_COUNTS_CTE}
SELECT check_id, dimension, severity, issue_count, denominator FROM summary
"""

CLAIM_ISSUE_RATES = f"""
WITH {CHECK_COUNTS_CTE}
SELECT check_id, severity, issue_count, affected_pct,
       CAST(row_number() OVER (ORDER BY affected_pct DESC, check_id) AS INTEGER) AS rank
FROM summary WHERE dimension = 'claims' AND issue_count > 0
"""

CLAIM_ISSUE_RESOLUTION = f"""
WITH {CHECK_COUNTS_CTE}
SELECT check_id, issue_count AS found, resolved_count AS resolved
FROM summary WHERE dimension = 'claims' AND issue_count > 0
UNION ALL
SELECT NULL, CAST(coalesce(sum(issue_count), 0) AS BIGINT), CAST(coalesce(sum(resolved_count), 0) AS BIGINT)
FROM summary WHERE dimension = 'claims' AND issue_count > 0
"""

QUALITY_SCORECARD = f"""
WITH {CHECK_COUNTS_CTE}
SELECT CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS checks_failed,
       CAST(count(*) FILTER (WHERE status = 'REVIEW') AS BIGINT) AS checks_review,
       CAST(count(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS checks_passed,
       CAST(sum(issue_count) AS BIGINT) AS total_issues,
       CAST(coalesce(sum(issue_count) FILTER (WHERE severity = 'CRITICAL'), 0) AS BIGINT) AS critical_issues,
       1.0 - CAST(coalesce(sum(issue_count) FILTER (WHERE severity = 'CRITICAL'), 0) AS DOUBLE)
             / nullif((SELECT n FROM raw), 0) AS clean_share,
       CAST(coalesce(sum(issue_count) FILTER (WHERE dimension = 'claims'), 0) AS BIGINT) AS claim_found,
       CAST(coalesce(sum(resolved_count) FILTER (WHERE dimension = 'claims'), 0) AS BIGINT) AS claim_resolved
FROM summary
"""

VALIDATION_JOB_COUNTS = f"""
WITH {CHECK_COUNTS_CTE}
SELECT CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS checks_failed,
       CAST(count(*) FILTER (WHERE status = 'REVIEW') AS BIGINT) AS checks_review,
       CAST(count(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS checks_passed,
       (SELECT n FROM raw) AS raw_claims,
       (SELECT count(*) FROM enrollment) AS member_months
FROM summary
"""


# What four rules over several rows or tables flag; the detail text is left out.
CROSS_TABLE_FINDINGS = """
WITH judged AS (
    SELECT 'USR11' AS check_id, 'MEDIUM' AS severity, 'member-month' AS entity_type,
           member_id || '|' || enrollment_month AS entity_id, count(*) > 1 AS flagged
    FROM enrollment GROUP BY member_id, enrollment_month
    UNION ALL
    SELECT 'USR12', 'MEDIUM', 'claim', claim_id,
           bool_or(service_category IS NOT NULL AND service_category NOT IN (SELECT service_category FROM service_category))
    FROM claims GROUP BY claim_id
    UNION ALL
    SELECT 'USR13', 'HIGH', 'batch', CAST(b.batch_id AS VARCHAR),
           b.declared_rows <> (SELECT count(*) FROM claims c WHERE c.batch_id = b.batch_id)
    FROM claim_batch b
    UNION ALL
    SELECT 'USR14', 'LOW', 'member-year', member_id || '|' || year,
           NOT EXISTS (SELECT 1 FROM claims c WHERE c.member_id = e.member_id AND year(c.service_date) = e.year)
    FROM (SELECT member_id, year FROM enrollment GROUP BY member_id, year HAVING count(DISTINCT enrollment_month) = 12) e
)
SELECT check_id, severity, entity_type, entity_id, denominator
FROM (SELECT *, count(*) OVER (PARTITION BY check_id) AS denominator FROM judged)
WHERE flagged
"""
