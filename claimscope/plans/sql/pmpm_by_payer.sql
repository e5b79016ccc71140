-- What each payer spent per covered member-month in each year. :trunc caps every single claim.
WITH measures AS (
    SELECT payer_id, year, 0 AS covered, 1 AS billed, allowed_amount AS allowed, paid_amount AS paid,
           if(allowed_amount > :trunc, :trunc, allowed_amount) AS capped
    FROM analytic_claims
    UNION ALL
    SELECT payer_id, year, 1, 0, NULL, NULL, NULL
    FROM enrollment
),
payer_years AS (
    SELECT payer_id, year, sum(covered) AS member_months, sum(billed) AS claims,
           sum(allowed) AS allowed, sum(paid) AS paid, sum(capped) AS capped
    FROM measures
    WHERE payer_id IS NOT NULL AND year IS NOT NULL
    GROUP BY payer_id, year
)
SELECT payer_id, year, member_months,
       CAST(allowed AS DECIMAL(28, 2)) AS total_allowed,
       CAST(paid AS DECIMAL(28, 2)) AS total_paid,
       CAST(capped AS DECIMAL(28, 2)) AS total_allowed_trunc,
       claims,
       CAST(allowed AS DOUBLE) / member_months AS allowed_pmpm,
       CAST(paid AS DOUBLE) / member_months AS paid_pmpm,
       CAST(capped AS DOUBLE) / member_months AS truncated_pmpm
FROM payer_years
WHERE member_months > 0 AND claims > 0
