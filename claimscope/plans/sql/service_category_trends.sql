-- Yearly cost and use of each service category, measured against everyone covered that year.
WITH category_years AS (
    SELECT year, service_category, 0 AS covered, count(*) AS claims, sum(allowed_amount) AS allowed,
           sum(if(allowed_amount > :trunc, :trunc, allowed_amount)) AS capped
    FROM analytic_claims
    GROUP BY year, service_category
    UNION ALL
    SELECT year, NULL, count(*), 0, NULL, NULL
    FROM enrollment
    GROUP BY year
),
with_everyone AS (
    SELECT *, sum(covered) OVER (PARTITION BY year) AS member_months
    FROM category_years
)
SELECT service_category, year, member_months, claims,
       CAST(allowed AS DECIMAL(28, 2)) AS total_allowed,
       CAST(capped AS DOUBLE) / member_months AS truncated_pmpm,
       claims * 1000D / member_months AS utilization_per_1000_mm
FROM with_everyone
WHERE claims > 0 AND member_months > 0 AND year IS NOT NULL
