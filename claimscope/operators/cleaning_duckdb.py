"""Independent DuckDB formulations of the cleaning steps, used by the tests to cross-check the
Spark plans. They run over views named after the input tables (``claims``, ``enrollment``, ...)
with the default parameters: years 2021-2023.

The ``*_facts`` helpers return common table expressions (without ``WITH``) defining
``fact_claims`` / ``fact_enrollment`` (the facts after any completeness filter) and ``analytic``
(the cleaned claims), so that metric formulations can build on them.
"""

from __future__ import annotations

CLAIM_SELECT = (
    "claim_id, member_id, payer_id, provider_org_id, line_of_business, region, service_date, service_category, "
    "condition_group, allowed_amount, paid_amount, member_cost_share, claim_status, received_date, batch_id"
)

# Copies of a claim ordered by batch, then by their other columns in table order, nulls first.
COPY_ORDER = (
    "batch_id NULLS FIRST, member_id NULLS FIRST, payer_id NULLS FIRST, provider_org_id NULLS FIRST, "
    "line_of_business NULLS FIRST, region NULLS FIRST, service_date NULLS FIRST, enrollment_month NULLS FIRST, "
    "service_category NULLS FIRST, condition_group NULLS FIRST, allowed_amount NULLS FIRST, "
    "paid_amount NULLS FIRST, member_cost_share NULLS FIRST, claim_status NULLS FIRST, received_date NULLS FIRST"
)

IN_WINDOW = "service_date BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'"
VALID_AMOUNTS = (
    "allowed_amount IS NOT NULL AND paid_amount IS NOT NULL AND allowed_amount >= 0 AND paid_amount >= 0 "
    "AND paid_amount <= allowed_amount + 0.01"
)

# Payer-year cells flagged by the volume check (on the raw tables).
FLAGGED_CELLS_CTE = """
vol_claims AS (
    SELECT payer_id, CAST(year(service_date) AS INTEGER) AS year, count(*) AS claims
    FROM claims
    WHERE payer_id IS NOT NULL AND year(service_date) IN (2021, 2022, 2023)
    GROUP BY ALL
),
vol_mm AS (
    SELECT payer_id, year, count(*) AS member_months
    FROM enrollment
    WHERE payer_id IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
),
vol_cells AS (
    SELECT coalesce(c.payer_id, e.payer_id) AS payer_id, coalesce(c.year, e.year) AS year,
           coalesce(c.claims, 0) AS claims, coalesce(e.member_months, 0) AS member_months,
           CAST(coalesce(c.claims, 0) AS DOUBLE) / nullif(coalesce(e.member_months, 0), 0) AS cpm
    FROM vol_claims c FULL JOIN vol_mm e ON c.payer_id = e.payer_id AND c.year = e.year
),
vol_prior AS (
    SELECT *, lag(cpm) OVER (PARTITION BY payer_id ORDER BY year) AS prior_cpm FROM vol_cells
),
vol_change AS (
    SELECT *, cpm / nullif(prior_cpm, 0) - 1 AS change,
           coalesce(prior_cpm = 0 AND cpm > 0, false) AS from_zero
    FROM vol_prior
),
flagged AS (
    SELECT payer_id, year FROM vol_change
    WHERE coalesce(change < -0.30 OR change > 0.45, false) OR from_zero
)"""


def analytic_cte(claims: str, enrollment: str) -> str:
    return f"""
first_copy AS (
    SELECT * EXCLUDE (copy_rank) FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY {COPY_ORDER}) AS copy_rank FROM {claims}
    ) WHERE copy_rank = 1
),
analytic AS (
    SELECT claim_id, member_id, payer_id, provider_org_id, line_of_business, region, service_date,
           coalesce(service_category, 'Unclassified') AS service_category, condition_group, allowed_amount,
           paid_amount, member_cost_share, claim_status, received_date, batch_id,
           CAST(year(service_date) AS INTEGER) AS year
    FROM first_copy
    WHERE {IN_WINDOW} AND {VALID_AMOUNTS}
      AND member_id IN (SELECT member_id FROM {enrollment})
)"""


def raw_facts() -> str:
    return f"""
fact_claims AS (SELECT * FROM claims),
fact_enrollment AS (SELECT * FROM enrollment),{analytic_cte("fact_claims", "fact_enrollment")}"""


def pooled_facts() -> str:
    """Adjusted view for pooled measures: every payer with a flagged year removed from both facts."""
    return f"""{FLAGGED_CELLS_CTE},
fact_claims AS (
    SELECT * FROM claims WHERE payer_id IS NULL OR payer_id NOT IN (SELECT payer_id FROM flagged)
),
fact_enrollment AS (
    SELECT * FROM enrollment WHERE payer_id IS NULL OR payer_id NOT IN (SELECT payer_id FROM flagged)
),{analytic_cte("fact_claims", "fact_enrollment")}"""


def payer_year_facts() -> str:
    """Adjusted view for payer trend: only the flagged payer-years removed."""
    return f"""{FLAGGED_CELLS_CTE},
fact_claims AS (
    SELECT c.* FROM claims c
    WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.payer_id = c.payer_id AND f.year = year(c.service_date))
),
fact_enrollment AS (
    SELECT e.* FROM enrollment e
    WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.payer_id = e.payer_id AND f.year = e.year)
),{analytic_cte("fact_claims", "fact_enrollment")}"""


FIRST_CLAIM_COPIES = f"""
WITH {analytic_cte("claims", "enrollment")}
SELECT {CLAIM_SELECT} FROM first_copy
"""

IN_WINDOW_CLAIMS = f"SELECT {CLAIM_SELECT} FROM claims WHERE {IN_WINDOW}"

VALID_AMOUNT_CLAIMS = f"SELECT {CLAIM_SELECT} FROM claims WHERE {VALID_AMOUNTS}"

ENROLLED_MEMBER_CLAIMS = f"SELECT {CLAIM_SELECT} FROM claims WHERE member_id IN (SELECT member_id FROM enrollment)"

LABELLED_CLAIMS = f"""
SELECT claim_id, member_id, payer_id, provider_org_id, line_of_business, region, service_date,
       coalesce(service_category, 'Unclassified') AS service_category, condition_group, allowed_amount,
       paid_amount, member_cost_share, claim_status, received_date, batch_id,
       CAST(year(service_date) AS INTEGER) AS year
FROM claims
"""

ANALYTIC_CLAIMS = f"""
WITH {analytic_cte("claims", "enrollment")}
SELECT * FROM analytic
"""

FLAGGED_PAYER_YEARS = f"""
WITH {FLAGGED_CELLS_CTE}
SELECT payer_id, year FROM flagged
"""

CLAIMS_WITHOUT_FLAGGED_PAYER_YEARS = f"""
WITH {payer_year_facts()}
SELECT {CLAIM_SELECT} FROM fact_claims
"""

CLAIMS_WITHOUT_FLAGGED_PAYERS = f"""
WITH {pooled_facts()}
SELECT {CLAIM_SELECT} FROM fact_claims
"""
