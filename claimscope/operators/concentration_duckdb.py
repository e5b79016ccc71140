"""Independent DuckDB formulations of the concentration measures, used by the tests to
cross-check the Spark plans. Default parameters: T 50,000, top fractions 1/5/10%, q 0.95; the
unadjusted view unless a name says otherwise. Members are ordered with plain window functions,
which is fine for a single-process check."""

from __future__ import annotations

from claimscope.operators.cleaning_duckdb import raw_facts

MEMBER_RANKS = """
lc_members AS (SELECT member_id, greatest(sum(allowed_amount), 0) AS x FROM analytic GROUP BY member_id),
lc_totals AS (SELECT count(*) AS n, sum(x) AS total FROM lc_members),
lc_ranked AS (
    SELECT x, row_number() OVER (ORDER BY x, member_id) AS i,
           sum(x) OVER (ORDER BY x, member_id ROWS UNBOUNDED PRECEDING) AS cum,
           row_number() OVER (ORDER BY x DESC, member_id) AS desc_rank
    FROM lc_members
)"""

LORENZ_CURVE = f"""
WITH {raw_facts()},{MEMBER_RANKS}
SELECT CAST(i AS BIGINT) AS rank, CAST(i AS DOUBLE) / n AS member_share,
       CAST(cum AS DOUBLE) / nullif(total, 0) AS spend_share
FROM lc_ranked, lc_totals
UNION ALL
SELECT CAST(0 AS BIGINT), CAST(0 AS DOUBLE) / n, CAST(0 AS DOUBLE) / nullif(total, 0) FROM lc_totals WHERE n > 0
"""

GINI = f"""
WITH {raw_facts()},{MEMBER_RANKS}
SELECT CAST(any_value(n) AS BIGINT) AS n_members,
       CASE WHEN any_value(total) <> 0 THEN
           2.0 * sum(i * CAST(x AS DOUBLE)) / (any_value(n) * CAST(any_value(total) AS DOUBLE))
           - (any_value(n) + 1.0) / any_value(n) END AS gini
FROM lc_ranked, lc_totals
"""


def _top(p: float) -> str:
    return (f"CAST(sum(x) FILTER (WHERE desc_rank <= greatest(1, floor(n * {p}))) AS DOUBLE) "
            "/ nullif(CAST(any_value(total) AS DOUBLE), 0)")


LORENZ_POINTS = f"""
WITH {raw_facts()},{MEMBER_RANKS},
lp AS (SELECT n * 0.95 AS r, floor(n * 0.95) AS fr, n, total FROM lc_totals)
SELECT CASE WHEN any_value(lp.total) <> 0 THEN
           (coalesce(sum(x) FILTER (WHERE i <= lp.fr), 0)
            + coalesce(sum((lp.r - lp.fr) * x) FILTER (WHERE i = lp.fr + 1), 0)) / CAST(any_value(lp.total) AS DOUBLE)
       END AS spend_at_q,
       {_top(0.01)} AS top_1pct_share, {_top(0.05)} AS top_5pct_share, {_top(0.10)} AS top_10pct_share
FROM lc_ranked, lp
"""

SPEND_CONCENTRATION = f"""
WITH {raw_facts()},
sc_members AS (
    SELECT CAST(year AS VARCHAR) AS period, member_id, sum(allowed_amount) AS x,
           coalesce(sum(allowed_amount) FILTER (WHERE allowed_amount > 50000), 0) AS hc
    FROM analytic GROUP BY year, member_id
    UNION ALL
    SELECT 'All', member_id, sum(allowed_amount),
           coalesce(sum(allowed_amount) FILTER (WHERE allowed_amount > 50000), 0)
    FROM analytic GROUP BY member_id
),
sc_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY x DESC, member_id) AS desc_rank,
           count(*) OVER (PARTITION BY period) AS n, sum(x) OVER (PARTITION BY period) AS total
    FROM sc_members
)
SELECT period, count(*) AS n_members, CAST(sum(x) AS DECIMAL(28,2)) AS total_allowed,
       {_top(0.01)} AS top_1pct_spend_share, {_top(0.05)} AS top_5pct_spend_share,
       {_top(0.10)} AS top_10pct_spend_share,
       CAST(sum(hc) AS DOUBLE) / nullif(CAST(sum(x) AS DOUBLE), 0) AS high_cost_claim_spend_share
FROM sc_ranked GROUP BY period
"""

FACILITY_CASE_MIX_CTE = """
fc_claimants AS (SELECT member_id, sum(allowed_amount) AS total FROM analytic GROUP BY member_id),
fc_first AS (
    SELECT member_id, arg_min(provider_org_id, (enrollment_month, provider_org_id)) AS provider_org_id
    FROM enrollment WHERE provider_org_id IS NOT NULL GROUP BY member_id
),
fc_assigned AS (
    SELECT f.provider_org_id, c.total > 50000 AS high FROM fc_claimants c JOIN fc_first f USING (member_id)
),
fc_panel AS (
    SELECT provider_org_id, count(*) AS members, count(*) FILTER (WHERE high) AS high_cost_members
    FROM fc_assigned GROUP BY provider_org_id
),
fc_all AS (SELECT count(*) AS all_members, count(*) FILTER (WHERE high) AS all_high FROM fc_assigned),
fc_spend AS (
    SELECT provider_org_id, sum(allowed_amount) AS raw, sum(least(allowed_amount, 50000)) AS trunc
    FROM analytic WHERE provider_org_id IS NOT NULL GROUP BY provider_org_id
),
fc_mm AS (
    SELECT provider_org_id, count(*) AS mm FROM enrollment WHERE provider_org_id IS NOT NULL GROUP BY provider_org_id
),
facility_case_mix AS (
    SELECT p.provider_org_id, p.members, p.high_cost_members,
           CAST(p.members AS DOUBLE) / a.all_members AS panel_share,
           CAST(p.high_cost_members AS DOUBLE) / nullif(a.all_high, 0) AS high_cost_share,
           CAST(coalesce(s.raw, 0) AS DOUBLE) / nullif(m.mm, 0) AS raw_pmpm,
           CAST(coalesce(s.trunc, 0) AS DOUBLE) / nullif(m.mm, 0) AS truncated_pmpm
    FROM fc_panel p, fc_all a
    LEFT JOIN fc_spend s ON s.provider_org_id = p.provider_org_id
    LEFT JOIN fc_mm m ON m.provider_org_id = p.provider_org_id
)"""

FACILITY_CASE_MIX = f"""
WITH {raw_facts()},{FACILITY_CASE_MIX_CTE}
SELECT provider_org_id, members, high_cost_members, panel_share, high_cost_share,
       high_cost_share / nullif(panel_share, 0) AS concentration_index, raw_pmpm, truncated_pmpm,
       raw_pmpm / nullif(truncated_pmpm, 0) AS case_mix_load
FROM facility_case_mix
"""

FACILITY_OUTLIERS = f"""
WITH {raw_facts()},{FACILITY_CASE_MIX_CTE}
SELECT f.provider_org_id, o.provider_org_name, f.high_cost_share,
       f.high_cost_share / nullif(f.panel_share, 0) AS concentration_index,
       CAST(row_number() OVER (ORDER BY f.high_cost_share DESC NULLS LAST, f.provider_org_id) AS INTEGER) AS rank,
       coalesce(f.high_cost_share / nullif(f.panel_share, 0) >= 1.5, false) AS over_concentrated,
       row_number() OVER (ORDER BY f.high_cost_share DESC NULLS LAST, f.provider_org_id) = 1 AS leader
FROM facility_case_mix f LEFT JOIN provider_org o USING (provider_org_id)
"""
