WITH industries AS (
    SELECT
        industry,
        coalesce(sum(total_applications) FILTER (state = 'NSW'), 0)::BIGINT AS applications_a,
        coalesce(sum(total_applications) FILTER (state = 'VIC'), 0)::BIGINT AS applications_b,
        100 * sum(total_approvals) FILTER (state = 'NSW') / applications_a AS rate_a,
        100 * sum(total_approvals) FILTER (state = 'VIC') / applications_b AS rate_b
    FROM gold_portfolio_summary
    WHERE state IN ('NSW', 'VIC')
    GROUP BY industry
),
weighted AS (
    SELECT
        *,
        applications_a / nullif(sum(applications_a) OVER (), 0) AS wa,
        applications_b / nullif(sum(applications_b) OVER (), 0) AS wb,
        coalesce(rate_a, rate_b) AS ra,
        coalesce(rate_b, rate_a) AS rb
    FROM industries
)
SELECT
    * EXCLUDE (wa, wb, ra, rb),
    (wa - wb) * (ra + rb) / 2 AS mix_effect,
    (ra - rb) * (wa + wb) / 2 AS rate_effect
FROM weighted
