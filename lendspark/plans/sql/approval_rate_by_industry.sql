SELECT
    industry,
    sum(total_applications)::BIGINT AS total_applications,
    sum(total_approvals)::BIGINT AS total_approvals,
    round(1000 * sum(total_approvals) / sum(total_applications)) / 10 AS approval_rate
FROM gold_portfolio_summary
GROUP BY industry
