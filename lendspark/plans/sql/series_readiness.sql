SELECT
    grouping(industry) = 1 AS is_total,
    industry,
    state,
    loan_product,
    count(DISTINCT application_month) AS total_months,
    min(application_month)::TIMESTAMP AS earliest_month,
    max(application_month)::TIMESTAMP AS latest_month,
    date_diff('month', earliest_month, latest_month) + 1 - total_months AS missing_months,
    if(total_months >= 12, 'PASS - enough data', 'WARNING - need at least 12 months') AS data_check,
    if(
        missing_months = 0,
        'PASS - no gaps',
        format('WARNING - {} month(s) missing', missing_months)
    ) AS gap_check
FROM gold_portfolio_summary
WHERE application_month IS NOT NULL
GROUP BY GROUPING SETS ((industry, state, loan_product), ())
HAVING count(*) > 0
