WITH summary_rows (name, actions) AS (
    VALUES
        (
            'Critical',
            'Start customer outreach now; do a collateral review; weigh restructuring; '
            || 'prepare escalation to the credit committee'
        ),
        (
            'Warning',
            'Arrange a check-in; move to closer monitoring; review the risk assessment; '
            || 'offer a payment plan'
        ),
        ('Watch', 'Keep tracking the loan until the next review'),
        ('Total', NULL)
)
SELECT
    name AS severity,
    count(loan.severity) AS loan_count,
    count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(loan_amount), 0) AS exposure,
    100 * loan_count / nullif((SELECT count(*) FROM gold_loan_performance), 0) AS book_pct,
    (
        SELECT other.industry
        FROM early_warning_scan AS other
        WHERE name IN (other.severity, 'Total') AND other.industry IS NOT NULL
        GROUP BY other.industry
        ORDER BY count(*) DESC, other.industry
        LIMIT 1
    ) AS top_industry,
    actions
FROM summary_rows
LEFT JOIN early_warning_scan AS loan ON name IN (loan.severity, 'Total')
GROUP BY name, actions
