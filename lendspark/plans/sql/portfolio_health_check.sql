WITH approvals AS (
    SELECT
        max(latest) AS current_month,
        100 * sum(total_approvals) FILTER (application_month = latest)
        / sum(total_applications) FILTER (application_month = latest) AS current_approval_rate,
        100 * sum(total_approvals) / sum(total_applications) AS trailing_approval_rate
    FROM (SELECT *, max(application_month) OVER () AS latest FROM gold_portfolio_summary)
    WHERE application_month > latest - INTERVAL 12 MONTH
),
book AS (
    SELECT
        sum(loan_amount) AS portfolio_value,
        avg(if(late_payment_count > 0, 100, 0)) AS delinquency_rate,
        avg(payment_health_score) AS avg_payment_health
    FROM gold_loan_performance
)
SELECT
    current_month,
    portfolio_value,
    (SELECT count(*) FROM gold_customer_360 WHERE total_loans > 0) AS active_customers,
    current_approval_rate,
    trailing_approval_rate,
    delinquency_rate,
    avg_payment_health,
    CASE
        WHEN delinquency_rate > 30 OR avg_payment_health < 50 THEN 'Concern'
        WHEN delinquency_rate < 15 AND avg_payment_health >= 80
            AND NOT EXISTS (SELECT 1 FROM concentration_risk WHERE flagged)
            THEN 'Healthy'
        ELSE 'Watch'
    END AS overall_status
FROM approvals POSITIONAL JOIN book
