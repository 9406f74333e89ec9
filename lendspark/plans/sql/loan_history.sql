-- Every decided loan at each month end, from the transactions dated up to that day.
WITH loans AS (
    SELECT row_number() OVER () AS loan, application_id, customer_id, loan_amount, decision_date
    FROM gold_loan_performance
),
months AS (
    SELECT
        *,
        unnest(generate_series(
            date_trunc('month', decision_date),
            (SELECT max(transaction_month) FROM silver_transactions),
            INTERVAL 1 MONTH
        ))::DATE AS snapshot_month
    FROM loans
)
SELECT
    snapshot_month, application_id, months.customer_id, loan_amount,
    coalesce(sum(amount) FILTER (transaction_type = 'Repayment'), 0) AS total_repaid,
    count(*) FILTER (is_late_payment) AS late_payment_count,
    max(transaction_date) AS last_payment_date,
    round(
        (total_repaid * 1000000)::HUGEINT / nullif(loan_amount * 100, 0)::HUGEINT
    ) / 100 + 0 AS repayment_ratio,
    greatest(
        100 - 10 * late_payment_count
        - if((total_repaid * 500)::HUGEINT / nullif(loan_amount * 100, 0)::HUGEINT < 1, 20, 0),
        0
    )::INT AS payment_health_score
FROM months
LEFT JOIN silver_transactions
    ON loan_id = application_id AND transaction_date <= last_day(snapshot_month)
GROUP BY loan, snapshot_month, application_id, months.customer_id, loan_amount
