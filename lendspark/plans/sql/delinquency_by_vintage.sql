WITH dated AS (
    SELECT
        date_trunc('month', decision_date)::DATE AS vintage_month,
        (
            SELECT min(transaction_date)
            FROM silver_transactions
            WHERE loan_id = application_id AND is_late_payment
        ) AS first_fee
    FROM gold_loan_performance
    WHERE decision_date IS NOT NULL
),
aged AS (
    SELECT *, unnest(generate_series(date_diff('month', vintage_month, latest))) AS age
    FROM (SELECT *, max(greatest(vintage_month, first_fee)) OVER () AS latest FROM dated)
)
SELECT
    vintage_month,
    age::INT AS months_on_book,
    count(*) AS total_loans,
    count(*) FILTER (date_diff('month', vintage_month, first_fee) <= age) AS delinquent_loans,
    100 * delinquent_loans / total_loans AS delinquency_rate
FROM aged
GROUP BY vintage_month, age
