-- Transactions that did not fail and have a positive amount.
SELECT
    *,
    transaction_type IS NOT DISTINCT FROM 'Late Fee' AS is_late_payment,
    date_trunc('month', transaction_date)::DATE AS transaction_month,
    CASE
        WHEN amount < 1000 THEN 'Small'
        WHEN amount < 10000 THEN 'Medium'
        WHEN amount < 100000 THEN 'Large'
        ELSE 'Very Large'
    END AS amount_category
FROM raw_transactions
WHERE status <> 'Failed' AND amount > 0
