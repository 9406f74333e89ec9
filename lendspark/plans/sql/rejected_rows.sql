-- The raw rows that cleaning leaves out, each with the first reason that applies.
SELECT *
FROM (
    SELECT
        'raw_customers' AS table_name, customer_id AS record_id, created_at,
        CASE
            WHEN abn IS NULL THEN 'missing_abn'
            WHEN length(abn) <> 11 THEN 'invalid_abn'
            WHEN row_number() OVER (
                PARTITION BY customer_id, length(abn) ORDER BY created_at DESC NULLS LAST
            ) > 1 THEN 'superseded'
        END AS reason
    FROM raw_customers
    UNION ALL
    SELECT
        'raw_loan_applications', application_id, created_at,
        CASE WHEN status IS NULL THEN 'missing_status' WHEN status = 'Withdrawn' THEN 'withdrawn' END
    FROM raw_loan_applications
    UNION ALL
    SELECT
        'raw_transactions', transaction_id, created_at,
        CASE
            WHEN status IS NULL THEN 'missing_status'
            WHEN status = 'Failed' THEN 'failed'
            WHEN amount IS NULL THEN 'missing_amount'
            WHEN amount <= 0 THEN 'non_positive_amount'
        END
    FROM raw_transactions
)
WHERE reason IS NOT NULL
