WITH segments AS (
    SELECT
        dimension,
        segment,
        coalesce(sum(loan_amount), 0) AS exposure,
        (
            SELECT sum(loan_amount) FROM gold_loan_performance HAVING sum(loan_amount) > 0
        ) AS whole_book
    FROM (
        SELECT
            loan_amount,
            unnest(['industry', 'state', 'loan_product', 'customer_id']) AS dimension,
            unnest([industry, state, loan_product, customer_id]) AS segment
        FROM loans_with_borrower
    )
    GROUP BY dimension, segment
),
judged AS (
    SELECT
        *,
        coalesce(100 * exposure > if(dimension = 'customer_id', 5, 30) * whole_book, false)
            AS flagged
    FROM segments
)
SELECT
    dimension,
    segment,
    exposure,
    100 * exposure / whole_book AS share_pct,
    (row_number() OVER largest_first)::INT AS exposure_rank,
    100 * sum(exposure) OVER largest_first / whole_book AS cumulative_pct,
    flagged
FROM judged
WHERE dimension <> 'customer_id' OR (flagged AND segment IS NOT NULL)
WINDOW largest_first AS (PARTITION BY dimension ORDER BY exposure DESC, segment NULLS LAST)
