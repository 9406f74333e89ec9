WITH products AS (
    SELECT
        loan_product,
        count(application_id) AS total_loans,
        avg(loan_amount) AS avg_loan_size,
        avg(repayment_ratio::DECIMAL(25, 2)) AS avg_repayment_ratio,
        avg(payment_health_score) AS avg_payment_health
    FROM gold_loan_performance
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN avg_repayment_ratio IS NOT NULL THEN (
        SELECT 1 + count(*)
        FROM products AS better
        WHERE better.avg_repayment_ratio > product.avg_repayment_ratio
    ) END::INT AS repayment_rank
FROM products AS product
