-- Staff's requests and the pending applications, each with the book's figures for it.
WITH proposals AS (
    SELECT * FROM advisor_requests
    UNION ALL BY NAME
    SELECT application_id, customer_id, loan_amount, loan_product, industry, state, credit_score
    FROM silver_loan_applications
    LEFT JOIN silver_customers USING (customer_id)
    WHERE status = 'Pending'
),
asked AS (
    SELECT
        *,
        lower(trim(loan_product, ' ')) AS asked_product,
        lower(trim(industry, ' ')) AS asked_industry,
        CASE
            WHEN credit_score >= 750 THEN 'Low'
            WHEN credit_score >= 650 THEN 'Medium'
            WHEN credit_score >= 550 THEN 'High'
            WHEN credit_score < 550 THEN 'Very High'
        END AS score_tier
    FROM proposals
),
book AS (
    SELECT
        customer_id AS borrower,
        lower(trim(loan_product, ' ')) AS product,
        lower(trim(industry, ' ')) AS sector,
        risk_tier,
        credit_score AS score,
        loan_amount AS amount,
        if(late_payment_count > 0, 100, 0) AS delinquent,
        late_payment_count,
        payment_health_score
    FROM loans_with_borrower
)
SELECT
    *,
    (SELECT avg(score) FROM book WHERE product = asked_product) AS product_avg_score,
    (SELECT avg(amount) FROM book WHERE product = asked_product) AS product_avg_amount,
    (
        SELECT 100 * sum(total_approvals) / sum(total_applications)
        FROM gold_portfolio_summary AS summary
        WHERE lower(trim(summary.industry, ' ')) = asked_industry
    ) AS industry_approval_rate,
    (SELECT avg(delinquent) FROM book WHERE sector = asked_industry) AS industry_delinquency,
    (
        SELECT avg(delinquent) FROM book WHERE sector = asked_industry AND product = asked_product
    ) AS industry_product_delinquency,
    (
        SELECT avg(delinquent) FROM book WHERE risk_tier = score_tier AND product = asked_product
    ) AS tier_product_delinquency,
    coalesce(
        (SELECT sum(late_payment_count) FROM book WHERE borrower = customer_id), 0
    )::BIGINT AS customer_late_payments,
    (SELECT min(payment_health_score) FROM book WHERE borrower = customer_id) AS customer_min_health
FROM asked
