WITH worst AS (
    SELECT industry, avg(if(late_payment_count > 0, 100, 0)) AS delinquency
    FROM loans_with_borrower
    WHERE industry IS NOT NULL
    GROUP BY industry
    ORDER BY delinquency DESC, industry
    LIMIT 1
),
weakest AS (
    SELECT loan_product, avg(payment_health_score) AS health
    FROM gold_loan_performance
    WHERE loan_product IS NOT NULL
    GROUP BY loan_product
    ORDER BY health, loan_product
    LIMIT 1
),
repeaters AS (
    SELECT customer_id
    FROM gold_loan_performance
    WHERE risk_tier IN ('High', 'Very High')
    GROUP BY customer_id
    HAVING count(DISTINCT application_id) >= 2
)
SELECT
    (SELECT industry FROM worst) AS worst_industry,
    (SELECT delinquency FROM worst) AS worst_industry_delinquency,
    (SELECT loan_product FROM weakest) AS weakest_product,
    (SELECT health FROM weakest) AS weakest_product_health,
    (SELECT count(*) FROM gold_loan_performance WHERE payment_health_score < 50) AS unhealthy_loans,
    (SELECT count(customer_id) FROM repeaters) AS repeat_high_risk_customers
