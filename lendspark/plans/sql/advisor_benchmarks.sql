SELECT
    request_id, score_tier, product_avg_score, product_avg_amount, industry_approval_rate,
    industry_delinquency, industry_product_delinquency, tier_product_delinquency,
    customer_late_payments, customer_min_health
FROM benchmarked_proposals
WHERE request_id IS NOT NULL
