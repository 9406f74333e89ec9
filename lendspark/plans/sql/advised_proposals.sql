-- The credit rules applied to every proposal.
SELECT
    request_id,
    application_id,
    credit_score,
    concat_ws(
        ',',
        if(credit_score < 550, 'low_score', NULL),
        if(industry_product_delinquency > 40, 'risky_segment', NULL),
        if(customer_min_health < 50, 'poor_health', NULL),
        if(credit_score BETWEEN 550 AND 649, 'weak_score', NULL),
        if(loan_amount > 1.5 * product_avg_amount, 'large_amount', NULL),
        if(industry_delinquency > 30, 'risky_industry', NULL),
        if(customer_late_payments > 0, 'prior_late', NULL)
    ) AS factors,
    CASE
        WHEN regexp_matches(factors, 'low_score|risky_segment|poor_health') THEN 'Decline'
        WHEN factors <> '' THEN 'Review'
        WHEN credit_score >= 750 AND loan_amount < product_avg_amount
            AND industry_delinquency < 15 AND customer_min_health > 80
            THEN 'Approve'
        WHEN credit_score >= 650 AND loan_amount <= 1.5 * product_avg_amount
            AND industry_delinquency < 30
            THEN 'Conditional Approve'
        ELSE 'Review'
    END AS recommendation,
    CASE recommendation
        WHEN 'Decline' THEN 'Very High'
        WHEN 'Review' THEN 'High'
        WHEN 'Approve' THEN 'Low'
        ELSE 'Medium'
    END AS advised_tier,
    concat_ws(
        ',',
        if(loan_amount IS NULL, 'loan_amount', NULL),
        if(loan_product IS NULL, 'loan_product', NULL),
        if(industry IS NULL, 'industry', NULL),
        if(credit_score IS NULL, 'credit_score', NULL),
        if(state IS NULL, 'state', NULL)
    ) AS missing_inputs
FROM benchmarked_proposals
