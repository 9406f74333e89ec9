SELECT
    (row_number() OVER (ORDER BY total_exposure DESC, customer_id))::INT AS row_no,
    customer_id, business_name, industry, state, total_loans, total_exposure, avg_payment_health,
    customer_risk_category,
    format('${:,}', round_even(total_exposure, 0)::BIGINT) AS exposure_label
FROM gold_customer_360
WHERE total_exposure > 0
QUALIFY row_no <= 10
