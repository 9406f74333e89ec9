SELECT
    (row_number() OVER (
        ORDER BY
            list_position(['Critical', 'Warning', 'Watch'], severity), payment_health_score,
            loan_amount DESC, application_id, customer_id, loan_product, risk_tier
    ))::INT AS row_no,
    *
FROM early_warning_scan
QUALIFY row_no <= 10
