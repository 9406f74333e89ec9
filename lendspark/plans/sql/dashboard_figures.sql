-- The dashboard's four figures. Their labels round halves to the even digit.
WITH figures AS (
    SELECT
        coalesce(sum(loan_amount), 0) AS portfolio_value,
        (SELECT avg(round(approval_rate * 10)) FROM dashboard_monthly_trend) AS rate_in_tenths,
        avg(payment_health_score) AS avg_payment_health,
        (SELECT count(*) FROM gold_customer_360 WHERE total_loans > 0) AS active_customers
    FROM gold_loan_performance
),
labelled AS (
    SELECT
        *,
        [
            CASE
                WHEN x >= 1e9 THEN printf('%.1fB', round_even(x / 1e8, 0) / 10)
                WHEN x >= 1e6 THEN printf('%.1fM', round_even(x / 1e5, 0) / 10)
                WHEN x >= 1e3 THEN printf('%.1fK', round_even(x / 1e2, 0) / 10)
                ELSE round_even(x, 0)::BIGINT::VARCHAR
            END
            FOR x IN [portfolio_value, active_customers]
        ] AS short_forms
    FROM figures
)
SELECT
    portfolio_value,
    rate_in_tenths / 10 AS avg_approval_rate,
    avg_payment_health,
    active_customers,
    '$' || short_forms[1] AS portfolio_value_label,
    printf('%.1f%%', round_even(rate_in_tenths, 0) / 10) AS approval_rate_label,
    printf('%.0f/100', avg_payment_health) AS payment_health_label,
    short_forms[2] AS active_customers_label
FROM labelled
