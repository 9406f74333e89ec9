-- Customers with flagged loans, ranked by severity and by the debt that collateral leaves open.
WITH grades AS (
    SELECT DISTINCT application_id, customer_id, business_name, loan_amount, risk_tier, severity
    FROM early_warning_scan
),
owing AS (
    SELECT
        grades.*,
        collateral_value,
        greatest(
            grades.loan_amount - (
                SELECT coalesce(sum(amount), 0) FROM silver_transactions
                WHERE loan_id = grades.application_id AND transaction_type = 'Repayment'
            ),
            0
        ) AS owed
    FROM grades
    JOIN silver_loan_applications AS loans
        ON loans.application_id IS NOT DISTINCT FROM grades.application_id
        AND loans.customer_id IS NOT DISTINCT FROM grades.customer_id
        AND loans.loan_amount IS NOT DISTINCT FROM grades.loan_amount
        AND loans.risk_tier IS NOT DISTINCT FROM grades.risk_tier
    WHERE status = 'Approved'
),
customers AS (
    SELECT
        customer_id, business_name,
        min(list_position(['Critical', 'Warning', 'Watch'], severity)) AS urgency,
        count(*) AS flagged_loans,
        count(*) - count(collateral_value) AS unvalued_loans,
        sum(owed) AS outstanding,
        sum(greatest(owed - greatest(collateral_value, 0), 0)) AS uncovered
    FROM owing
    GROUP BY ALL
)
SELECT
    row_number() OVER (
        ORDER BY urgency, uncovered DESC, outstanding DESC, customer_id NULLS LAST
    ) AS priority,
    customer_id, business_name, ['Critical', 'Warning', 'Watch'][urgency] AS severity,
    flagged_loans, unvalued_loans, outstanding, uncovered
FROM customers
