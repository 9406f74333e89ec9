-- Severities on 31 March 2024 against those of today.
WITH by_then AS (
    SELECT
        loan_id,
        sum(amount) FILTER (transaction_type = 'Repayment') AS repaid,
        count(*) FILTER (transaction_type = 'Late Fee') AS fees
    FROM silver_transactions
    WHERE transaction_date <= DATE '2024-03-31'
    GROUP BY ALL
),
moves AS (
    SELECT
        loan_amount,
        coalesce(fees, 0) AS late,
        coalesce(repaid * 1000000, 0)::HUGEINT / nullif(loan_amount * 100, 0)::HUGEINT
            AS basis_points,
        greatest(100 - 10 * late - if(basis_points < 2000, 20, 0), 0) AS health,
        CASE
            WHEN decision_date IS NULL OR decision_date > DATE '2024-03-31' THEN 'New'
            WHEN health < 30 OR late >= 5 OR round(basis_points) < 1000 THEN 'Critical'
            WHEN health <= 50 OR late >= 3 OR round(basis_points) < 3000 THEN 'Warning'
            WHEN health <= 65 OR late >= 1
                OR (risk_tier IN ('High', 'Very High') AND loan_amount > avg(loan_amount) OVER ())
                THEN 'Watch'
            ELSE 'None'
        END AS previous_severity,
        coalesce(severity, 'None') AS current_severity
    FROM graded_loans
    LEFT JOIN by_then ON loan_id = application_id
)
SELECT
    previous_severity,
    current_severity,
    count(*) AS loan_count,
    coalesce(sum(loan_amount), 0) AS exposure,
    list_position(['None', 'Watch', 'Warning', 'Critical', 'New'], current_severity)
    > list_position(['None', 'Watch', 'Warning', 'Critical', 'New'], previous_severity)
        AS deteriorated
FROM moves
GROUP BY previous_severity, current_severity
