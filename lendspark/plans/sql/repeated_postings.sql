-- Each payment total of the loan performance table, and the part of it that repeats add.
WITH counted AS (
    SELECT transaction_type, amount, is_repeat
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY transaction_id, loan_id, transaction_type, amount) > 1
            AND transaction_id IS NOT NULL AS is_repeat
        FROM silver_transactions
    )
    JOIN gold_loan_performance ON loan_id = application_id
)
SELECT
    gold_total,
    coalesce(sum(if(is_count, sign(amount), amount)), 0) AS reported,
    coalesce(sum(if(is_count, sign(amount), amount)) FILTER (is_repeat), 0) AS overstated,
    100 * overstated / nullif(reported, 0) AS overstated_pct
FROM (
    VALUES
        ('total_repaid', 'Repayment', false),
        ('total_interest_paid', 'Interest', false),
        ('total_late_fees', 'Late Fee', false),
        ('late_payment_count', 'Late Fee', true),
        ('repayment_count', 'Repayment', true)
) AS totals (gold_total, transaction_type, is_count)
LEFT JOIN counted USING (transaction_type)
GROUP BY gold_total
