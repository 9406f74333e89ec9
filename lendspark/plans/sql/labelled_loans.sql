-- Approved, assessed applications, with whether the loan has had a late fee.
SELECT
    *,
    EXISTS (
        SELECT 1 FROM silver_transactions WHERE loan_id = application_id AND is_late_payment
    )::INT AS is_default
FROM silver_loan_applications
WHERE is_approved = 1 AND credit_score IS NOT NULL AND risk_tier IS NOT NULL
