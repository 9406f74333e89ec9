SELECT
    application_id, loan_amount, loan_term_months, interest_rate, credit_score, risk_tier,
    loan_product, is_default
FROM labelled_loans
