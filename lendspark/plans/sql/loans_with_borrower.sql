-- Every loan with its borrower's name, industry and state, which are null if it is unknown.
SELECT loan.*, business_name, industry, state
FROM gold_loan_performance AS loan
LEFT JOIN silver_customers USING (customer_id)
