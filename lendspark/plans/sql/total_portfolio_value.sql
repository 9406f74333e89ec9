SELECT sum(loan_amount) AS total_portfolio_value FROM gold_loan_performance
