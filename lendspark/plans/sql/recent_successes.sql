-- Milliseconds divided by 10 are hundredths of a second, which is how the reports round them.
SELECT * FROM recent_statements WHERE execution_status = 'SUCCESS'
