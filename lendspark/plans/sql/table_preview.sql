-- The five smallest transactions.
SELECT (row_number() OVER (ORDER BY posting))::INT AS row_no, *
FROM (SELECT * FROM raw_transactions ORDER BY ALL NULLS LAST LIMIT 5) AS posting
