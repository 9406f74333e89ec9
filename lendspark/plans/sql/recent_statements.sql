-- The lending warehouse's statements from two days before 1 July 2024 on.
SELECT *
FROM query_history
WHERE start_time >= TIMESTAMP '2024-06-29' AND warehouse_name = 'LENDING_WH'
