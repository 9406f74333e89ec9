-- The number of rows in all ten tables.
SELECT upper(split_part(table_name, '_', 1)) AS layer, upper(table_name) AS table_name, row_count
FROM (
    SELECT table_name, row_count FROM raw_table_sizes
    UNION ALL SELECT table_name, row_count FROM layer_control_totals
)
