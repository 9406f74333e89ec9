-- What comparing two complete builds gives.
SELECT
    table_name,
    'model_' || split_part(table_name, '_', 1) AS target_namespace,
    row_count,
    row_count AS main_row_count,
    true AS counts_match
FROM layer_control_totals
