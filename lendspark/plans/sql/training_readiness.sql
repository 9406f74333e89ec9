WITH classes AS (
    SELECT label::INT AS is_default, count(loan.is_default) AS class_count
    FROM range(2) AS labels (label)
    LEFT JOIN labelled_loans AS loan ON loan.is_default = label
    GROUP BY label
)
SELECT
    *,
    round(1000 * class_count / nullif(sum(class_count) OVER (), 0)) / 10 AS class_pct,
    (sum(class_count) OVER ())::BIGINT AS total_rows,
    if(total_rows >= 100, 'PASS - sufficient data', 'WARNING - very small dataset') AS data_check,
    if(
        min(class_count) OVER () >= 10,
        'PASS - both classes represented',
        'WARNING - severe class imbalance'
    ) AS balance_check
FROM classes
