-- The area under the ROC curve comes from the defaults' mean ranks (Mann and Whitney 1947).
WITH ranked AS (
    SELECT
        model_version,
        is_default,
        (credit_score < 650)::INT AS predicted,
        rank() OVER (PARTITION BY model_version ORDER BY credit_score DESC)
        + (count(*) OVER (PARTITION BY model_version, credit_score) - 1) / 2 AS mean_rank
    FROM labelled_loans
)
SELECT
    model_version,
    count(*) AS loan_count,
    sum(is_default)::BIGINT AS default_count,
    avg((predicted = is_default)::INT) AS accuracy,
    sum(predicted * is_default) / nullif(sum(predicted), 0) AS precision_score,
    sum(predicted * is_default) / nullif(default_count, 0) AS recall_score,
    2 * sum(predicted * is_default) / nullif(sum(predicted) + default_count, 0) AS f1_score,
    (sum(mean_rank * is_default) - default_count * (default_count + 1) / 2)
    / nullif(default_count * (loan_count - default_count), 0) AS auc,
    CASE
        WHEN auc > 0.9 THEN 'Excellent'
        WHEN auc > 0.8 THEN 'Good'
        WHEN auc > 0.7 THEN 'Fair'
        WHEN auc > 0.5 THEN 'Weak'
        WHEN auc <= 0.5 THEN 'No better than random'
    END AS auc_grade
FROM ranked
GROUP BY model_version
