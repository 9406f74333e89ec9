WITH opportunities AS (
    SELECT
        query_id,
        insight_topic,
        json_extract_string(if(json_valid(message), message, NULL), '$.description')
            AS issue_description,
        suggestions[1] AS recommendation,
        total_elapsed_time
    FROM query_insights
    WHERE is_opportunity AND start_time >= TIMESTAMP '2024-06-29'
)
SELECT
    (row_number() OVER (
        ORDER BY total_elapsed_time DESC, query_id, insight_topic, issue_description, recommendation
    ))::INT AS row_no,
    * EXCLUDE (total_elapsed_time),
    round(total_elapsed_time / 10) / 100 AS duration_sec
FROM opportunities
QUALIFY row_no <= 10
