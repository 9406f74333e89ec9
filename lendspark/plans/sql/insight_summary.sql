SELECT
    insight_topic,
    insight_type_id,
    count(*) AS occurrence_count,
    count(*) FILTER (is_opportunity) AS actionable_count
FROM recent_query_insights
GROUP BY ALL
