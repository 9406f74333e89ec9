SELECT 'queries_by_status' AS report, count(*) AS row_count FROM queries_by_status
UNION ALL SELECT 'queries_by_type', count(*) FROM queries_by_type
UNION ALL SELECT 'slowest_queries', count(*) FROM slowest_queries
UNION ALL SELECT 'compile_vs_execute', count(*) FROM compile_vs_execute
UNION ALL SELECT 'pruning_efficiency', count(*) FROM pruning_efficiency
UNION ALL SELECT 'hourly_credits', count(*) FROM hourly_credits
UNION ALL SELECT 'warehouse_sizing', count(*) FROM warehouse_sizing
UNION ALL SELECT 'recent_query_insights', count(*) FROM recent_query_insights
UNION ALL SELECT 'insight_summary', count(*) FROM insight_summary
UNION ALL SELECT 'actionable_insights', count(*) FROM actionable_insights
