"""Performance reports on the SQL warehouse, from the logs in a landing folder.

Most of them look back `days` from `as_of`. The clock plays no role, so a report can be redone.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators import quality, tuning, workload
from lendspark.sources.landing import read_source
from lendspark.sources.store import Store

AS_OF = datetime(2024, 7, 1)
DAYS = 2
WAREHOUSE = "LENDING_WH"


def workload_review(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    warehouse: str = WAREHOUSE,
) -> DataFrame:
    """Write all ten reports on recent statements, credits and insights, and return row counts."""
    warehouse_reports = (
        queries_by_status,
        queries_by_type,
        slowest_queries,
        compile_vs_execute,
        pruning_efficiency,
        warehouse_sizing,
    )
    account_reports = (
        hourly_credits,
        recent_query_insights,
        insight_summary,
        actionable_insights,
    )
    written_reports = Store(spark, store).deliver(
        **{
            report.__name__: report(spark, source, as_of, days, warehouse)
            for report in warehouse_reports
        },
        **{
            report.__name__: report(spark, source, as_of, days)
            for report in account_reports
        },
    )
    return quality.count_table_rows(written_reports).withColumnRenamed(
        "table_name", "report"
    )


def statement_tuning_review(
    spark: SparkSession, source: str, changed_at: datetime = datetime(2024, 6, 30)
) -> DataFrame:
    """Report which recurring statements take the most time, why, and whether a change helped."""
    logs = (
        read_source(spark, source, name) for name in ("query_history", "query_insights")
    )
    return tuning.summarise_statement_patterns(*logs, changed_at)


def queries_by_status(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    warehouse: str = WAREHOUSE,
) -> DataFrame:
    """Summarise the count, duration and data volume of recent statements by execution status."""
    return workload.summarise_by_status(
        _read_warehouse_statements(spark, source, as_of, days, warehouse)
    )


def queries_by_type(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    warehouse: str = WAREHOUSE,
) -> DataFrame:
    """Summarise the warehouse's recent statements and their duration by statement type."""
    return workload.summarise_by_type(
        _read_warehouse_statements(spark, source, as_of, days, warehouse)
    )


def slowest_queries(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    warehouse: str = WAREHOUSE,
    count: int = 10,
) -> DataFrame:
    """Return the slowest recent statements, which are the first candidates for tuning."""
    return workload.get_slowest_statements(
        _read_warehouse_statements(spark, source, as_of, days, warehouse), count
    )


def compile_vs_execute(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    warehouse: str = WAREHOUSE,
) -> DataFrame:
    """Compare compilation, execution and queue time by statement type."""
    return workload.compare_compile_and_execution_time(
        _read_warehouse_statements(spark, source, as_of, days, warehouse)
    )


def pruning_efficiency(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    warehouse: str = WAREHOUSE,
    count: int = 15,
) -> DataFrame:
    """Return recent statements with the worst partition pruning, which clustering would help."""
    return workload.get_worst_pruned_statements(
        _read_warehouse_statements(spark, source, as_of, days, warehouse), count
    )


def warehouse_sizing(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    warehouse: str = WAREHOUSE,
) -> DataFrame:
    """Assess whether spills or long-running statements call for a larger warehouse."""
    return workload.assess_warehouse_sizing(
        _read_warehouse_statements(spark, source, as_of, days, warehouse)
    )


def hourly_credits(
    spark: SparkSession, source: str, as_of: datetime = AS_OF, days: int = DAYS
) -> DataFrame:
    """Return recent credit usage by hour and warehouse. `queries_run` counts metering records."""
    hourly_df = workload.hourly_credits(
        _read_recent_log(spark, source, "metering_history", as_of, days)
    )
    return hourly_df.withColumnRenamed("reading_count", "queries_run").orderBy(
        *workload.HOUR_KEY
    )


def warehouse_utilization(
    spark: SparkSession, source: str, as_of: datetime = AS_OF, days: int = DAYS
) -> DataFrame:
    """Compute the cost per statement by hour and warehouse, and identify idle billed hours."""
    return workload.compute_utilization(
        _read_recent_log(spark, source, "query_history", as_of, days),
        _read_recent_log(spark, source, "metering_history", as_of, days),
    )


def recent_query_insights(
    spark: SparkSession, source: str, as_of: datetime = AS_OF, days: int = DAYS
) -> DataFrame:
    """Return all recent query insights, with actionable ones first."""
    return workload.rank_insights(
        _read_recent_log(spark, source, "query_insights", as_of, days)
    )


def insight_summary(
    spark: SparkSession, source: str, as_of: datetime = AS_OF, days: int = DAYS
) -> DataFrame:
    """Count total and actionable query insights by type."""
    return workload.summarise_insights(
        _read_recent_log(spark, source, "query_insights", as_of, days)
    )


def actionable_insights(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    count: int = 10,
) -> DataFrame:
    """Return actionable insights for the slowest statements, to prioritise tuning."""
    insights = _read_recent_log(spark, source, "query_insights", as_of, days)
    return workload.get_actionable_insights(insights, count)


def approx_query_latency(spark: SparkSession, source: str) -> DataFrame:
    """Estimate latency percentiles by warehouse and statement type over the full query history."""
    return workload.compute_latency_quantiles(
        read_source(spark, source, "query_history")
    )


def _read_recent_log(
    spark: SparkSession, source: str, log: str, as_of: datetime, days: int
) -> DataFrame:
    return workload.filter_recent(read_source(spark, source, log), as_of, days)


def _read_warehouse_statements(
    spark: SparkSession, source: str, as_of: datetime, days: int, warehouse: str
) -> DataFrame:
    statements = _read_recent_log(spark, source, "query_history", as_of, days)
    return statements.where(F.col("warehouse_name") == warehouse)
