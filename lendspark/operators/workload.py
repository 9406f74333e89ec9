"""Workload reports for the loan book's SQL warehouse, built from query history and billing logs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import (
    coalesce_zero,
    rounded_percent,
    rounded_ratio,
    to_wide_decimal,
)
from lendspark.functions.bands import first_match
from lendspark.functions.dates import truncate_to_hour, timestamp_ntz_literal
from lendspark.functions.json_text import extract_json_field
from lendspark.operators.relational import ascending, union_by_name, get_top_rows

MILLISECONDS_PER_SECOND = 1000
BYTES_PER_MEGABYTE = 1024 * 1024
SLOW_STATEMENT_MILLISECONDS = 60_000

# Maps each pruning grade to the maximum percentage of partitions scanned.
PRUNING_GRADES = {
    "EXCELLENT pruning": 20,
    "GOOD pruning": 50,
    "MODERATE - consider clustering": 80,
}
FULL_SCAN = "FULL SCAN - needs optimization"

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy. Each task shuffles a sketch
# of roughly this many values per group, so keep the accuracy no higher than necessary.
LATENCY_ACCURACY = 1_000

HOUR_KEY = ("hour", "warehouse_name")
EXACT_CREDITS = "_exact_credits"


def filter_recent(log_df: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Keep entries that started at or after `as_of` minus `days`, with no upper bound."""
    return log_df.where(
        F.col("start_time") >= timestamp_ntz_literal(as_of - timedelta(days=days))
    )


def summarise_by_status(statements: DataFrame) -> DataFrame:
    """Aggregate count, mean duration and MB scanned by execution status, most frequent first."""
    total_bytes_scanned = F.sum(to_wide_decimal(F.col("bytes_scanned")))
    status_summary = statements.groupBy("execution_status").agg(
        F.count("*").alias("query_count"),
        _mean_seconds("total_elapsed_time").alias("avg_duration_sec"),
        _to_megabytes(total_bytes_scanned, 1).alias("total_mb_scanned"),
    )
    return status_summary.orderBy(F.desc("query_count"))


def summarise_by_type(statements: DataFrame) -> DataFrame:
    """Aggregate count and durations of successful statements by query type, most frequent first."""
    return (
        filter_successful(statements)
        .groupBy("query_type")
        .agg(F.count("*").alias("query_count"), *_mean_and_max_duration())
        .orderBy(F.desc("query_count"))
    )


def get_slowest_statements(statements: DataFrame, limit: int) -> DataFrame:
    """Return the slowest successful statements with their compile and execution times."""
    with_preview = _with_preview(filter_successful(statements), 80)
    return get_top_rows(
        with_preview, [F.desc("total_elapsed_time"), F.asc("query_id")], limit
    ).select(
        "row_no",
        "query_id",
        "query_type",
        _to_seconds(F.col("total_elapsed_time")).alias("duration_sec"),
        _to_seconds(F.col("compilation_time")).alias("compile_sec"),
        _to_seconds(F.col("execution_time")).alias("exec_sec"),
        _to_megabytes(F.col("bytes_scanned"), 2).alias("mb_scanned"),
        "rows_produced",
        "partitions_scanned",
        "partitions_total",
        "query_preview",
    )


def compare_compile_and_execution_time(statements: DataFrame) -> DataFrame:
    """Compute mean compile, execution and queue time by query type, slowest to compile first."""
    # Ratio of two means, cross-multiplied because each has its own non-null count.
    compile_pct = rounded_percent(
        to_wide_decimal(F.sum("compilation_time")) * F.count("total_elapsed_time"),
        to_wide_decimal(F.sum("total_elapsed_time")) * F.count("compilation_time"),
    )
    return (
        filter_successful(statements)
        .where(F.col("total_elapsed_time") > 0)
        .groupBy("query_type")
        .agg(
            F.count("*").alias("query_count"),
            _mean_seconds("compilation_time").alias("avg_compile_sec"),
            _mean_seconds("execution_time").alias("avg_exec_sec"),
            _mean_seconds("queued_overload_time").alias("avg_queue_sec"),
            compile_pct.alias("compile_pct"),
        )
        .orderBy(F.desc("avg_compile_sec"))
    )


def get_worst_pruned_statements(statements: DataFrame, limit: int) -> DataFrame:
    """Return the successful statements with the worst partition pruning, each with a grade."""
    scanned = F.col("partitions_scanned")
    total = F.col("partitions_total")
    grade = first_match(
        (
            (scanned * 100 <= total * max_pct, label)
            for label, max_pct in PRUNING_GRADES.items()
        ),
        FULL_SCAN,
    )
    scans = _with_preview(filter_successful(statements).where(total > 0), 60)
    scans = scans.withColumn("scan_pct", rounded_percent(scanned, total))
    return get_top_rows(scans, [F.desc("scan_pct"), F.asc("query_id")], limit).select(
        "row_no",
        "query_id",
        scanned,
        total,
        "scan_pct",
        grade.alias("pruning_assessment"),
        _to_megabytes(F.col("bytes_scanned"), 2).alias("mb_scanned"),
        "query_preview",
    )


def assess_warehouse_sizing(statements: DataFrame) -> DataFrame:
    """Aggregate durations and spills by warehouse size and add a sizing recommendation."""
    local_spill = F.sum("bytes_spilled_to_local_storage")
    remote_spill = F.sum("bytes_spilled_to_remote_storage")
    has_slow_statement = F.max("total_elapsed_time") > SLOW_STATEMENT_MILLISECONDS
    recommendation = first_match(
        [
            (remote_spill > 0, "SIZE UP - remote spilling detected"),
            (local_spill > 0, "CONSIDER sizing up - local spilling"),
            (has_slow_statement, "CONSIDER sizing up - queries > 60s"),
        ],
        "CURRENT SIZE OK",
    )
    return (
        filter_successful(statements)
        .groupBy("warehouse_size")
        .agg(
            F.count("*").alias("total_queries"),
            *_mean_and_max_duration(),
            local_spill.alias("total_local_spill"),
            remote_spill.alias("total_remote_spill"),
            recommendation.alias("sizing_recommendation"),
        )
    )


def compute_latency_quantiles(statements: DataFrame) -> DataFrame:
    """Estimate latency percentiles per warehouse and query type using mergeable sketches."""
    elapsed = F.col("total_elapsed_time")
    quantiles = F.percentile_approx(
        elapsed, list(LATENCY_QUANTILES.values()), LATENCY_ACCURACY
    )
    return (
        filter_successful(statements)
        .where(elapsed.isNotNull())
        .groupBy("warehouse_name", "query_type")
        .agg(
            F.count("*").alias("query_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
            F.max(elapsed).alias("max_ms"),
        )
    )


def hourly_credits(readings: DataFrame) -> DataFrame:
    """Sum credits and count metering readings per hour and warehouse."""
    return merge_hourly_totals(to_hourly_totals(readings)).drop(EXACT_CREDITS)


def to_hourly_totals(readings: DataFrame) -> DataFrame:
    """Convert each metering reading to a partial hourly aggregate with a count of 1."""
    credits = F.col("credits_used").cast("decimal(38,9)")
    reading_count = F.lit(1).cast("long")
    return _with_hour(readings).select(
        *HOUR_KEY, reading_count.alias("reading_count"), credits.alias(EXACT_CREDITS)
    )


def merge_hourly_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial totals by hour and warehouse, keeping the unrounded sum for later merges."""
    return partial_totals.groupBy(*HOUR_KEY).agg(
        F.round(F.sum(EXACT_CREDITS), 4).cast("decimal(38,4)").alias("credits_used"),
        F.sum("reading_count").alias("reading_count"),
        F.sum(EXACT_CREDITS).alias(EXACT_CREDITS),
    )


def compute_utilization(statements: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute query load and credits per hour and warehouse in one aggregation over both logs."""
    credits = F.col("credits_used")
    query_count = F.col("query_count")
    executions = statements.select(
        "start_time", "warehouse_name", "execution_time", F.lit(1).alias("ran")
    )
    return (
        _with_hour(
            union_by_name([executions, readings]).where(F.isnotnull("warehouse_name"))
        )
        .groupBy(*HOUR_KEY)
        .agg(
            F.count("ran").alias("query_count"),
            coalesce_zero(F.sum("execution_time")).alias("execution_ms"),
            coalesce_zero(F.sum(credits)).cast("decimal(38,9)").alias("credits_used"),
        )
        .withColumns(
            {
                "credits_per_query": F.try_divide(credits.cast("double"), query_count),
                "is_idle": (credits > 0) & (query_count == 0),
            }
        )
    )


def rank_insights(insights: DataFrame) -> DataFrame:
    """Sort insights with opportunities first, then by descending statement duration."""
    # Sorting by query_id too avoids partition skew when many rows share the same duration.
    ranked = insights.orderBy(
        F.desc("is_opportunity"), F.desc("total_elapsed_time"), "query_id"
    )
    return ranked.select(
        "query_id",
        "insight_type_id",
        "insight_topic",
        "is_opportunity",
        "message",
        "suggestions",
        _to_seconds(F.col("total_elapsed_time")).alias("duration_sec"),
    )


def summarise_insights(insights: DataFrame) -> DataFrame:
    """Count total and actionable insights by topic and type, most frequent first."""
    insight_counts = insights.groupBy("insight_topic", "insight_type_id").agg(
        F.count("*").alias("occurrence_count"),
        F.count_if("is_opportunity").alias("actionable_count"),
    )
    return insight_counts.orderBy(F.desc("occurrence_count"))


def get_actionable_insights(insights: DataFrame, limit: int) -> DataFrame:
    """Return actionable insights for the slowest statements, with description and top suggestion.

    The description is a trailing sort key, so its JSON is parsed only for ties and returned rows.
    """
    description = extract_json_field(F.col("message"), "description")
    suggestion = F.get("suggestions", 0)
    sort_keys = [
        F.desc("total_elapsed_time"),
        *ascending("query_id", "insight_topic", description, suggestion),
    ]
    return get_top_rows(insights.where("is_opportunity"), sort_keys, limit).select(
        "row_no",
        "query_id",
        "insight_topic",
        description.alias("issue_description"),
        suggestion.alias("recommendation"),
        _to_seconds(F.col("total_elapsed_time")).alias("duration_sec"),
    )


def filter_successful(statements: DataFrame) -> DataFrame:
    """Keep statements that completed successfully."""
    return statements.where(F.col("execution_status") == "SUCCESS")


def _with_hour(log_df: DataFrame) -> DataFrame:
    return log_df.withColumn("hour", truncate_to_hour(F.col("start_time")))


def _with_preview(statements: DataFrame, length: int) -> DataFrame:
    return statements.withColumn("query_preview", F.substring("query_text", 1, length))


def _mean_and_max_duration() -> list[Column]:
    return [
        _mean_seconds("total_elapsed_time").alias("avg_duration_sec"),
        _to_seconds(F.max("total_elapsed_time")).alias("max_duration_sec"),
    ]


def _to_seconds(milliseconds: Column) -> Column:
    return rounded_ratio(milliseconds, MILLISECONDS_PER_SECOND, 2).cast("double")


def _mean_seconds(column: str) -> Column:
    return rounded_ratio(
        F.sum(column), F.count(column) * MILLISECONDS_PER_SECOND, 2
    ).cast("double")


def _to_megabytes(size_bytes: Column, scale: int) -> Column:
    return rounded_ratio(size_bytes, BYTES_PER_MEGABYTE, scale).cast("double")
