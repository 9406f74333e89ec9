"""Identify recurring SQL statements worth tuning and their performance bottlenecks."""

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import coalesce_zero, to_wide_decimal
from lendspark.functions.dates import timestamp_ntz_literal
from lendspark.operators.workload import (
    MILLISECONDS_PER_SECOND,
    PRUNING_GRADES,
    filter_successful,
)

UNPRUNED_PERCENT = max(PRUNING_GRADES.values())

# (regex, replacement) pairs for the parts of a statement that can vary between runs.
_NORMALISATION_RULES = (
    (r"\s+", " "),
    (r"\A | \z", ""),
    ("[0-9]+", "?"),
    (r"(?<=\?), \?", ""),
)


def normalise_statement(query_text: Column) -> Column:
    """Normalise case and whitespace, and replace each number or list of numbers with `?`."""
    normalised = F.translate(query_text, ascii_uppercase, ascii_lowercase)
    for regex, replacement in _NORMALISATION_RULES:
        normalised = F.regexp_replace(normalised, regex, replacement)
    return normalised


def summarise_statement_patterns(
    statements: DataFrame, insights: DataFrame, changed_at: datetime
) -> DataFrame:
    """Aggregate successful statements by normalised pattern.

    Reports total runtime, bottleneck counts and average runtime before and after `changed_at`.
    """
    opportunity_counts = insights.where("is_opportunity").groupBy("query_id").count()
    elapsed_ms = F.col("total_elapsed_time")
    is_before = F.col("start_time") < timestamp_ntz_literal(changed_at)
    scanned, total = (
        to_wide_decimal(F.col(f"partitions_{name}")) for name in ("scanned", "total")
    )
    spilled_bytes = F.greatest(
        "bytes_spilled_to_local_storage", "bytes_spilled_to_remote_storage"
    )
    bottlenecks = {
        "unpruned_runs": (total > 0) & (scanned * 100 > total * UNPRUNED_PERCENT),
        "spilled_runs": spilled_bytes > 0,
        "queued_runs": F.col("queued_overload_time") > 0,
        "compile_bound_runs": F.col("compilation_time") > F.col("execution_time"),
    }

    def sum_seconds(milliseconds: Column) -> Column:
        return (
            F.sum(to_wide_decimal(milliseconds)).cast("double")
            / MILLISECONDS_PER_SECOND
        )

    def mean_seconds(condition: Column) -> Column:
        filtered_ms = F.when(condition, elapsed_ms)
        return F.try_divide(sum_seconds(filtered_ms), F.count(filtered_ms))

    runs = filter_successful(statements).withColumn(
        "pattern", normalise_statement(F.col("query_text"))
    )
    runs_by_pattern = runs.join(opportunity_counts, "query_id", "left").groupBy(
        "pattern"
    )
    return runs_by_pattern.agg(
        F.count("*").alias("runs"),
        sum_seconds(elapsed_ms).alias("total_seconds"),
        coalesce_zero(F.sum("count")).alias("opportunities"),
        *(F.count_if(condition).alias(name) for name, condition in bottlenecks.items()),
        mean_seconds(is_before).alias("avg_seconds_before"),
        mean_seconds(~is_before).alias("avg_seconds_after"),
    ).orderBy(F.desc("total_seconds"))
