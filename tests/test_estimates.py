"""Test approximate aggregations against exact counts and quantiles."""

import math

import pytest
from pyspark.sql import functions as F

from lendspark.definitions import build_definition_sql
from lendspark.operators import quality, workload
from lendspark.operators.gold import SUMMARY_DIMENSIONS
from lendspark.plans.profiles import approx_column_profile, approx_unique_customers
from lendspark.plans.workload import approx_query_latency
from tests.support import collect_records, run_sql


@pytest.mark.parametrize("book", ["large_sample", "awkward", "empty"])
def test_approx_unique_customers_is_within_tolerance_at_every_grain(
    request, spark, book
):
    source = request.getfixturevalue(book)
    dimensions = ", ".join(SUMMARY_DIMENSIONS)

    estimated = collect_records(approx_unique_customers(spark, source))

    query = f"""
        SELECT
            lpad(bin(15 - grouping({dimensions})), 4, '0') AS grain,
            {dimensions},
            count(*) AS applications,
            count(DISTINCT customer_id) AS customers
        FROM ({build_definition_sql("silver_loan_applications")})
        LEFT JOIN ({build_definition_sql("silver_customers")}) USING (customer_id)
        GROUP BY CUBE ({dimensions})
        HAVING count(*) > 0
    """
    exact = {tuple(row.values())[:5]: row for row in run_sql(query, source)}
    assert len(estimated) == len(exact)
    for row in estimated:
        expected = exact[tuple(row.values())[:5]]
        assert row["total_applications"] == expected["applications"]
        assert math.isclose(
            row["approx_customers"], expected["customers"], rel_tol=0.03
        )


@pytest.mark.parametrize("book", ["large_sample", "awkward", "empty"])
def test_raw_column_profiles_match_exact_counts_within_tolerance(request, spark, book):
    source = request.getfixturevalue(book)

    profiles = approx_column_profile(spark, source).collect()

    assert len(profiles) == 40
    for table, name, row_count, null_count, distinct_count in profiles:
        count_exprs = f"count(*) AS n, count({name}) AS filled, count(DISTINCT {name}) AS different"
        (expected,) = run_sql(f"SELECT {count_exprs} FROM {table}", source)
        assert (row_count, row_count - null_count) == (
            expected["n"],
            expected["filled"],
        )
        assert distinct_count == pytest.approx(expected["different"], rel=0.03)


def test_approx_distinct_is_independent_of_duplicates_and_partitioning(spark):
    values = spark.range(300_000, numPartitions=1)

    baseline_estimate, duplicated_estimate = (
        quality.profile_columns({"numbers": df}).first().approx_distinct
        for df in (values, values.union(values).repartition(7))
    )

    assert baseline_estimate == duplicated_estimate == pytest.approx(300_000, rel=0.03)


@pytest.mark.parametrize("book", ["large_sample", "awkward"])
def test_latency_quantiles_are_observed_values_within_rank_tolerance(
    request, spark, book
):
    source = request.getfixturevalue(book)

    estimated = collect_records(approx_query_latency(spark, source))

    query = """
        SELECT warehouse_name, query_type, list_sort(list(total_elapsed_time)) AS durations
        FROM query_history
        WHERE execution_status = 'SUCCESS' AND total_elapsed_time IS NOT NULL
        GROUP BY ALL
    """
    exact = {
        tuple(row.values())[:2]: row["durations"] for row in run_sql(query, source)
    }
    assert len(estimated) == len(exact)
    for row in estimated:
        durations = exact[row["warehouse_name"], row["query_type"]]
        count = len(durations)
        rank_tolerance = 0.002 * len(durations) + 1
        assert (row["query_count"], row["max_ms"]) == (count, durations[-1])
        for name, quantile in workload.LATENCY_QUANTILES.items():
            min_rank = math.ceil(quantile * count - rank_tolerance)
            max_rank = math.floor(quantile * count + rank_tolerance)
            assert row[name] in durations[max(min_rank - 1, 0) : max_rank]


def test_latency_quantiles_stay_accurate_across_many_partitions(spark):
    count = 1_000_003
    query_history = spark.range(count, numPartitions=200).select(
        F.lit("SUCCESS").alias("execution_status"),
        F.lit("LENDING_WH").alias("warehouse_name"),
        F.lit("SELECT").alias("query_type"),
        (F.col("id") * 7_919 % count + 1).alias("total_elapsed_time"),
    )

    (row,) = collect_records(workload.compute_latency_quantiles(query_history))

    for name, quantile in workload.LATENCY_QUANTILES.items():
        assert row[name] == pytest.approx(quantile * count, abs=0.002 * count)
