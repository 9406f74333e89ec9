"""Tests for the query plan properties needed at scale: skew handling, shuffles and pruning."""

import re

import pytest
from pyspark.sql import functions as F

from lendspark.cli import discover_entry_points
from lendspark.operators.relational import (
    skew_safe_left_join,
    lookup_join,
    null_safe_semi_join,
)
from lendspark.plans import layers
from lendspark.plans.book import LoanBook
from lendspark.sources.store import SILVER, Store
from tests.support import assert_same_rows, run_report_sql, get_final_plan, create_df


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of a test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )


@pytest.fixture
def scans(spark, sample, configure):
    """Return a function that maps table names to their FileScan lines in a report's plan."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_report_scans(name):
        lines = get_final_plan(
            discover_entry_points()[name](spark, sample)
        ).splitlines()
        return {
            re.search(r"(\w+)\.parquet", line)[1]: line
            for line in lines
            if "FileScan" in line
        }

    return get_report_scans


def create_keyed_df(spark, value_col, is_skewed):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).otherwise(row_id) if is_skewed else row_id
    ids_df = spark.range(90_000, numPartitions=8)
    return ids_df.select(key.alias("key"), F.xxhash64(row_id).alias(value_col))


def test_lookup_join_handles_skew_with_aggregated_right_side(spark, as_if_large):
    aggregated_df = (
        create_keyed_df(spark, "amount", False).groupBy("key").agg(F.max("amount"))
    )

    assert "skew=true" in get_final_plan(
        lookup_join(create_keyed_df(spark, "row", True), aggregated_df, "key")
    )


@pytest.mark.parametrize("hot_side", ["rows", "details"])
def test_skew_safe_left_join_handles_skew_on_either_side(spark, as_if_large, hot_side):
    left_df, right_df = (
        create_keyed_df(spark, side, side == hot_side) for side in ("rows", "details")
    )

    assert "skew=true" in get_final_plan(skew_safe_left_join(left_df, right_df, "key"))


@pytest.mark.parametrize("hot_rows", [0, 100], ids=["hot", "even"])
def test_skew_safe_left_join_returns_same_rows_with_or_without_hot_keys(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr("lendspark.operators.relational.HOT_KEY_ROWS", hot_rows)
    left_df = create_df(
        spark, "row int, key string", [(1, "a"), (1, "a"), (2, "b"), (3, None)]
    )
    right_df = create_df(
        spark, "key string, detail int", [("a", 7), ("a", 8), (None, 9), ("c", 9)]
    )

    joined_rows = (
        skew_safe_left_join(left_df, right_df, "key").orderBy("row", "detail").collect()
    )

    assert joined_rows == [
        *[(1, "a", 7)] * 2,
        *[(1, "a", 8)] * 2,
        (2, "b", None),
        (3, None, None),
    ]


def test_applications_and_assessments_are_shuffled_once_without_skew(
    spark, sample, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    plan = get_final_plan(
        discover_entry_points()["total_portfolio_value"](spark, sample)
    )

    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (2, 2)


@pytest.mark.parametrize(
    "name, month",
    [
        ("silver_transactions", "transaction_month"),
        ("silver_loan_applications", "application_month"),
        ("gold_portfolio_summary", "application_month"),
    ],
)
def test_month_filter_prunes_partitions(spark, awkward, store, name, month):
    stored_df = discover_entry_points()[name](spark, awkward, store)

    plan = get_final_plan(stored_df.where(f"{month} = DATE '2024-03-01'"))

    assert re.search(rf"PartitionFilters: \[[^]]*{month}#\d+ = 2024-03-01", plan)


@pytest.mark.parametrize("way", ["alone", "in a build"])
def test_transactions_are_cleaned_and_stored_without_shuffle(
    spark, awkward, store, configure, way
):
    # Avoid parallel partition discovery, which would launch an extra Spark job.
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"})
    raw_tables = {
        "raw_transactions": LoanBook(spark, awkward).table("raw_transactions")
    }
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    sc.setLocalProperty("spark.jobGroup.id", store)
    try:
        if way == "alone":
            layers.silver_transactions(spark, awkward, store)
        else:
            layers.LayerBuild(raw_tables, Store(spark, store)).run(SILVER)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    stored_df = Store(spark, store).table(SILVER, "silver_transactions").read()
    assert_same_rows(stored_df, run_report_sql("silver_transactions", awkward))
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(store))
    assert [len(job.stageIds) for job in jobs] == [1]
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0


def test_semi_join_and_upserted_table_reads_handle_skew(
    spark, store, as_if_large, configure, monkeypatch
):
    # AQE splits skewed partitions by map task, so the hot key must span several files, as at scale.
    monkeypatch.setattr("lendspark.sources.tables.ROWS_PER_KEYED_FILE", 5_000)
    configure({"spark.sql.files.maxPartitionBytes": "256k"})
    skewed_df = create_keyed_df(spark, "row", True)
    uniform_df = create_keyed_df(spark, "row", False).where("key % 3 = 1")
    table = Store(spark, store).table("gold", "things")
    table.replace(skewed_df, key=["key"])
    table.upsert(uniform_df, ["key"])

    result_dfs = (
        null_safe_semi_join(skewed_df, uniform_df, "key"),
        table.read(),
        table.rows_for(skewed_df),
    )

    assert [get_final_plan(df).count("skew=true") for df in result_dfs] == [1, 1, 2]


def test_early_warning_summary_does_not_recompute_loans_for_mean(spark, sample):
    summary_df = discover_entry_points()["early_warning_summary"](spark, sample)

    plan = summary_df._jdf.queryExecution().optimizedPlan().toString()

    # Expect four relations: staged loans (twice), transactions and customers.
    assert plan.count("Relation [") == 4 and "assessment_id" not in plan


def test_advisor_benchmarks_use_two_sort_merge_joins(spark, sample, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    plan = get_final_plan(discover_entry_points()["advisor_benchmarks"](spark, sample))

    assert plan.count("SortMergeJoin") == 2


@pytest.mark.parametrize(
    "name",
    [
        "early_warning_summary",
        "early_warning_migration",
        "pending_application_advice",
        "concentration_risk",
        "health_trends",
        "customer_metrics_by_loan_segment",
        "forecast_backtest",
        "generate_transactions",
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(
    spark, sample, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    plan = get_final_plan(discover_entry_points()[name](spark, sample))

    assert not re.search("Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "name, unread",
    [
        ("total_portfolio_value", "raw_transactions"),
        ("exposure_by_industry", "raw_transactions"),
        ("concentration_risk", "raw_transactions"),
        ("dashboard_monthly_trend", "raw_customers"),
    ],
)
def test_report_does_not_scan_unused_tables(scans, name, unread):
    assert unread not in scans(name)


def test_delinquency_scan_pushes_down_late_fee_filter_and_prunes_columns(scans):
    scan = scans("delinquency_by_industry")["raw_transactions"]

    assert "EqualTo(transaction_type,Late Fee)" in scan
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns == ["loan_id", "amount", "transaction_type", "status"]


def test_query_history_scan_pushes_down_time_and_warehouse_filters(scans):
    scan = scans("queries_by_type")["query_history"]

    assert "GreaterThanOrEqual(start_time" in scan and "EqualTo(warehouse_name" in scan
    assert "query_text" not in scan
