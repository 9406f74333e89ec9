"""Tests for loading, refreshing and resuming the layers, and for the tables these jobs write."""

from contextlib import suppress

import pytest

from lendspark.plans import layers, profiles
from lendspark.plans.book import NAMESPACE_SETTING, TABLE_SPECS, get_layer
from lendspark.sources.landing import SourceError
from lendspark.sources.schemas import RAW_TABLES
from lendspark.sources.store import QUARANTINE, RAW, REPORTS, Store
from tests.awkward_book import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_by_key,
    column,
    run_report_sql,
    write_landing_files,
    run_sql,
    stop_before_publishing,
)


@pytest.fixture(scope="module")
def older_book(tmp_path_factory):
    return write_landing_files(
        tmp_path_factory.mktemp("older"), **generate_edge_case_tables(seed=8)
    )


def assert_stored_reports_match_sql(spark, store, source, report_names):
    for name in report_names:
        stored_df = Store(spark, store).table(REPORTS, name).read()
        assert_same_rows(stored_df, run_report_sql(name, source))


def test_load_overwrites_raw_tables_only_if_all_sources_are_valid(
    spark, awkward, older_book, store, tmp_path
):
    incomplete_source = write_landing_files(
        tmp_path / "incomplete", raw_customers=[], raw_loan_applications=[]
    )

    layers.load_raw_sources(spark, older_book, store)
    layers.load_raw_sources(spark, awkward, store)
    with pytest.raises(SourceError, match="raw_risk_assessments"):
        layers.load_raw_sources(spark, incomplete_source, store)

    for name in RAW_TABLES:
        stored_df = Store(spark, store).table(RAW, name).read()
        assert_same_rows(stored_df, run_sql(f"SELECT * FROM {name}", awkward))


def test_interrupted_refresh_is_atomic_per_table_and_resumable(
    spark, awkward, older_book, store
):
    layers.refresh_lending_layers(spark, older_book, store, run_id="monday")

    with stop_before_publishing("gold_loan_performance"), pytest.raises(Stopped):
        layers.refresh_lending_layers(spark, awkward, store, run_id="tuesday")

    pending_tables = ("gold_loan_performance", "gold_customer_360")
    old_totals, new_totals = (
        run_report_sql("layer_control_totals", source)
        for source in (older_book, awkward)
    )
    expected = [row for row in old_totals if row["table_name"] in pending_tables]
    expected += [row for row in new_totals if row["table_name"] not in pending_tables]
    assert_same_rows(profiles.layer_control_totals(spark, store), expected)

    with stop_before_publishing("silver_transactions"):
        layers.refresh_lending_layers(spark, awkward, store, run_id="tuesday")

    for name in TABLE_SPECS:
        stored_df = Store(spark, store).table(get_layer(name), name).read()
        assert_same_rows(stored_df, run_report_sql(name, awkward))
    profile_reports = [
        "customers_by_industry",
        "application_status_profile",
        "risk_tier_profile",
    ]
    assert_stored_reports_match_sql(
        spark, store, awkward, ["raw_silver_reconciliation", *profile_reports]
    )
    unused_paths = column(layers.list_unused_folders(spark, store), "path")
    assert f"{store}/gold/gold_loan_performance/version=2" in unused_paths


@pytest.mark.parametrize("is_stopped", [False, True])
def test_reused_run_id_with_changed_files_rebuilds_all_tables(
    spark, store, tmp_path, is_stopped
):
    landing_dir = write_landing_files(
        tmp_path / "landing", **generate_edge_case_tables()
    )
    with suppress(Stopped), stop_before_publishing(
        "gold_customer_360" if is_stopped else "none"
    ):
        layers.refresh_lending_layers(spark, landing_dir, store, run_id="today")

    layers.refresh_lending_layers(
        spark,
        write_landing_files(landing_dir, **generate_edge_case_tables(8)),
        store,
        run_id="today",
    )

    totals_df = profiles.layer_control_totals(spark, store)
    assert_same_rows(totals_df, run_report_sql("layer_control_totals", landing_dir))


def test_load_refresh_and_read_support_custom_namespaces(spark, awkward, store):
    layers.load_raw_sources(spark, awkward, store, namespace="bronze")
    layers.refresh_lending_layers(
        spark, store, store, "clean", "marts", raw_namespace="bronze"
    )

    reader_session = spark.newSession()
    reader_session.conf.set(NAMESPACE_SETTING.format(layer="silver"), "live,clean")
    reader_session.conf.set(NAMESPACE_SETTING.format(layer="gold"), "marts")
    totals_df = profiles.layer_control_totals(reader_session, store)

    assert_same_rows(totals_df, run_report_sql("layer_control_totals", awkward))


def test_union_of_quarantined_and_valid_rows_equals_raw_input(spark, awkward, store):
    layers.quarantine_rejected_rows(spark, awkward, store)

    rejected_df = (
        Store(spark, store).table(QUARANTINE, "raw_transactions").read().drop("reason")
    )
    valid_df = layers.silver_transactions(spark, awkward, store).select(
        rejected_df.columns
    )
    assert_same_rows(
        rejected_df.union(valid_df), run_sql("FROM raw_transactions", awkward)
    )


def test_parity_build_reports_failures_and_mismatches_without_modifying_main_build(
    spark, awkward, older_book, store
):
    layers.refresh_lending_layers(spark, older_book, store)

    with stop_before_publishing("gold_loan_performance"):
        parity_df = layers.build_models_with_parity(
            spark, awkward, store, " trial_s ", "trial_g"
        )

    old_counts, new_counts = (
        {
            row["table_name"]: row["row_count"]
            for row in run_report_sql("layer_control_totals", source)
        }
        for source in (older_book, awkward)
    )
    unbuilt_statuses = {
        "gold_loan_performance": "failed",
        "gold_customer_360": "skipped",
    }
    status_by_table = collect_by_key(
        Store(spark, store).table(REPORTS, "build_status").read(), "table_name"
    )
    for name, row in collect_by_key(parity_df, "table_name").items():
        assert status_by_table[name]["status"] == unbuilt_statuses.get(name, "success")
        assert row["target_namespace"] == f"trial_{name[0]}"
        assert row["row_count"] == (
            None if name in unbuilt_statuses else new_counts[name]
        )
        assert row["main_row_count"] == old_counts[name]
        assert row["counts_match"] == (row["row_count"] == old_counts[name])


def test_parity_build_rejects_main_namespaces(spark, awkward, store):
    with pytest.raises(ValueError, match="main build"):
        layers.build_models_with_parity(spark, awkward, store, gold_namespace=" gold")
