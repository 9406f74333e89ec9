"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lendspark.sources.store import LIVE, Store
from lendspark.streaming import monitors, silver
from tests.awkward_book import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    column,
    run_report_sql,
    write_landing_files,
    stop_after_publishing,
    stop_before_publishing,
    stored_rows_read,
)

# Upsert streams as (stream function, target table, reference SQL definition, streaming sources).
STREAMS = [
    (
        silver.stream_customer_upsert,
        "silver_customers",
        "silver_customers",
        ["raw_customers"],
    ),
    (
        silver.stream_application_enrichment,
        "silver_loan_applications",
        "silver_loan_applications",
        ["raw_loan_applications", "raw_risk_assessments"],
    ),
    (
        monitors.stream_early_warnings,
        "early_warnings",
        "early_warning_scan",
        ["raw_transactions"],
    ),
    (
        monitors.stream_hourly_credits,
        "hourly_credits",
        "hourly_credit_totals",
        ["metering_history"],
    ),
]


def prepare_stream_batches(landing_dir, stream_sources, num_batches):
    """Write the static tables and return the streaming sources shuffled and split into batches."""
    tables = generate_edge_case_tables()
    write_landing_files(
        landing_dir,
        **{name: rows for name, rows in tables.items() if name not in stream_sources},
    )
    for name in stream_sources:
        random.Random(1).shuffle(tables[name])
    return [
        {name: tables[name][i::num_batches] for name in stream_sources}
        for i in range(num_batches)
    ]


@pytest.mark.parametrize("stream, table, definition, followed", STREAMS)
def test_stream_recovers_from_failure_before_and_after_commit(
    spark, tmp_path, store, stream, table, definition, followed
):
    landing_dir = str(tmp_path / "landing")
    first_batch, second_batch, third_batch = prepare_stream_batches(
        landing_dir, followed, 3
    )

    stream(spark, write_landing_files(landing_dir, **first_batch), store)
    write_landing_files(landing_dir, **second_batch)
    for inject_failure in (stop_before_publishing, stop_after_publishing):
        with inject_failure(table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            stream(spark, landing_dir, store)
    result_df = stream(spark, write_landing_files(landing_dir, **third_batch), store)

    assert_same_rows(result_df, run_report_sql(definition, landing_dir))


@pytest.mark.parametrize("stream, table, definition, followed", STREAMS)
def test_stored_rows_read_per_batch_stay_bounded_as_table_grows(
    spark, tmp_path, store, monkeypatch, stream, table, definition, followed
):
    monkeypatch.setattr("lendspark.sources.tables.ROWS_PER_KEYED_FILE", 50)
    for batch in range(12):
        keys = [f"{batch:02}-{n:02}" for n in range(50)]
        late_fee = {"status": "Completed", "amount": 1, "transaction_type": "Late Fee"}
        landing_dir = write_landing_files(
            tmp_path / "landing",
            raw_customers=[{"customer_id": key, "abn": "1" * 11} for key in keys],
            raw_loan_applications=[
                {"application_id": key, "status": "Approved"} for key in keys
            ],
            raw_risk_assessments=[{"application_id": key} for key in keys],
            raw_transactions=[{"loan_id": key, **late_fee} for key in keys],
            metering_history=[(datetime(2024, 6, 1, batch), key, 1) for key in keys],
        )
        time.sleep(0.01)

    with stored_rows_read() as read_counts:
        result_df = stream(spark, landing_dir, store, files_per_batch=1)

    assert len(read_counts) >= 12 and max(read_counts) <= 50
    assert_same_rows(result_df, run_report_sql(definition, landing_dir))


def test_late_arriving_transactions_are_appended_exactly_once(spark, tmp_path, store):
    landing_dir = str(tmp_path / "landing")
    *early_batches, late_batch = prepare_stream_batches(
        landing_dir, ["raw_transactions"], 3
    )
    for batch in early_batches:
        write_landing_files(landing_dir, **batch)
    silver.stream_silver_transactions(spark, landing_dir, store, files_per_batch=1)

    for file in Path(
        write_landing_files(landing_dir, **late_batch), "raw_transactions.parquet"
    ).iterdir():
        os.utime(file, (0, 0))
    for _ in range(2):
        silver.stream_silver_transactions(spark, landing_dir, store)

    stored_df = Store(spark, store).table(LIVE, "silver_transactions").read()
    assert_same_rows(stored_df, run_report_sql("silver_transactions", landing_dir))


def test_first_assessment_replaces_unassessed_row(spark, tmp_path, store):
    def ingest_and_get_scores(application_ids, scores):
        landing_dir = write_landing_files(
            tmp_path / "landing",
            raw_loan_applications=[
                {"application_id": a, "status": "Pending"} for a in application_ids
            ],
            raw_risk_assessments=[
                {"application_id": a, "credit_score": s} for a, s in scores
            ],
        )
        enriched_df = silver.stream_application_enrichment(spark, landing_dir, store)
        return sorted(enriched_df.select("application_id", "credit_score").collect())

    assert ingest_and_get_scores(["A"], [("B", 500)]) == [("A", None)]
    assert ingest_and_get_scores([], [("A", 600)]) == [("A", 600)]
    assert ingest_and_get_scores(["B"], [("A", 700)]) == [
        ("A", 600),
        ("A", 700),
        ("B", 500),
    ]


def test_early_warning_clears_on_recovery_and_can_be_raised_again(
    spark, tmp_path, store
):
    loan = {"application_id": "A", "status": "Approved", "loan_amount": 100}
    landing_dir = write_landing_files(
        tmp_path,
        raw_customers=[],
        raw_loan_applications=[loan],
        raw_risk_assessments=[],
    )

    def ingest_and_get_severities(txn_type):
        txn = {
            "loan_id": "A",
            "status": "Completed",
            "amount": 50,
            "transaction_type": txn_type,
        }
        write_landing_files(landing_dir, raw_transactions=[txn])
        return column(
            monitors.stream_early_warnings(spark, landing_dir, store), "severity"
        )

    assert ingest_and_get_severities("Disbursement") == ["Critical"]
    assert ingest_and_get_severities("Repayment") == []
    assert ingest_and_get_severities("Late Fee") == ["Watch"]


def test_early_warning_stream_handles_transactions_without_loans(
    spark, tmp_path, store
):
    landing_dir = write_landing_files(
        tmp_path, raw_customers=[], raw_loan_applications=[], raw_risk_assessments=[]
    )

    for _ in range(2):
        write_landing_files(
            landing_dir,
            raw_transactions=generate_edge_case_tables()["raw_transactions"],
        )
        assert monitors.stream_early_warnings(spark, landing_dir, store).count() == 0


def test_hourly_credits_are_rounded_once_across_batches_without_state_store(
    spark, tmp_path, store
):
    for _ in range(3):
        landing_dir = write_landing_files(
            tmp_path, metering_history=[(datetime(2024, 6, 1, 9, 30), "A", "0.00002")]
        )

    hourly_df = monitors.stream_hourly_credits(
        spark, landing_dir, store, files_per_batch=1
    )

    assert hourly_df.collect() == [(datetime(2024, 6, 1, 9), "A", Decimal("0.0001"), 3)]
    assert not Path(
        Store(spark, store).checkpoint_path("hourly_credits"), "state"
    ).exists()


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, store):
    landing_dir = str(tmp_path / "landing")
    first_batch, second_batch = prepare_stream_batches(
        landing_dir, ["metering_history"], 2
    )
    write_landing_files(landing_dir, **first_batch)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitors.stream_hourly_credits, spark, landing_dir, store, every="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_landing_files(landing_dir, **second_batch)
            # The first call may return early if a trigger listed files just before the write.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()

    assert_same_rows(
        future.result(), run_report_sql("hourly_credit_totals", landing_dir)
    )
