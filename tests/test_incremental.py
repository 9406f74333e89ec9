"""Tests that incremental updates produce the same results as a full rebuild."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lendspark.plans import incremental, layers
from lendspark.sources.store import GOLD, Store
from tests.awkward_book import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    column,
    run_report_sql,
    write_landing_files,
    stop_before_publishing,
    stored_rows_read,
)


def test_batch_merge_is_idempotent_across_replays_and_interruptions(
    spark, awkward, store, tmp_path
):
    tables = generate_edge_case_tables()
    initial_rows, *batch_rows = (
        tables["raw_transactions"][offset::3] for offset in range(3)
    )
    initial_source = write_landing_files(
        tmp_path / "start", **tables | {"raw_transactions": initial_rows}
    )
    batches = {
        batch_id: write_landing_files(tmp_path / batch_id, raw_transactions=rows)
        for batch_id, rows in zip("ab", batch_rows)
    }
    layers.gold_loan_performance(spark, initial_source, store)

    with stop_before_publishing("gold_loan_performance"), pytest.raises(Stopped):
        incremental.merge_transaction_batch(spark, batches["a"], store, "a")
    for batch_id in "bab":
        merged_df = incremental.merge_transaction_batch(
            spark, batches[batch_id], store, batch_id
        )

    assert_same_rows(merged_df, run_report_sql("gold_loan_performance", awkward))


def make_repayment(loan_id):
    return {
        "loan_id": loan_id,
        "status": "Completed",
        "amount": 5,
        "transaction_type": "Repayment",
    }


def write_unpaid_loans(landing_dir, count):
    loans = [{"application_id": f"A{n:05}", "status": "Approved"} for n in range(count)]
    return write_landing_files(
        landing_dir,
        **dict.fromkeys(generate_edge_case_tables(), [])
        | {"raw_loan_applications": loans},
    )


def test_single_loan_batch_io_stays_bounded_over_repeated_merges(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("lendspark.sources.tables.ROWS_PER_KEYED_FILE", 100)
    initial_df = layers.gold_loan_performance(
        spark, write_unpaid_loans(tmp_path / "book", 4_000), store
    )

    with stored_rows_read() as read_counts:
        for n in range(20):
            loan_id = f"A{n * 1_777 % 4_000:05}"
            batch = write_landing_files(
                tmp_path / loan_id, raw_transactions=[make_repayment(loan_id)]
            )
            merged_df = incremental.merge_transaction_batch(spark, batch, store, str(n))

    assert len(read_counts) == 20 and max(read_counts) <= 120
    assert set(initial_df.inputFiles()) < set(merged_df.inputFiles())
    assert (
        spark.read.parquet(
            *set(merged_df.inputFiles()) - set(initial_df.inputFiles())
        ).count()
        == 20
    )
    assert sum(column(merged_df, "total_repaid")) == 100


@pytest.mark.parametrize("rebuilt_from", ["landing folder", "store"])
def test_batch_replayed_after_rebuild_is_counted_once(
    spark, store, tmp_path, rebuilt_from
):
    source = write_unpaid_loans(tmp_path / "book", 1)
    batch = write_landing_files(
        tmp_path / "batch", raw_transactions=[make_repayment("A00000")]
    )
    if rebuilt_from == "store":
        layers.load_raw_sources(spark, source, store)
        source = store
    loans_table = Store(spark, store).table(GOLD, "gold_loan_performance")
    repaid_totals = []

    for _ in range(2):
        layers.refresh_lending_layers(spark, source, store, run_id="today")
        repaid_totals += column(loans_table.read(), "total_repaid")
        incremental.merge_transaction_batch(spark, batch, store, "a")
        repaid_totals += column(loans_table.read(), "total_repaid")

    assert repaid_totals == [0, 5, 5 if rebuilt_from == "store" else 0, 5]


@pytest.mark.parametrize(
    "days, months",
    [
        ([date(2024, 6, 30), date(2019, 2, 3)], {date(2024, 6, 1), date(2019, 2, 1)}),
        ([None], {None}),
    ],
)
def test_rewrites_only_months_with_new_applications(
    spark, awkward, store, tmp_path, days, months
):
    base_row = {
        "application_id": "A0",
        "customer_id": "C0",
        "loan_amount": 5,
        "status": "Approved",
    }
    new_rows = [{**base_row, "application_date": day} for day in days]
    new_rows.append(
        {**base_row, "application_date": date(2024, 3, 31), "status": "Withdrawn"}
    )
    batch = write_landing_files(tmp_path / "arrivals", raw_loan_applications=new_rows)
    full_source = write_landing_files(
        write_landing_files(tmp_path / "whole", **generate_edge_case_tables()),
        raw_loan_applications=new_rows,
    )
    layers.gold_portfolio_summary(spark, awkward, store)

    for _ in range(2):
        summary_df = incremental.take_in_applications(spark, full_source, store, batch)

    assert_same_rows(
        summary_df.drop("refreshed"),
        run_report_sql("gold_portfolio_summary", full_source),
    )
    assert (
        set(column(summary_df.where(F.col("refreshed")), "application_month")) == months
    )
    rewritten_df = spark.read.parquet(f"{store}/gold/gold_portfolio_summary/version=2")
    assert set(column(rewritten_df, "application_month")) == months
