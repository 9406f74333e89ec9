"""Test reports against hand-calculated results for a small synthetic loan book and query log."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lendspark.operators import gold
from lendspark.plans import advisor, early_warning, health, layers, profiles, workload
from lendspark.plans.book import LoanBook
from tests.support import (
    collect_by_key,
    run_report_sql,
    write_landing_files,
    collect_records,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


def rows_to_dicts(column_names, data, **common_fields):
    return [
        dict(zip(column_names.split(), row, strict=True), **common_fields)
        for row in data
    ]


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    """Write loans A (performing), B (delinquent from April), C (unpaid) and D (new and unpaid)."""
    return write_landing_files(
        tmp_path_factory.mktemp("book"),
        raw_customers=rows_to_dicts(
            "customer_id business_name industry state",
            [("X", "Xylo", "Retail", "NSW"), ("Y", "Yarn", "Farming", "VIC")],
            abn="1" * 11,
        ),
        raw_loan_applications=rows_to_dicts(
            "application_id customer_id loan_product loan_amount application_date decision_date",
            [
                ("A", "X", "Lease", 100, JANUARY, JANUARY),
                ("B", "X", "Lease", 100, JANUARY, JANUARY),
                ("C", "Y", "Term", 200, FEBRUARY, FEBRUARY),
                ("D", "Y", "Term", 400, APRIL, APRIL),
            ],
            status="Approved",
        ),
        raw_risk_assessments=rows_to_dicts(
            "application_id credit_score risk_tier collateral_value",
            [("A", 800, "Low", 0), ("B", 760, "Low", 10), ("C", 600, "High", 900)]
            + [("D", 600, "High", None)],
        ),
        raw_transactions=rows_to_dicts(
            "transaction_id loan_id transaction_type amount transaction_date",
            [
                ("1", "A", "Repayment", 50, FEBRUARY),
                ("2", "B", "Repayment", 40, date(2024, 3, 31)),
                ("3", "B", "Late Fee", 5, APRIL),
                ("3", "B", "Late Fee", 5, APRIL),
            ],
            status="Completed",
        ),
        advisor_requests=rows_to_dicts(
            "request_id customer_id loan_amount loan_product industry credit_score",
            [
                (1, None, 450, "term", "Farming", 700),
                (2, "X", None, "Lease", "Retail", 790),
            ],
            state="NSW",
        ),
    )


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_vintage_delinquency_starts_in_month_of_first_late_fee(spark, book):
    assert rows(health.delinquency_by_vintage(spark, book)) == [
        *[(JANUARY, age, 2, 0, 0) for age in range(3)],
        (JANUARY, 3, 2, 1, 50),
        *[(FEBRUARY, age, 1, 0, 0) for age in range(3)],
        (APRIL, 0, 1, 0, 0),
    ]


def test_warning_migration_distinguishes_deteriorated_from_new_and_unchanged_loans(
    spark, book
):
    assert rows(early_warning.early_warning_migration(spark, book)) == [
        ("Critical", "Critical", 1, 200, False),
        ("New", "Critical", 1, 400, False),
        ("None", "None", 1, 100, False),
        ("None", "Watch", 1, 100, True),
    ]


def test_warning_patterns_compute_segment_lift_over_portfolio(spark, book):
    high_lift = pytest.approx(4 / 3)
    low_lift = pytest.approx(2 / 3)

    assert rows(early_warning.early_warning_patterns(spark, book)) == [
        ("application_year", "2024", 4, 3, 1),
        ("industry", "Farming", 2, 2, high_lift),
        ("industry", "Retail", 2, 1, low_lift),
        ("loan_product", "Lease", 2, 1, low_lift),
        ("loan_product", "Term", 2, 2, high_lift),
        ("risk_tier", "High", 2, 2, high_lift),
        ("risk_tier", "Low", 2, 1, low_lift),
    ]


def test_problem_areas_identify_most_delinquent_industry_and_weakest_product(
    spark, book
):
    assert rows(health.problem_areas(spark, book)) == [("Retail", 50, "Term", 80, 0, 1)]


def test_worklist_does_not_net_collateral_across_loans(spark, book):
    assert rows(early_warning.intervention_worklist(spark, book)) == [
        (1, "Y", "Yarn", "Critical", 2, 1, 600, 400),
        (2, "X", "Xylo", "Watch", 1, 0, 60, 50),
    ]


def test_history_backfill_produces_month_end_snapshots(spark, book):
    history_df = layers.backfill_loan_history(spark, book).drop(
        "customer_id", "loan_amount"
    )

    assert history_df.count() == 4 + 4 + 3 + 1
    assert rows(history_df.where("application_id = 'B'")) == [
        (JANUARY, "B", 0, 0, None, 0, 80),
        (FEBRUARY, "B", 0, 0, None, 0, 80),
        (MARCH, "B", 40, 0, date(2024, 3, 31), 40, 100),
        (APRIL, "B", 40, 2, APRIL, 40, 80),
    ]


def test_finding_that_determines_overall_status_ranks_first(spark, book):
    findings = health.health_findings(spark, book).orderBy("finding_rank").collect()

    top_concentration_pct = pytest.approx(75)
    assert [row[1:6] for row in findings] == [
        ("delinquency_rate", None, 25, 15, "Watch"),
        ("customer_id_concentration", "Y", top_concentration_pct, 5, "Watch"),
        ("customer_id_concentration", "X", 25, 5, "Watch"),
        ("industry_concentration", "Farming", top_concentration_pct, 30, "Watch"),
        ("loan_product_concentration", "Term", top_concentration_pct, 30, "Watch"),
        ("state_concentration", "VIC", top_concentration_pct, 30, "Watch"),
        ("avg_payment_health", None, 85, None, "Healthy"),
        ("worst_industry", "Retail", 50, None, "Healthy"),
        ("weakest_product", "Term", 80, None, "Healthy"),
        ("unhealthy_loans", None, 0, None, "Healthy"),
        ("repeat_high_risk_customers", None, 1, None, "Healthy"),
        ("applications_change", None, 1, None, "Healthy"),
    ]
    assert (
        findings[0].observation
        == "25.0% of loans have paid late, against a limit of 15"
    )
    assert all(row.observation and row.next_step for row in findings)


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_top_finding_severity_matches_overall_status(request, spark, source):
    landing_dir = request.getfixturevalue(source)

    findings_by_rank = collect_by_key(
        health.health_findings(spark, landing_dir), "finding_rank"
    )

    (health_check,) = run_report_sql("portfolio_health_check", landing_dir)
    assert findings_by_rank[1]["severity"] == health_check["overall_status"]


def test_advice_lists_supporting_factors_conditions_and_missing_fields(spark, book):
    conditional, declined = rows(advisor.advice_conditions(spark, book))

    assert conditional[1:4] == (
        "Conditional Approve",
        "fair_score,acceptable_amount,sound_industry",
        "strong_score,modest_amount,good_history",
    )
    assert conditional[4].count(";") == 2 and conditional[5:7] == (100, 1.5)
    assert declined[1:7] == ("Decline", "strong_score", "", None, 10, None)
    assert "50.0%" in declined[7] and "missing: loan_amount" in declined[7]


def test_gold_totals_minus_overstatement_match_deduplicated_totals(spark, awkward):
    book = LoanBook(spark, awkward)
    transactions_df = book.transactions()
    dedup_keys = ["transaction_id", "loan_id", "transaction_type", "amount"]
    deduped_df = (
        transactions_df.dropna(subset=dedup_keys[0])
        .dropDuplicates(dedup_keys)
        .union(transactions_df.where(F.isnull(dedup_keys[0])))
    )

    report = collect_records(profiles.repeated_postings(spark, awkward))

    reported_loans, deduped_loans = (
        collect_records(gold.loan_performance(book.applications(), df))
        for df in (transactions_df, deduped_df)
    )
    assert len(report) == 5 and any(row["overstated"] for row in report)
    for row in report:
        assert row["reported"] == sum(
            loan[row["gold_total"]] for loan in reported_loans
        )
        assert row["reported"] - row["overstated"] == sum(
            loan[row["gold_total"]] for loan in deduped_loans
        )


def test_statement_tuning_and_warehouse_utilization_reports(spark, tmp_path):
    before_midnight = datetime(2024, 6, 29, 23, 59)
    midnight = datetime(2024, 6, 30)
    statements = [
        (
            "q1",
            " SELECT 1 FROM t2 WHERE x IN (1, 22,\n3)",
            before_midnight,
            3_000,
            81,
            7,
        ),
        ("q2", "select 9 from T7  where x in (4)", midnight, 1_000, 80, 0),
        ("q3", None, midnight, None, None, None),
    ]
    landing_dir = write_landing_files(
        tmp_path,
        query_history=rows_to_dicts(
            "query_id query_text start_time total_elapsed_time partitions_scanned "
            "queued_overload_time",
            statements,
            partitions_total=100,
            execution_status="SUCCESS",
            warehouse_name="W",
        ),
        query_insights=rows_to_dicts(
            "query_id is_opportunity", [("q1", True)] * 2 + [("q2", False)]
        ),
        metering_history=rows_to_dicts(
            "start_time credits_used",
            [
                (midnight, 1),
                (midnight.replace(minute=30), 2),
                (midnight.replace(hour=5), 4),
            ],
            warehouse_name="W",
        ),
    )

    assert rows(workload.statement_tuning_review(spark, landing_dir)) == [
        ("select ? from t? where x in (?)", 2, 4, 2, 1, 0, 1, 0, 3, 1),
        (None, 1, None, 0, 0, 0, 0, 0, None, None),
    ]
    assert rows(workload.warehouse_utilization(spark, landing_dir)) == [
        (before_midnight.replace(minute=0), "W", 1, 0, 0, 0, False),
        (midnight, "W", 2, 0, 3, 1.5, False),
        (midnight.replace(hour=5), "W", 0, 0, 4, None, True),
    ]
