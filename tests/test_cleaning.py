"""Test boundary conditions of the silver and gold business rules."""

from datetime import date, datetime
from decimal import Decimal

from lendspark.operators import gold, silver
from lendspark.streaming.silver import stream_customer_upsert
from tests.support import (
    collect_by_key,
    column,
    create_df,
    write_landing_files,
    collect_records,
)

# The Australian Business Number (ABN) is fake test data.
VALID_CUSTOMER = {"abn": "12345678901"}


def customers(spark, rows):
    return create_df(
        spark,
        "raw_customers",
        [{"customer_id": "C", **VALID_CUSTOMER, **row} for row in rows],
    )


def applications(spark, rows, assessments=()):
    raw = create_df(
        spark, "raw_loan_applications", [{"status": "Approved", **row} for row in rows]
    )
    return silver.enrich_applications(
        raw, create_df(spark, "raw_risk_assessments", assessments)
    )


def transactions(spark, rows):
    rows_with_defaults = [{"status": "Completed", "amount": 1, **row} for row in rows]
    return silver.clean_transactions(
        create_df(spark, "raw_transactions", rows_with_defaults)
    )


def test_deduplication_keeps_latest_valid_version_and_breaks_ties_by_smallest_row(
    spark, tmp_path
):
    old = datetime(2020, 1, 1)
    new = datetime(2021, 1, 1)
    versions = [
        {"business_name": "A", "created_at": datetime(2022, 1, 1), "abn": "1234567890"},
        {"business_name": "A", "created_at": None},
        {"business_name": "A", "created_at": old},
        {"business_name": None, "created_at": new},
        {"business_name": "b", "created_at": new},
        {"business_name": "Winner", "created_at": new, "state": " wa"},
        {"business_name": "Winner", "created_at": new, "state": "NSW"},
    ]
    for version in versions:
        folder = write_landing_files(
            tmp_path, raw_customers=[{"customer_id": "C", **VALID_CUSTOMER, **version}]
        )

    batch_result = silver.clean_customers(customers(spark, versions))
    streaming_result = stream_customer_upsert(spark, folder, files_per_batch=1)

    for profiles in (batch_result, streaming_result):
        assert profiles.select("business_name", "state").collect() == [("Winner", "WA")]


def test_size_bands_include_lower_bound_and_assign_nulls_to_top_band(spark):
    sizes = [
        (499_999.99, 4),
        (500_000, 5),
        (2_000_000, 20),
        (10_000_000, 100),
        (None, None),
    ]
    rows = [
        {"annual_revenue": revenue, "employees": employees}
        for revenue, employees in sizes
    ]

    profiles = silver.standardise_profiles(customers(spark, rows))

    assert column(profiles, "revenue_band") == [
        "Micro",
        "Small",
        "Medium",
        "Large",
        "Large",
    ]
    assert column(profiles, "employee_band") == ["1-4", "5-19", "20-99", "100+", "100+"]


def test_state_standardisation_trims_spaces_but_not_tabs(spark):
    rows = [{"state": state} for state in (" nsw ", "vic\t", None)]

    profiles = silver.standardise_profiles(customers(spark, rows))

    assert column(profiles, "state") == ["NSW", "VIC\t", None]


def test_applications_are_left_joined_to_assessments(spark):
    rows = [
        {"application_id": "twice"},
        {"application_id": "never"},
        {"application_id": None},
        {"application_id": "twice", "status": "Withdrawn"},
        {"application_id": "twice", "status": None},
    ]
    scores = [("twice", 600), ("twice", 700), (None, 800), ("unknown", 900)]
    assessments = [
        {"application_id": key, "credit_score": score} for key, score in scores
    ]

    enriched = applications(spark, rows, assessments).select(
        "application_id", "credit_score"
    )

    assert enriched.orderBy(*enriched.columns).collect() == [
        (None, None),
        ("never", None),
        ("twice", 600),
        ("twice", 700),
    ]


def test_drops_transactions_with_invalid_status_or_amount(spark):
    invalid_rows = [{"status": status} for status in ("Failed", None)]
    invalid_rows += [{"amount": amount} for amount in (0, -1, None)]
    valid_rows = [
        {"status": "Pending", "amount": 999.99},
        {"status": "FAILED", "amount": 1_000},
        {"amount": 10_000},
        {"amount": 100_000},
    ]

    cleaned = transactions(spark, invalid_rows + valid_rows)

    assert column(cleaned, "amount_category") == [
        "Small",
        "Medium",
        "Large",
        "Very Large",
    ]


def test_payment_health_uses_unrounded_ratio_and_is_clamped_at_zero(spark):
    amounts = {
        "idle": 100_000,
        "short": 100_000,
        "enough": 100_000,
        "late": 100_000,
        "zero": 0,
    }
    loans = applications(
        spark,
        [
            {"application_id": loan, "loan_amount": amount}
            for loan, amount in amounts.items()
        ],
    )
    transaction_rows = [
        {"loan_id": "short", "transaction_type": "Repayment", "amount": 19_999.99},
        {"loan_id": "enough", "transaction_type": "Repayment", "amount": 20_000},
        *[{"loan_id": "late", "transaction_type": "Late Fee"}] * 11,
    ]

    rows = collect_by_key(
        gold.loan_performance(loans, transactions(spark, transaction_rows)),
        "application_id",
    )

    assert {
        k: (v["repayment_ratio"], v["payment_health_score"]) for k, v in rows.items()
    } == {
        "idle": (0.0, 80),
        "short": (20.0, 80),
        "enough": (20.0, 100),
        "late": (0.0, 0),
        "zero": (None, 100),
    }


def test_risk_category_thresholds_are_inclusive(spark):
    late_fees = {"low 1": 2, "medium 1": 5, "high 1": 5, "high 2": 6}
    application_rows = [
        {"application_id": loan, "customer_id": loan.split()[0]} for loan in late_fees
    ]
    transaction_rows = [
        {"loan_id": loan, "transaction_type": "Late Fee"}
        for loan, count in late_fees.items()
        for _ in range(count)
    ]
    loans = gold.loan_performance(
        applications(spark, application_rows), transactions(spark, transaction_rows)
    )
    customer_rows = [
        {"customer_id": name} for name in ("low", "medium", "high", "none")
    ]
    profiles = silver.clean_customers(customers(spark, customer_rows))

    result = gold.customer_360(profiles, loans).select(
        "customer_id", "customer_risk_category"
    )

    assert dict(result.collect()) == {
        "low": "Low Risk",
        "medium": "Medium Risk",
        "high": "High Risk",
        "none": "No Loan History",
    }


def test_portfolio_summary_rounds_exactly_and_counts_unmatched_customers(spark):
    rows = [
        {
            "customer_id": ["X", "Y", None][i % 3],
            "application_date": date(2024, 1, 31),
            "status": "Approved" if i < 23 else "Pending",
            "loan_amount": 1.01 if i % 2 else 1,
        }
        for i in range(80)
    ]

    (row,) = collect_records(
        gold.portfolio_summary(applications(spark, rows), customers(spark, []))
    )

    assert (row["application_month"], row["industry"]) == (date(2024, 1, 1), None)
    assert (row["approval_rate"], row["avg_loan_amount"]) == (28.8, Decimal("1.01"))
    assert row["unique_customers"] == 2
