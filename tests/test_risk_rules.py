"""Boundary tests for the early warning, advisor and health check rules."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lendspark.operators import advisor, early_warning, health, questions, silver
from lendspark.plans.book import LoanBook
from tests.support import collect_by_key, column, create_df, collect_records

LOANS_SCHEMA = """
    customer_id string, loan_product string, loan_amount decimal(15,2), risk_tier string,
    application_date date, late_payment_count bigint, repayment_ratio double,
    payment_health_score int
"""
LOW_RISK_LOAN = {
    "loan_amount": 100,
    "risk_tier": "Low",
    "late_payment_count": 0,
    "repayment_ratio": 50.0,
    "payment_health_score": 100,
}
REQUESTS_SCHEMA = """
    loan_amount decimal(15,2), loan_product string, industry string, credit_score int, state string,
    product_avg_amount double, industry_delinquency double, industry_product_delinquency double,
    customer_late_payments bigint, customer_min_health int
"""
LOW_RISK_REQUEST = {
    "loan_amount": 99,
    "loan_product": "Lease",
    "industry": "Retail",
    "credit_score": 750,
    "state": "NSW",
    "product_avg_amount": 100.0,
    "industry_delinquency": 14.9,
    "industry_product_delinquency": 40.0,
    "customer_late_payments": 0,
    "customer_min_health": 81,
}


@pytest.mark.parametrize(
    "signal, expected",
    [
        (
            "repayment_ratio",
            {9.99: "Critical", 10.0: "Warning", 30.0: None, None: None},
        ),
        (
            "late_payment_count",
            {0: None, 1: "Watch", 2: "Watch", 3: "Warning", 5: "Critical"},
        ),
        (
            "payment_health_score",
            {
                29: "Critical",
                30: "Warning",
                50: "Warning",
                51: "Watch",
                65: "Watch",
                66: None,
            },
        ),
    ],
)
def test_each_signal_sets_severity_independently(spark, signal, expected):
    loans_df = create_df(
        spark, LOANS_SCHEMA, [{**LOW_RISK_LOAN, signal: value} for value in expected]
    )

    severity_df = early_warning.with_severity(early_warning.with_size_flag(loans_df))

    assert column(severity_df, "severity") == list(expected.values())


@pytest.mark.parametrize(
    "amounts, expected",
    [
        ([99.99, 100, 100.01, None], [None, None, "Watch", None]),
        ([0, 0.01, 0.01], [None, "Watch", "Watch"]),
        ([-0.01, 0, 0], [None, "Watch", "Watch"]),
    ],
)
def test_high_risk_loan_gets_watch_severity_only_above_exact_mean_amount(
    spark, amounts, expected
):
    rows = [
        {**LOW_RISK_LOAN, "risk_tier": "High", "loan_amount": amount}
        for amount in amounts
    ]

    severity_df = early_warning.with_severity(
        early_warning.with_size_flag(create_df(spark, LOANS_SCHEMA, rows))
    )

    assert column(severity_df, "severity") == expected


def test_advisor_rules_at_boundary_values(spark):
    cases = [
        ({}, "Approve", ""),
        ({"credit_score": 749}, "Conditional Approve", ""),
        ({"credit_score": 650}, "Conditional Approve", ""),
        ({"credit_score": 649}, "Review", "weak_score"),
        ({"credit_score": 550}, "Review", "weak_score"),
        ({"credit_score": 549}, "Decline", "low_score"),
        ({"loan_amount": 100}, "Conditional Approve", ""),
        ({"loan_amount": 150}, "Conditional Approve", ""),
        ({"loan_amount": 150.01}, "Review", "large_amount"),
        ({"industry_delinquency": 15.0}, "Conditional Approve", ""),
        ({"industry_delinquency": 30.0}, "Review", ""),
        ({"industry_delinquency": 30.1}, "Review", "risky_industry"),
        ({"industry_product_delinquency": 40.1}, "Decline", "risky_segment"),
        ({"customer_min_health": None}, "Conditional Approve", ""),
        ({"customer_min_health": 80}, "Conditional Approve", ""),
        (
            {"customer_min_health": 49, "customer_late_payments": 6},
            "Decline",
            "poor_health,prior_late",
        ),
        ({"credit_score": None, "loan_amount": None, "state": None}, "Review", ""),
    ]
    requests_df = create_df(
        spark,
        REQUESTS_SCHEMA,
        [LOW_RISK_REQUEST | overrides for overrides, _, _ in cases],
    )
    tier = silver.risk_tier_from_score(F.col("credit_score"))

    advice = collect_records(
        advisor.with_advice(requests_df.withColumn("score_tier", tier))
    )

    assert [(row["recommendation"], row["factors"]) for row in advice] == [
        c[1:] for c in cases
    ]
    assert advice[0]["missing_inputs"] == ""
    assert advice[-1]["missing_inputs"] == "loan_amount,credit_score,state"


def test_exposure_exactly_at_concentration_limit_is_not_flagged(spark):
    exposures = [
        ("at limit", "A", 5),
        ("above", "A", 5.01),
        (None, "A", 19.99),
        (None, "B", 70),
    ]
    schema = "customer_id string, loan_product string, loan_amount decimal(15,2)"
    loans_df = create_df(spark, schema, exposures)

    concentration_df = health.compute_exposure_concentration(
        loans_df, create_df(spark, "raw_customers", [])
    )

    segment_flags_df = concentration_df.where(F.isnotnull("segment")).select(
        "segment", "flagged"
    )
    assert dict(segment_flags_df.collect()) == {"A": False, "B": True, "above": True}


def test_trends_fill_missing_months_and_compare_first_month_to_prior_month(spark):
    volumes = [
        (date(2023, 12, 1), 4, 1),
        (date(2024, 1, 1), 8, 2),
        (date(2024, 3, 1), 2, 2),
    ]
    schema = "application_month date, total_applications bigint, total_approvals bigint"

    trends_df = health.compute_monthly_trends(
        create_df(spark, LOANS_SCHEMA, []), create_df(spark, schema, volumes), months=3
    )

    assert column(trends_df, "applications") == [8, 0, 2]
    assert column(trends_df, "volume_direction") == ["up", "down", "up"]
    assert column(trends_df, "approval_direction") == ["stable", None, None]


@pytest.mark.parametrize("is_concentrated, best", [(False, "Healthy"), (True, "Watch")])
def test_overall_status_worsens_with_delinquency_and_poor_health(
    spark, is_concentrated, best
):
    rows = [
        (14.9, 80.0),
        (15.0, 80.0),
        (0.0, 79.9),
        (30.0, 50.0),
        (30.1, 100.0),
        (0.0, 49.9),
    ]
    metrics_df = create_df(
        spark, "delinquency_rate double, avg_payment_health double", rows
    )
    concentration_df = create_df(spark, "flagged boolean", [(is_concentrated,)])

    status_df = health.with_overall_status(metrics_df, concentration_df)

    assert column(status_df, "overall_status") == [
        best,
        *["Watch"] * 3,
        *["Concern"] * 2,
    ]


@pytest.mark.parametrize("by", ["industry", "loan_product"])
def test_mix_and_rate_effects_sum_to_approval_rate_gap_between_states(
    spark, awkward, by
):
    volumes_df = LoanBook(spark, awkward).volumes("state", by)

    effects = collect_records(
        questions.compare_state_approval(volumes_df, "NSW", "VIC", by)
    )

    states = collect_by_key(
        questions.compute_approval_rates(volumes_df, "state"), "state"
    )
    nsw_rate, vic_rate = (
        states[s]["total_approvals"] / states[s]["total_applications"]
        for s in ("NSW", "VIC")
    )
    total_effect = sum(row["mix_effect"] + row["rate_effect"] for row in effects)
    assert total_effect == pytest.approx(100 * (nsw_rate - vic_rate))
