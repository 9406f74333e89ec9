"""Test the distributions, value ranges and dates of synthetic transactions and risk assessments."""

from collections import Counter
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendspark.plans import generate
from lendspark.plans.book import LoanBook
from lendspark.sources.landing import check_schema
from lendspark.synthetic import tables as synthetic
from tests.support import (
    assert_same_rows,
    column,
    write_landing_files,
    collect_records,
    run_sql,
)

CUSTOMERS = [
    {
        "customer_id": industry,
        "industry": industry,
        "abn": "1" * 11,
        "annual_revenue": 500_000,
    }
    for industry in synthetic.CREDIT_SCORE_RANGES
]
LOANS = [
    {
        "application_id": f"A{n}",
        "customer_id": CUSTOMERS[n % len(CUSTOMERS)]["customer_id"],
        "status": "Approved",
        "loan_amount": 10_000 * (1 + n % 300),
        "loan_term_months": 1 + n % 60,
        "decision_date": date(2028, 1, 1) + timedelta(n % 366),
    }
    for n in range(1_000)
]


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("book")
    return LoanBook(
        spark,
        write_landing_files(
            landing_dir, raw_customers=CUSTOMERS, raw_loan_applications=LOANS
        ),
    )


@pytest.fixture(scope="module")
def postings(spark, book):
    transactions_df = generate.generate_transactions(spark, book.source, 20)
    check_schema(transactions_df.schema, "raw_transactions")
    loans_pdf = pd.DataFrame(LOANS).rename(columns={"application_id": "loan_id"})
    return pd.DataFrame(collect_records(transactions_df)).merge(
        loans_pdf.drop(columns="status")
    )


def test_each_loan_is_disbursed_once_before_other_transactions(postings):
    disbursements_pdf = postings[postings.transaction_type == "Disbursement"]

    assert sorted(disbursements_pdf.loan_id) == sorted(
        loan["application_id"] for loan in LOANS
    )
    assert (disbursements_pdf.amount == disbursements_pdf.loan_amount).all() and set(
        disbursements_pdf.status
    ) == {"Completed"}
    assert disbursements_pdf.equals(
        postings[postings.transaction_date <= postings.decision_date]
    )


def test_transactions_fall_within_loan_term_without_date_skew(postings):
    loan_terms = zip(postings.decision_date, postings.loan_term_months)
    maturity_dates = [
        (start + pd.DateOffset(months=months)).date() for start, months in loan_terms
    ]

    assert postings.transaction_id.nunique() == len(postings) == 20_000
    assert postings.transaction_date.between(
        postings.decision_date, maturity_dates
    ).all()
    assert postings.transaction_date.value_counts(normalize=True).max() < 0.005


@pytest.mark.parametrize(
    "name, shares",
    [
        ("transaction_type", synthetic.SUBSEQUENT_TRANSACTION_TYPE_WEIGHTS),
        ("status", synthetic.TRANSACTION_STATUS_WEIGHTS),
        ("payment_method", synthetic.PAYMENT_METHOD_WEIGHTS),
    ],
)
def test_subsequent_transactions_match_configured_weights(postings, name, shares):
    subsequent_pdf = postings[postings.transaction_type != "Disbursement"]

    assert dict(
        100 * subsequent_pdf[name].value_counts(normalize=True)
    ) == pytest.approx(shares, abs=1)


def test_assessments_fall_within_industry_ranges(spark, book):
    assessments_df = generate.generate_risk_assessments(spark, book.source)

    check_schema(assessments_df.schema, "raw_risk_assessments")
    unmatched_loans = {loan["application_id"]: loan for loan in LOANS}
    for row in collect_records(assessments_df):
        loan = unmatched_loans.pop(row["application_id"])
        min_score, max_score = synthetic.CREDIT_SCORE_RANGES[loan["customer_id"]]
        assert (
            min_score <= row["credit_score"] <= max_score
            and 0 <= row["debt_service_ratio"] <= 5
        )
        assert 0.5 <= row["collateral_value"] / loan["loan_amount"] <= 1.5
    assert not unmatched_loans


def test_assessments_depend_on_seed_but_not_partitioning(spark, book):
    repartitioned_df = book.table("raw_loan_applications").repartition(7)

    same_seed_df, other_seed_df = (
        synthetic.generate_assessments(repartitioned_df, book.customers(), seed)
        for seed in (42, 43)
    )

    assert_same_rows(
        same_seed_df,
        collect_records(generate.generate_risk_assessments(spark, book.source)),
    )
    assert (
        same_seed_df.agg(F.sum("credit_score")).first()
        != other_seed_df.agg(F.sum("credit_score")).first()
    )


def test_each_edge_case_application_gets_one_assessment_with_sequential_id(
    spark, awkward
):
    assessments_pdf = pd.DataFrame(
        collect_records(generate.generate_risk_assessments(spark, awkward))
    )

    application_ids = [
        row["application_id"] for row in run_sql("FROM raw_loan_applications", awkward)
    ]
    assert Counter(assessments_pdf.application_id) == Counter(application_ids)
    assert sorted(assessments_pdf.assessment_id) == [
        f"RISK-{n:06}" for n in range(1, len(application_ids) + 1)
    ]
    assert assessments_pdf.credit_score.between(480, 880).all()


def test_transactions_are_evenly_distributed_across_edge_case_loans(spark, awkward):
    txn_counts = Counter(
        column(generate.generate_transactions(spark, awkward, 4), "loan_id")
    )

    applications = run_sql("FROM raw_loan_applications", awkward)
    decided_applications = [row for row in applications if row["decision_date"]]
    loan_counts = Counter(
        row["application_id"]
        for row in decided_applications
        if row["status"] == "Approved"
    )
    assert (
        txn_counts.total() == 4 * len(applications)
        and txn_counts.keys() == loan_counts.keys()
    )
    txns_per_loan = txn_counts.total() // loan_counts.total()
    assert all(
        txns_per_loan <= txn_counts[loan_id] / row_count <= txns_per_loan + 1
        for loan_id, row_count in loan_counts.items()
    )
