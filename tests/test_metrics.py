"""Tests for querying named metrics through the API and natural-language questions."""

import pytest

from lendspark.definitions import build_definition_sql
from lendspark.operators.requests import AmbiguousQuestionError, parse_question
from lendspark.plans import layers, metrics
from lendspark.plans.questions import (
    answer_business_question,
    answer_question_list,
    run_sql,
)
from tests import support
from tests.support import assert_same_rows, column, run_report_sql


@pytest.fixture(scope="module")
def book(spark, sample, tmp_path_factory):
    store_root = str(tmp_path_factory.mktemp("store"))
    layers.refresh_lending_layers(spark, sample, store_root)
    return store_root


def test_filter_is_applied_before_aggregation(spark, sample):
    predicate = "risk_tier = 'High' AND total_interest_paid > 0"

    result_df = metrics.loan_metrics(
        spark, sample, ["total_loans"], by=[], where=predicate
    )

    loans_sql = build_definition_sql("gold_loan_performance")
    query = f"SELECT count(application_id) AS total_loans FROM ({loans_sql}) WHERE {predicate}"
    assert_same_rows(result_df, support.run_sql(query, sample))


def test_customer_with_multiple_matching_loans_is_counted_once(spark, awkward):
    result_df = metrics.customer_metrics_by_loan_segment(
        spark,
        awkward,
        ["total_exposure"],
        ["state"],
        "risk_tier = 'Low' AND total_loans > 2",
    )

    query = f"""
        SELECT state, sum(total_exposure) AS total_exposure
        FROM ({build_definition_sql("gold_customer_360")})
        WHERE total_loans > 2 AND customer_id IN (
            SELECT customer_id FROM ({build_definition_sql("gold_loan_performance")}) WHERE risk_tier = 'Low'
        )
        GROUP BY state
    """
    assert_same_rows(result_df, support.run_sql(query, awkward))


@pytest.mark.parametrize(
    "request_metrics, options, complaint",
    [
        (metrics.loan_metrics, {"metrics": ["profit"]}, "unknown metric"),
        (metrics.loan_metrics, {"by": ["industry"]}, "unknown dimension"),
        (metrics.customer_metrics, {"metrics": ["total_loans"]}, "unknown metric"),
        (metrics.portfolio_metrics, {"by": ["risk_tier"]}, "unknown dimension"),
        (
            metrics.loan_metrics_by_customer_segment,
            {"by": ["application_month"]},
            "summary",
        ),
        (
            metrics.customer_metrics_by_loan_segment,
            {"metrics": ["total_approvals"]},
            "summary",
        ),
    ],
)
def test_rejects_invalid_metrics_and_dimensions(
    spark, book, request_metrics, options, complaint
):
    with pytest.raises(ValueError, match=complaint):
        request_metrics(spark, book, **options)


@pytest.mark.parametrize(
    "question, wanted, by, count",
    [
        ("What is the loan book worth?", ["total_portfolio_value"], [], None),
        ("How many active customers are there?", ["total_active_customers"], [], None),
        ("How many customers have loans?", ["total_active_customers"], [], None),
        ("Payment health per loan", ["avg_payment_health"], ["application_id"], None),
        ("What is the mean approval rate?", ["avg_approval_rate"], [], None),
        ("Approval rate per state, please", ["approval_rate"], ["state"], None),
        (
            "Which sector has most delinquency?",
            ["overall_delinquency_rate"],
            ["industry"],
            1,
        ),
        ("Which products repay best?", ["avg_repayment_ratio"], ["loan_product"], None),
        (
            "Top 7 customers by loan exposure",
            ["total_exposure"],
            ["customer_id", "business_name"],
            7,
        ),
        ("Monthly applications", ["total_applications"], ["application_month"], None),
        (
            "Loan size and payment health for each tier",
            ["avg_loan_size", "avg_payment_health"],
            ["risk_tier"],
            None,
        ),
    ],
)
def test_parse_question_extracts_metrics_dimensions_and_limit(
    question, wanted, by, count
):
    request = parse_question(question, {})

    assert (request.metrics, request.by, request.count) == (wanted, by, count)


@pytest.mark.parametrize(
    "question",
    [
        "Will it rain?",
        "Delinquency and approvals by state",
        "How many applications were declined?",
        "What is the delinquency rate in Mining?",
        "How many applications came in 2023?",
        "Approval rate with exposure over $1M",
        "Customers with exposure over $1M or payment health below 40",
        "Customers whose exposure isn't over $1M",
        "Why is delinquency so high?",
        "What is the highest exposure?",
        "What is the largest loan size by product?",
        "Which industry has the highest exposure and the lowest customer health?",
        "Monthly delinquency",
        "Delinquency in the last 6 months",
        "Approval rate of high-risk applicants",
        "Exposure of customers who are not in Retail",
    ],
)
def test_parse_question_rejects_ambiguous_or_unsupported_questions(question):
    with pytest.raises(AmbiguousQuestionError):
        parse_question(question, {})


def test_risk_level_filters_customers_by_category(spark, sample, book):
    answer_df = answer_business_question(
        spark, book, "Top 5 high-risk customers by exposure"
    )

    ranked_rows = sorted(
        run_report_sql("high_risk_customers", sample), key=lambda row: row["row_no"]
    )
    expected = [
        f"{row['customer_id']} / {row['business_name']}" for row in ranked_rows[:5]
    ]
    assert column(answer_df, "segment") == expected


def test_counts_customers_by_loan_product(spark, sample, book):
    answer_df = answer_business_question(
        spark, book, "How many customers are there per product?"
    )

    expected = {
        row["loan_product"] or "unknown": row["total_active_customers"]
        for row in run_report_sql("customer_metrics_by_loan_segment", sample)
    }
    assert dict(answer_df.select("segment", "value").collect()) == expected


def total(column_name, rows):
    return [float(sum(row[column_name] for row in rows))]


def values(column_name):
    return lambda rows: [float(row[column_name]) for row in rows]


# Maps each question to its equivalent predefined report and a function that extracts the answer.
REPORT_EQUIVALENCE_CASES = {
    "What is the total value of the loan book?": (
        "total_portfolio_value",
        values("total_portfolio_value"),
    ),
    "Which borrowers are high risk and have the largest exposure?": (
        "high_risk_customers",
        values("total_exposure"),
    ),
    "Who are the 10 biggest clients by exposure?": (
        "top_customers_by_exposure",
        values("total_exposure"),
    ),
    "How many high-risk customers have an exposure of more than $1,000,000?": (
        "high_risk_over_threshold",
        values("customer_count"),
    ),
    "Find customers with large exposure but poor payment health (under 50)": (
        "high_exposure_poor_health",
        values("total_exposure"),
    ),
    "List borrowers with high exposure and poor health": (
        "high_exposure_poor_health",
        values("total_exposure"),
    ),
    "Delinquency for every risk tier": (
        "delinquency_by_risk_tier",
        values("delinquency_rate"),
    ),
    "Approval rates per sector": ("approval_rate_by_industry", values("approval_rate")),
    "Mean loan size by product type": (
        "size_and_repayment_by_product",
        values("avg_loan_size"),
    ),
    "Which product has the best repayment performance?": (
        "size_and_repayment_by_product",
        lambda rows: [max(values("avg_repayment_ratio")(rows))],
    ),
    "Which product has the worst payment health?": (
        "size_and_repayment_by_product",
        lambda rows: [min(values("avg_payment_health")(rows))],
    ),
    "Which tier has the worst delinquency?": (
        "delinquency_by_risk_tier",
        lambda rows: [max(values("delinquency_rate")(rows))],
    ),
    "What is the approval rate in Queensland?": (
        "approval_rate_by_state",
        lambda rows: [row["approval_rate"] for row in rows if row["state"] == "QLD"],
    ),
    "What is the total exposure of Micro customers?": (
        "gold_customer_360",
        lambda rows: total(
            "total_exposure", (row for row in rows if row["revenue_band"] == "Micro")
        ),
    ),
    "How much has been repaid in total?": (
        "gold_loan_performance",
        lambda rows: total("total_repaid", rows),
    ),
    "How many very high risk loans have a credit score of at least 500?": (
        "gold_loan_performance",
        lambda rows: [
            sum(
                row["risk_tier"] == "Very High" and (row["credit_score"] or 0) >= 500
                for row in rows
            )
        ],
    ),
}


def test_run_sql_queries_stored_tables(spark, sample, book):
    query = "SELECT industry, count(*) AS customer_count FROM gold_customer_360 GROUP BY ALL"

    assert_same_rows(
        run_sql(spark, book, query), run_report_sql("customers_by_industry", sample)
    )
