"""Loan advisor that evaluates loan requests against credit rules and portfolio benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from lendspark.concurrency import map_concurrently
from lendspark.operators import advisor
from lendspark.plans.book import LoanBook
from lendspark.sources.landing import read_source
from lendspark.sources.scratch import stage
from lendspark.sources.store import Store


def loan_risk_advisor(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Recommend approval, conditional approval, review or decline for each loan request.

    `requests` is the directory containing the `advisor_requests` table and defaults to `source`.
    The benchmarks are also published so that staff can see the basis for each recommendation.
    """
    recommendations = advisor.with_advice(
        stage(_load_benchmarked_requests(spark, source, requests))
    )
    reports = Store(spark, store).deliver(
        advisor_benchmarks=recommendations.select(
            "request_id", *advisor.BENCHMARK_COLUMNS
        ),
        loan_risk_advisor=recommendations.select("request_id", *advisor.ADVICE_COLUMNS),
    )
    return reports["loan_risk_advisor"]


def advisor_benchmarks(
    spark: SparkSession, source: str, requests: str | None = None
) -> DataFrame:
    """Return the product, industry, tier and customer benchmarks for each loan request."""
    benchmarked = _load_benchmarked_requests(spark, source, requests)
    return benchmarked.select("request_id", *advisor.BENCHMARK_COLUMNS)


def advice_conditions(
    spark: SparkSession, source: str, requests: str | None = None
) -> DataFrame:
    """Return the reasons for each request's recommendation and any approval conditions."""
    benchmarked = _load_benchmarked_requests(spark, source, requests)
    return advisor.explain_advice(advisor.with_advice(benchmarked))


def pending_application_advice(spark: SparkSession, source: str) -> DataFrame:
    """Return a recommendation for each pending application."""
    book = LoanBook(spark, source)
    pending_requests = advisor.get_pending_requests(
        book.applications(), book.customers()
    )
    recommendations = advisor.with_advice(add_benchmarks(pending_requests, book))
    return recommendations.select(
        "application_id", "credit_score", *advisor.ADVICE_COLUMNS
    )


def add_benchmarks(requests: DataFrame, book: LoanBook) -> DataFrame:
    """Join portfolio benchmarks to a DataFrame of loan requests.

    Five benchmarks derive from the loans. Their aggregates are materialised first, so the loans
    are scanned once and Spark has accurate size statistics when it plans the joins.
    """
    holdings, approval_rates = map_concurrently(
        book.spark,
        stage,
        [
            advisor.aggregate_holdings(book.loans()),
            advisor.industry_approval_rates(book.volumes("industry")),
        ],
    )
    segment_totals = stage(advisor.aggregate_segment_totals(holdings, book.customers()))
    return advisor.with_benchmarks(requests, holdings, segment_totals, approval_rates)


def _load_benchmarked_requests(
    spark: SparkSession, source: str, folder: str | None
) -> DataFrame:
    requests = read_source(spark, folder or source, "advisor_requests")
    return add_benchmarks(requests, LoanBook(spark, source))
