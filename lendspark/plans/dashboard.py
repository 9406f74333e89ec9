"""Build the portfolio dashboard datasets, individually or in a full refresh."""

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import dashboard, questions
from lendspark.plans.book import LoanBook
from lendspark.sources.store import Store

TOP_CUSTOMERS = 10


def dashboard_refresh(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Publish all dashboard datasets and return the labelled headline metrics."""
    book = LoanBook(spark, source)
    book.compute_once("gold_loan_performance", "gold_portfolio_summary")
    book.compute_once("gold_customer_360")
    customers = book.customer_360()
    summary = book.summary()
    reports = Store(spark, store).deliver(
        dashboard_figures=dashboard.headline_figures(book.loans(), customers, summary),
        exposure_by_industry=dashboard.exposure_by_industry(customers),
        customer_risk_distribution=dashboard.risk_distribution(customers),
        dashboard_monthly_trend=dashboard.monthly_trend(summary),
        top_customers_by_exposure=questions.get_top_customers(customers, TOP_CUSTOMERS),
    )
    return reports["dashboard_figures"]


def dashboard_monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly applications, approvals and approval rate over the full history."""
    return dashboard.monthly_trend(LoanBook(spark, source).volumes("application_month"))


def exposure_by_industry(spark: SparkSession, source: str) -> DataFrame:
    """Return total approved principal by industry."""
    return dashboard.exposure_by_industry(LoanBook(spark, source).customer_360())


def customer_risk_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count borrowers by risk category (low, medium or high), based on payment health."""
    return dashboard.risk_distribution(LoanBook(spark, source).customer_360())


def top_customers_by_exposure(
    spark: SparkSession, source: str, count: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the customers with the highest total exposure."""
    return questions.get_top_customers(LoanBook(spark, source).customer_360(), count)
