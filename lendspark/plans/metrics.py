"""Queries for named metrics. `where` filters the rows, and an empty `metrics` selects them all."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators.metrics import (
    CUSTOMERS,
    LOANS,
    PORTFOLIO,
    RowFilter,
    compute_customer_metrics_by_loan_segment,
    compute_loan_metrics_by_customer_segment,
    compute_metrics,
)
from lendspark.plans.book import LoanBook


def loan_metrics(
    spark: SparkSession,
    source: str,
    metrics: Sequence[str] = (),
    by: Sequence[str] = ("loan_product", "risk_tier"),
    where: RowFilter = None,
) -> DataFrame:
    """Compute loan value, size, count, delinquency, health and repayment by loan dimensions."""
    return compute_metrics(
        LOANS, _loans(LoanBook(spark, source), where), metrics, by, where
    )


def customer_metrics(
    spark: SparkSession,
    source: str,
    metrics: Sequence[str] = (),
    by: Sequence[str] = ("state", "revenue_band"),
    where: RowFilter = None,
) -> DataFrame:
    """Compute active customers, exposure and customer health by customer dimensions."""
    return compute_metrics(
        CUSTOMERS, LoanBook(spark, source).customer_360(), metrics, by, where
    )


def portfolio_metrics(
    spark: SparkSession,
    source: str,
    metrics: Sequence[str] = (),
    by: Sequence[str] = ("application_month", "loan_product"),
    where: RowFilter = None,
) -> DataFrame:
    """Compute applications, approvals, approval rate and volume.

    Results can be grouped by month, industry, state or product.
    """
    return compute_metrics(
        PORTFOLIO, LoanBook(spark, source).summary(), metrics, by, where
    )


def loan_metrics_by_customer_segment(
    spark: SparkSession,
    source: str,
    metrics: Sequence[str] = (),
    by: Sequence[str] = ("industry", "employee_band"),
    where: RowFilter = None,
) -> DataFrame:
    """Compute loan metrics grouped by customer dimensions."""
    book = LoanBook(spark, source)
    return compute_loan_metrics_by_customer_segment(
        _loans(book, where), book.customer_360(), metrics, by, where
    )


def customer_metrics_by_loan_segment(
    spark: SparkSession,
    source: str,
    metrics: Sequence[str] = (),
    by: Sequence[str] = ("loan_product",),
    where: RowFilter = None,
) -> DataFrame:
    """Compute customer metrics by loan dimensions, counting each customer once per group."""
    book = LoanBook(spark, source)
    return compute_customer_metrics_by_loan_segment(
        book.loan_terms(), book.customer_360(), metrics, by, where
    )


def _loans(book: LoanBook, where: RowFilter) -> DataFrame:
    """Return the loans, with all columns if there is a filter, since it may reference any."""
    return book.loans() if where is None else book.table("gold_loan_performance")
