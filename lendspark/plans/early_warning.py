"""Early-warning scan that flags distressed loans for timely intervention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import early_warning, gold
from lendspark.plans.book import LoanBook
from lendspark.sources.scratch import stage
from lendspark.sources.store import REPORTS, Store

TOP_LOANS = 10


def early_warning_scan(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Grade every loan, publish the early-warning reports and return the flagged loans."""
    target = Store(spark, store)
    graded_loans = target.table(REPORTS, "early_warning_grades").replace(
        _load_graded_loans(spark, source)
    )
    target.deliver(
        early_warning_summary=early_warning.summarise_by_severity(graded_loans),
        early_warning_top_loans=early_warning.get_top_flagged_loans(
            graded_loans, TOP_LOANS
        ),
        early_warning_patterns=early_warning.compute_segment_lift(graded_loans),
    )
    return early_warning.filter_flagged_loans(graded_loans)


def early_warning_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the portfolio by warning severity, with a recommended action for each level."""
    return early_warning.summarise_by_severity(_load_graded_loans(spark, source))


def early_warning_top_loans(
    spark: SparkSession, source: str, count: int = TOP_LOANS
) -> DataFrame:
    """Return the highest-priority flagged loans."""
    return early_warning.get_top_flagged_loans(_load_graded_loans(spark, source), count)


def early_warning_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Measure the concentration of flagged loans by industry, product, tier and year."""
    return early_warning.compute_segment_lift(_load_graded_loans(spark, source))


def early_warning_migration(
    spark: SparkSession, source: str, cut_off: date = date(2024, 3, 31)
) -> DataFrame:
    """Compute loan migration between severity levels since `cut_off` to detect deterioration."""
    book = LoanBook(spark, source).compute_terms_once()
    return early_warning.compute_severity_migration(
        book.loan_terms(), book.transactions(), cut_off
    )


def intervention_worklist(spark: SparkSession, source: str) -> DataFrame:
    """Rank customers for outreach, with their outstanding and unsecured balances."""
    book = LoanBook(spark, source)
    terms_with_collateral = stage(
        gold.loan_terms(book.applications(), "collateral_value")
    )
    payments = gold.aggregate_payment_totals(book.transactions(), gold.HEALTH_TOTALS)
    return early_warning.build_intervention_worklist(
        gold.with_payments(terms_with_collateral, payments), book.customers()
    )


def _load_graded_loans(spark: SparkSession, source: str) -> DataFrame:
    book = LoanBook(spark, source).compute_terms_once()
    return early_warning.grade_loans(book.loans(), book.customers())
