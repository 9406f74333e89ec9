"""Data quality and profiling reports for validating a load and exploring the data."""

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import exploration, quality
from lendspark.plans.book import LoanBook


def table_preview(
    spark: SparkSession, source: str, table: str = "raw_transactions", count: int = 5
) -> DataFrame:
    """Return a deterministic preview of a table's first rows, for spot-checking a load."""
    return quality.preview_rows(LoanBook(spark, source).table(table), count)


def raw_silver_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile raw and silver row counts. Applications with multiple assessments can fan out."""
    book = LoanBook(spark, source)
    table_names = [name for pair in quality.CLEANED_TABLES.values() for name in pair]
    return quality.reconcile_row_counts(
        {name: book.table(name) for name in table_names}
    )


def layer_control_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute a row count and control total per silver and gold table, for comparing builds."""
    book = LoanBook(spark, source)
    return quality.compute_control_totals(
        {name: book.table(name) for name in quality.CONTROL_COLUMNS}
    )


def key_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of the raw tables' unenforced key and referential integrity constraints."""
    return quality.check_key_integrity(*LoanBook(spark, source).raw_tables().values())


def repeated_postings(spark: SparkSession, source: str) -> DataFrame:
    """Report how much duplicate and resent transactions overstate the gold table totals."""
    book = LoanBook(spark, source)
    return quality.summarise_duplicate_postings(book.loan_terms(), book.transactions())


def approx_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute row, null and approximate distinct counts per raw column, to spot a broken feed."""
    return quality.profile_columns(LoanBook(spark, source).raw_tables())


def customers_by_industry(spark: SparkSession, source: str) -> DataFrame:
    """Return the distribution of cleaned customers by industry."""
    return exploration.customers_by_industry(LoanBook(spark, source).customers())


def revenue_by_industry(spark: SparkSession, source: str) -> DataFrame:
    """Summarise customers' annual revenue by industry."""
    return exploration.revenue_by_industry(LoanBook(spark, source).customers())


def application_status_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compare the count, amount and score of approved, declined and pending applications."""
    return exploration.status_profile(LoanBook(spark, source).applications())


def risk_tier_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the distribution of applications by risk tier, with mean scores to check the tiers."""
    return exploration.risk_tier_profile(LoanBook(spark, source).applications())


def seasonal_volume(spark: SparkSession, source: str) -> DataFrame:
    """Return application volume by month of the year, including withdrawn applications."""
    return exploration.seasonal_volume(
        LoanBook(spark, source).table("raw_loan_applications")
    )


def credit_score_by_industry(spark: SparkSession, source: str) -> DataFrame:
    """Summarise applicants' credit scores by industry."""
    book = LoanBook(spark, source)
    return exploration.credit_score_by_industry(book.applications(), book.customers())


def score_by_model_version(spark: SparkSession, source: str) -> DataFrame:
    """Compare credit scores and risk tier distribution across risk model versions."""
    return exploration.score_by_model_version(
        LoanBook(spark, source).table("raw_risk_assessments")
    )


def late_fee_share_by_industry(spark: SparkSession, source: str) -> DataFrame:
    """Compute late fees as a share of transactions by industry."""
    book = LoanBook(spark, source)
    return exploration.late_fee_share_by_industry(book.transactions(), book.customers())


def approx_unique_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct applicants at every grouping level of the portfolio summary.

    The summary's own distinct counts are not additive, so they cannot be rolled up.
    """
    book = LoanBook(spark, source)
    return exploration.unique_customers_cube(book.applications(), book.customers())
