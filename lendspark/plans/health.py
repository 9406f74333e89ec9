"""Portfolio health check: an executive summary of loan book performance."""

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import findings, health
from lendspark.plans.book import LoanBook
from lendspark.sources.store import REPORTS, Store


def portfolio_health_check(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Publish trends, concentration and problem areas, and return headline metrics and status."""
    target = Store(spark, store)
    reports = _publish_reports(LoanBook(spark, source), target)
    health_summary = health.with_overall_status(
        reports["health_figures"], reports["concentration_risk"]
    )
    return target.table(REPORTS, "portfolio_health_check").replace(health_summary)


def health_findings(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Rank health check findings by urgency, each with its metric, threshold and next step."""
    reports = _publish_reports(LoanBook(spark, source), Store(spark, store))
    return findings.rank_findings(*reports.values())


def health_trends(
    spark: SparkSession, source: str, months: int = health.TRAILING_MONTHS
) -> DataFrame:
    """Return recent month-over-month trends in volume, approval rate and delinquency."""
    book = LoanBook(spark, source)
    loans = book.loans(["late_payment_count"])
    volumes = book.volumes("application_month")
    return health.compute_monthly_trends(loans, volumes, months)


def delinquency_by_vintage(spark: SparkSession, source: str) -> DataFrame:
    """Compare delinquency across vintages at the same loan age."""
    book = LoanBook(spark, source)
    return health.compute_vintage_curves(book.loan_terms(), book.transactions())


def concentration_risk(spark: SparkSession, source: str) -> DataFrame:
    """Assess exposure concentration by industry, state, product and customer."""
    book = LoanBook(spark, source)
    return health.compute_exposure_concentration(book.loan_terms(), book.customers())


def problem_areas(spark: SparkSession, source: str) -> DataFrame:
    """Identify the worst industry and product, unhealthy loans and repeat high-risk borrowers."""
    book = LoanBook(spark, source)
    return health.find_problem_areas(book.loans(), book.customers())


def _publish_reports(book: LoanBook, target: Store) -> dict[str, DataFrame]:
    book.compute_once(
        "silver_customers", "gold_loan_performance", "gold_portfolio_summary"
    )
    loans = book.loans()
    customers = book.customer_360()
    summary = book.summary()
    return target.deliver(
        health_figures=health.compute_headline_metrics(loans, customers, summary),
        health_trends=health.compute_monthly_trends(
            loans, summary, health.TRAILING_MONTHS
        ),
        concentration_risk=health.compute_exposure_concentration(loans, customers),
        problem_areas=health.find_problem_areas(loans, customers),
    )
