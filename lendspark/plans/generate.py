"""Jobs that generate synthetic replacements for confidential loan book data, for teaching use."""

from pyspark.sql import DataFrame, SparkSession

from lendspark.plans.book import LoanBook
from lendspark.synthetic import tables as synthetic

SEED = 42


def generate_transactions(
    spark: SparkSession, source: str, per_application: float = 7.5, seed: int = SEED
) -> DataFrame:
    """Generate synthetic transactions for approved loans to replace confidential payment data."""
    applications = LoanBook(spark, source).table("raw_loan_applications")
    transaction_count = round(applications.count() * per_application)
    return synthetic.transactions(applications, transaction_count, seed)


def generate_risk_assessments(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Generate a synthetic risk assessment for each application to replace real scores."""
    book = LoanBook(spark, source)
    return synthetic.generate_assessments(
        book.table("raw_loan_applications"), book.customers(), seed
    )
