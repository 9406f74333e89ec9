"""Jobs that incrementally update stored gold tables without a full rebuild."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators import gold, silver
from lendspark.operators.relational import null_safe_semi_join
from lendspark.plans.book import BATCH_PREFIX, LoanBook
from lendspark.sources.landing import check_source, read_source
from lendspark.sources.scratch import stage
from lendspark.sources.store import GOLD, RAW, SILVER, Store
from lendspark.sources.tables import IdempotencyKey, Table


def merge_transaction_batch(
    spark: SparkSession, source: str, store: str, batch_name: str
) -> DataFrame:
    """Merge the transaction batch in the source folder into the stored loan performance table.

    The merge is idempotent per batch name. The batch is also appended to the store's raw and
    silver transaction tables, if they exist, so that a rebuild from those tables includes it.
    """
    check_source(spark, source, "raw_transactions")
    target_store = Store(spark, store)
    batch_df = read_source(spark, source, "raw_transactions")
    for table, df in (
        (target_store.table(RAW, "raw_transactions"), batch_df),
        (
            target_store.table(SILVER, "silver_transactions"),
            silver.clean_transactions(batch_df),
        ),
    ):
        if table.exists():
            table.append(df, IdempotencyKey(BATCH_PREFIX + batch_name))
    loans = target_store.table(GOLD, "gold_loan_performance")
    merge_transactions(loans, batch_df, batch_name)
    return loans.read()


def take_in_applications(
    spark: SparkSession, source: str, store: str, arrivals: str
) -> DataFrame:
    """Rebuild only the months of the stored portfolio summary affected by new applications.

    The `arrivals` folder holds the new applications. `source` holds the full loan book, including
    those applications.
    """
    check_source(spark, arrivals, "raw_loan_applications")
    book = LoanBook(spark, source)
    return rebuild_affected_months(
        Store(spark, store).table(GOLD, "gold_portfolio_summary"),
        read_source(spark, arrivals, "raw_loan_applications"),
        book.table("raw_loan_applications"),
        book.table("raw_risk_assessments"),
        book.table("raw_customers"),
    )


def merge_transactions(loans: Table, raw_batch: DataFrame, batch_name: str) -> None:
    """Add a batch, including late-arriving transactions, to the totals of the affected loans.

    Only files containing those loans are read, and only those loans are upserted. The new totals
    and the batch name are committed atomically, so a crash or a retry cannot double-count.
    """
    idempotency_key = IdempotencyKey(BATCH_PREFIX + batch_name)
    if not loans.has_taken(idempotency_key):
        increments = stage(
            gold.aggregate_payment_totals(silver.clean_transactions(raw_batch))
        )
        updated_loans = loans.rows_for(
            increments,
            lambda existing: gold.apply_payment_increments(existing, increments),
        )
        loans.upsert(updated_loans, ["application_id"], idempotency_key)


def rebuild_affected_months(
    summary_table: Table,
    arrivals: DataFrame,
    raw_applications: DataFrame,
    raw_assessments: DataFrame,
    raw_customers: DataFrame,
) -> DataFrame:
    """Rebuild the months affected by `arrivals` and return the summary with a `refreshed` flag.

    Distinct counts and rounded means cannot be updated incrementally, so each month is rebuilt from
    all of its applications. Assessments and customers are first semi-joined to those applications.
    """
    months_df = (
        silver.filter_valid_applications(arrivals)
        .select(silver.application_month())
        .distinct()
    )
    months = {month for (month,) in months_df.collect()}
    if months:
        # Unlike the month filter, the date bound can be pushed down so the scan skips older files.
        date_col = F.col("application_date")
        min_month = min(months - {None}, default=date.max)
        applications = raw_applications.where(
            (date_col >= min_month) | (date_col.isNull() & (None in months))
        )
        applications = stage(
            applications.where(_null_safe_isin(silver.application_month(), months))
        )
        assessments = null_safe_semi_join(
            raw_assessments, applications, "application_id"
        )
        customers = silver.clean_customers(
            null_safe_semi_join(raw_customers, applications, "customer_id")
        )
        enriched = silver.enrich_applications(applications, assessments)
        summary_table.upsert(
            gold.portfolio_summary(enriched, customers), ["application_month"]
        )
    return summary_table.read().withColumn(
        "refreshed", _null_safe_isin(F.col("application_month"), months)
    )


def _null_safe_isin(month_col: Column, months: Collection[date | None]) -> Column:
    non_null_months = [month for month in months if month is not None]
    return F.when(month_col.isNull(), None in months).otherwise(
        month_col.isin(non_null_months)
    )
