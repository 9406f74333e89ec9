"""Raw rows rejected during cleaning, each tagged with the first matching `reason`."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.bands import first_match
from lendspark.operators import silver
from lendspark.operators.relational import union_by_name


def rejected_customers(raw_customers: DataFrame) -> DataFrame:
    """Return customer records that lack a valid business number or are removed by deduplication.

    `exceptAll` works on counts of distinct rows, so exact duplicates add no shuffle cost.
    """
    reason = first_match(
        [
            (F.isnull("abn"), "missing_abn"),
            (~silver.has_valid_business_number(), "invalid_abn"),
        ],
        "superseded",
    )
    rejected_df = raw_customers.exceptAll(
        silver.get_latest_valid_customers(raw_customers)
    )
    return rejected_df.withColumn("reason", reason)


def rejected_applications(raw_applications: DataFrame) -> DataFrame:
    """Return applications that have a null status or were withdrawn."""
    status = F.col("status")
    return _filter_invalid_rows(
        raw_applications,
        missing_status=status.isNull(),
        withdrawn=status == "Withdrawn",
    )


def rejected_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Return transactions with a null or failed status, or a null or non-positive amount."""
    status, amount = F.col("status"), F.col("amount")
    return _filter_invalid_rows(
        raw_transactions,
        missing_status=status.isNull(),
        failed=status == "Failed",
        missing_amount=amount.isNull(),
        non_positive_amount=amount <= 0,
    )


REJECT_FILTERS = {
    "raw_customers": rejected_customers,
    "raw_loan_applications": rejected_applications,
    "raw_transactions": rejected_transactions,
}


def list_rejected_rows(rejects_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union all rejected rows, keeping the table name, record ID, creation time and reason."""
    return union_by_name(
        df.select(
            F.lit(name).alias("table_name"),
            df[0].alias("record_id"),
            "created_at",
            "reason",
        )
        for name, df in rejects_by_table.items()
    )


def _filter_invalid_rows(df: DataFrame, **reject_rules: Column) -> DataFrame:
    reason = first_match((condition, name) for name, condition in reject_rules.items())
    return df.where(reduce(or_, reject_rules.values())).withColumn("reason", reason)
