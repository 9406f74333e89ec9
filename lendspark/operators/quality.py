"""Data quality checks: row counts, previews, key integrity and column profiling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import money_sum, coalesce_zero, percent
from lendspark.functions.sketches import (
    distinct_sketch,
    estimate_distinct_count,
    fingerprint,
    merge_sketches,
)
from lendspark.operators.gold import PAYMENT_SUMS, TRANSACTION_TYPE_BY_TOTAL
from lendspark.operators.relational import (
    ascending,
    lookup_join,
    union_by_name,
    get_top_rows,
)
from lendspark.operators.silver import filter_approved, has_valid_business_number

CLEANED_TABLES = {
    "Customers": ("raw_customers", "silver_customers"),
    "Loan Applications": ("raw_loan_applications", "silver_loan_applications"),
    "Transactions": ("raw_transactions", "silver_transactions"),
}

# Amount column summed as each derived table's control total, to detect dropped or duplicated rows.
CONTROL_COLUMNS = {
    "silver_customers": "annual_revenue",
    "silver_loan_applications": "loan_amount",
    "silver_transactions": "amount",
    "gold_loan_performance": "total_repaid",
    "gold_customer_360": "total_exposure",
    "gold_portfolio_summary": "total_loan_amount",
}

SKETCH_SHARDS = 512


def preview_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows, sorted by all columns so the preview is deterministic."""
    return get_top_rows(df, ascending(*df.columns), limit)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, including empty tables."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each derived table's row count and the sum of its `CONTROL_COLUMNS` column."""
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            coalesce_zero(money_sum(CONTROL_COLUMNS[name])).alias("control_total"),
        )
        for name, df in tables.items()
    )


def compare_row_counts(**tables_by_side: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts by `table_name`, with one column per side and null for missing tables."""
    counts_df = union_by_name(
        count_table_rows(tables).withColumn("side", F.lit(side))
        for side, tables in tables_by_side.items()
        if tables
    )
    return counts_df.groupBy("table_name").agg(
        *(
            F.max(F.when(F.col("side") == side, F.col("row_count"))).alias(side)
            for side in tables_by_side
        )
    )


def reconcile_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the raw and silver row counts of `CLEANED_TABLES`, and their difference."""
    counts_df = compare_row_counts(
        raw_count={label: tables[raw] for label, (raw, _) in CLEANED_TABLES.items()},
        silver_count={
            label: tables[silver] for label, (_, silver) in CLEANED_TABLES.items()
        },
    )
    return counts_df.withColumn("filtered", F.col("raw_count") - F.col("silver_count"))


def check_key_integrity(
    customers: DataFrame,
    applications: DataFrame,
    assessments: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Count primary key and referential integrity `violations` in the raw tables, by `rule_name`.

    To avoid joins, each ID type is counted once across all tables that contain it, and every rule
    is evaluated on those counts. Partial aggregation reduces a hot key to one row per task before
    the shuffle.
    """
    customer_id_counts = _count_id_occurrences(
        profiles=customers.select("customer_id"),
        valid_profiles=customers.where(has_valid_business_number()).select(
            "customer_id"
        ),
        applications=applications.select("customer_id"),
        transactions=transactions.select("customer_id"),
    )
    application_id_counts = _count_id_occurrences(
        applications=applications.select("application_id"),
        approvals=filter_approved(applications).select("application_id"),
        assessments=assessments.select("application_id"),
        transactions=transactions.select("loan_id"),
    )
    violation_dfs = [
        _count_violations(
            customer_id_counts,
            duplicate_customer_id=_count_duplicate_ids("profiles"),
            missing_id=_count_rows_where("profiles", F.isnull("id")),
            application_without_customer=_count_rows_where(
                "applications", ~_occurs_in("profiles")
            ),
            transaction_without_customer=_count_rows_where(
                "transactions", ~_occurs_in("profiles")
            ),
            application_of_rejected_customer=_count_rows_where(
                "applications", _occurs_in("profiles") & ~_occurs_in("valid_profiles")
            ),
        ),
        _count_violations(
            application_id_counts,
            duplicate_application_id=_count_duplicate_ids("applications"),
            multiple_assessments=_count_duplicate_ids("assessments"),
            missing_id=_count_rows_where("applications", F.isnull("id")),
            application_without_assessment=_count_rows_where(
                "applications", ~_occurs_in("assessments")
            ),
            assessment_without_application=_count_rows_where(
                "assessments", ~_occurs_in("applications")
            ),
            transaction_without_application=_count_rows_where(
                "transactions", ~_occurs_in("applications")
            ),
            transaction_on_unapproved_loan=_count_rows_where(
                "transactions", _occurs_in("applications") & ~_occurs_in("approvals")
            ),
        ),
        _count_violations(
            _count_id_occurrences(assessments=assessments.select("assessment_id")),
            duplicate_assessment_id=_count_duplicate_ids("assessments"),
            missing_id=_count_rows_where("assessments", F.isnull("id")),
        ),
        _count_violations(
            _count_id_occurrences(transactions=transactions.select("transaction_id")),
            duplicate_transaction_id=_count_duplicate_ids("transactions"),
            missing_id=_count_rows_where("transactions", F.isnull("id")),
        ),
    ]
    return (
        union_by_name(violation_dfs)
        .groupBy("rule_name")
        .agg(F.sum("violations").alias("violations"))
    )


def _count_id_occurrences(**id_dfs: DataFrame) -> DataFrame:
    """Count the occurrences of every `id` in each single-column DataFrame."""
    tagged_df = union_by_name(
        df.toDF("id").withColumn("origin", F.lit(index))
        for index, df in enumerate(id_dfs.values())
    )
    return tagged_df.groupBy("id").agg(
        *(
            F.count_if(F.col("origin") == index).alias(name)
            for index, name in enumerate(id_dfs)
        )
    )


def _count_violations(id_counts: DataFrame, **rules: Column) -> DataFrame:
    counts_df = id_counts.agg(
        *(count_expr.alias(name) for name, count_expr in rules.items())
    )
    return counts_df.unpivot([], list(rules), "rule_name", "violations")


def _occurs_in(source: str) -> Column:
    return F.isnotnull("id") & (F.col(source) > 0)


def _count_duplicate_ids(source: str) -> Column:
    return F.count_if(F.isnotnull("id") & (F.col(source) > 1))


def _count_rows_where(source: str, condition: Column) -> Column:
    return coalesce_zero(F.sum(F.when(condition, F.col(source))))


def summarise_duplicate_postings(
    loans: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Sum each payment total across loans and report how much comes from duplicate postings.

    Duplicates share the same ID, loan, type and amount. Postings with a null ID cannot be
    identified as duplicates. As in the gold table, a posting counts once per matching loan row.
    """
    posting_count = F.col("count")
    txn_type = F.col("transaction_type")
    weights = {
        "reported": posting_count,
        "overstated": F.when(F.isnotnull("transaction_id"), posting_count - 1),
    }

    def sum_weighted(total: str, measure: str) -> Column:
        value = F.col("amount") if total in PAYMENT_SUMS else F.lit(1)
        return money_sum(
            F.when(
                txn_type == TRANSACTION_TYPE_BY_TOTAL[total], value * weights[measure]
            )
        )

    loan_totals = (
        transactions.where(txn_type.isin(*TRANSACTION_TYPE_BY_TOTAL.values()))
        .groupBy(txn_type, "transaction_id", "loan_id", "amount")
        .count()
        .groupBy(F.col("loan_id").alias("application_id"))
        .agg(
            *(
                sum_weighted(total, x).alias(f"{x}_{total}")
                for total in TRANSACTION_TYPE_BY_TOTAL
                for x in weights
            )
        )
    )

    def build_summary_row(total: str) -> Column:
        reported, overstated = (
            coalesce_zero(money_sum(f"{measure}_{total}")) for measure in weights
        )
        return F.struct(
            F.lit(total).alias("gold_total"),
            reported.alias("reported"),
            overstated.alias("overstated"),
            percent(overstated, reported).alias("overstated_pct"),
        )

    joined_df = lookup_join(
        loans.select("application_id"), loan_totals, "application_id", "inner"
    )
    return joined_df.agg(
        F.array(*map(build_summary_row, TRANSACTION_TYPE_BY_TOTAL)).alias("rows")
    ).select(F.inline("rows"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and approximate distinct counts per column, scanning each table once."""
    return union_by_name(
        _profile_table(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _profile_table(df: DataFrame) -> DataFrame:
    """Profile every column of one table.

    Sketches are merged in two stages because a large scan produces too many for a single task.
    """
    columns = df.columns
    # Hash in a separate projection so it benefits from codegen, which sketching does not support.
    shard_stats = (
        df.withColumns({column: fingerprint(column) for column in columns})
        .groupBy((F.spark_partition_id() % SKETCH_SHARDS).alias("shard"))
        .agg(
            F.count("*").alias("rows"),
            *(F.count(column).alias(f"{column}_filled") for column in columns),
            *(distinct_sketch(column).alias(f"{column}_sketch") for column in columns),
        )
    )

    def build_profile(column: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            coalesce_zero(F.sum("rows")).alias("row_count"),
            coalesce_zero(F.sum("rows") - F.sum(f"{column}_filled")).alias(
                "null_count"
            ),
            estimate_distinct_count(merge_sketches(f"{column}_sketch")).alias(
                "approx_distinct"
            ),
        )

    profiles = shard_stats.agg(F.array(*map(build_profile, columns)).alias("profiles"))
    return profiles.select(F.inline("profiles"))
