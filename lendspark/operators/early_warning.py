"""Early warnings: classify loans by distress severity, then summarise and explain the results."""

from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import MONEY, money_sum, coalesce_zero, percent
from lendspark.functions.bands import first_match
from lendspark.operators import gold
from lendspark.operators.relational import (
    ascending,
    lookup_join,
    with_row_number,
    get_top_rows,
)


class SeverityThresholds(NamedTuple):
    """Thresholds for a severity level. Breaching any one of them triggers the level."""

    health_at_most: int
    late_payments_at_least: int
    repaid_percent_below: int | None = None


SEVERITY_THRESHOLDS = {
    "Critical": SeverityThresholds(29, 5, 10),
    "Warning": SeverityThresholds(50, 3, 30),
    "Watch": SeverityThresholds(65, 1),
}
SEVERITIES = tuple(SEVERITY_THRESHOLDS)

# Recommended staff actions for each severity level.
RECOMMENDED_ACTIONS = {
    "Critical": (
        "Start customer outreach now; do a collateral review; weigh restructuring; "
        "prepare escalation to the credit committee"
    ),
    "Warning": (
        "Arrange a check-in; move to closer monitoring; review the risk assessment; "
        "offer a payment plan"
    ),
    "Watch": "Keep tracking the loan until the next review",
}

WARNING_COLUMNS = (
    "application_id",
    "customer_id",
    "business_name",
    "industry",
    "loan_amount",
    "loan_product",
    "payment_health_score",
    "late_payment_count",
    "repayment_ratio",
    "risk_tier",
    "severity",
)
PATTERN_DIMENSIONS = ("industry", "loan_product", "risk_tier", "application_year")


def classify_severity(
    health_score: Column, late_payment_count: Column, repaid_percent: Column
) -> Column:
    """Return the highest severity whose `SEVERITY_THRESHOLDS` a loan breaches, or null.

    A loan of above-average size in a high-risk tier is 'Watch' even without a breach. Requires
    the `is_above_mean` column from `with_size_flag`.
    """
    severity_cases = (
        (
            (health_score <= thresholds.health_at_most)
            | (late_payment_count >= thresholds.late_payments_at_least)
            | (repaid_percent < F.lit(thresholds.repaid_percent_below)),
            severity,
        )
        for severity, thresholds in SEVERITY_THRESHOLDS.items()
    )
    return first_match(
        [*severity_cases, (gold.is_high_risk_tier() & F.col("is_above_mean"), "Watch")]
    )


def with_size_flag(loans: DataFrame) -> DataFrame:
    """Add `is_above_mean`: whether a loan's amount is above the mean amount of all loans.

    Amounts are whole cents, so comparing with the mean floored to a whole cent is exact.
    """
    total = F.sum("loan_amount")
    count = F.greatest(F.count("loan_amount"), F.lit(1))
    mean = loans.agg(
        ((total - F.pmod(total, count * Decimal("0.01"))) / count).cast(MONEY)
    )
    return loans.withColumn("is_above_mean", F.col("loan_amount") > mean.scalar())


def with_size_flag_and_customer(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the size flag and customer columns required for grading and reporting."""
    return gold.join_customer_columns(
        with_size_flag(loans), customers, "business_name", "industry"
    )


def with_severity(loans: DataFrame) -> DataFrame:
    """Add the `severity` column. Requires the payment scores and size flag."""
    signal_columns = map(
        F.col, ("payment_health_score", "late_payment_count", "repayment_ratio")
    )
    return loans.withColumn("severity", classify_severity(*signal_columns))


def grade_loans(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Return all loans with borrower details and severity, which is null for unflagged loans."""
    graded_loans = with_severity(with_size_flag_and_customer(loans, customers))
    return graded_loans.select(*WARNING_COLUMNS, "application_date")


def filter_flagged_loans(graded_loans: DataFrame) -> DataFrame:
    """Return the graded loans with a non-null severity."""
    return graded_loans.where(F.isnotnull("severity")).select(*WARNING_COLUMNS)


def get_top_flagged_loans(graded_loans: DataFrame, limit: int) -> DataFrame:
    """Return the top flagged loans by highest severity, lowest health score, then largest amount."""
    sort_order = [
        _severity_rank("severity").desc(),
        *ascending("payment_health_score"),
        F.desc("loan_amount"),
        *ascending("application_id", "customer_id", "loan_product", "risk_tier"),
    ]
    return get_top_rows(filter_flagged_loans(graded_loans), sort_order, limit)


def build_intervention_worklist(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank customers with flagged loans by `priority`, with the outstanding balance of those loans.

    `loans` must include payment scores and `collateral_value`. Customers are ranked by highest
    severity, then largest unsecured balance. Collateral offsets only the loan it secures.
    """
    collateral = F.col("collateral_value")
    # Cast to a narrower decimal than the sum's type so that subtraction preserves cents.
    repaid = F.least("total_repaid", "loan_amount").cast(MONEY)
    outstanding = coalesce_zero(
        F.when(F.isnotnull("loan_amount"), F.col("loan_amount") - repaid)
    )
    unsecured_balance = F.greatest(
        outstanding - F.greatest(collateral, F.lit(0)), F.lit(0)
    )
    flagged_loans = with_severity(with_size_flag(loans)).where(F.isnotnull("severity"))
    per_customer = flagged_loans.groupBy("customer_id").agg(
        F.max(_severity_rank("severity")).alias("gravity"),
        F.count("*").alias("flagged_loans"),
        F.count_if(collateral.isNull()).alias("unvalued_loans"),
        money_sum(outstanding).alias("outstanding"),
        money_sum(unsecured_balance).alias("uncovered"),
    )
    max_severity = F.element_at(
        F.lit(list(SEVERITIES)), -F.col("gravity").cast("int")
    ).alias("severity")
    customer_names = customers.select("customer_id", "business_name")
    joined_df = per_customer.join(customer_names, "customer_id", "left")
    worklist = joined_df.select(
        "customer_id", "business_name", max_severity, *per_customer.columns[1:]
    )
    sort_order = [
        *map(F.desc, ("gravity", "uncovered", "outstanding")),
        *ascending("customer_id"),
    ]
    return with_row_number(worklist, sort_order, "priority").drop("gravity")


def summarise_by_severity(graded_loans: DataFrame) -> DataFrame:
    """Summarise loans, customers, exposure, top industry and actions per severity and in total.

    All four rows are computed as columns in one pass: per customer, per industry, then overall.
    Each customer has one industry, so the distinct customer count needs no extra shuffle.
    """
    severity_filters = {level: F.col("severity") == level for level in SEVERITIES}
    severity_filters["Total"] = F.isnotnull("severity")

    per_customer = graded_loans.groupBy("customer_id", "industry").agg(
        F.count("*").alias("book"),
        *(
            F.count_if(condition).alias(f"{level}_loans")
            for level, condition in severity_filters.items()
        ),
        *(
            F.sum(F.when(condition, F.col("loan_amount"))).alias(f"{level}_exposure")
            for level, condition in severity_filters.items()
        ),
    )
    per_industry = per_customer.groupBy("industry").agg(
        *(
            F.sum(name).alias(name)
            for name in per_customer.drop("customer_id", "industry").columns
        ),
        *(
            F.count_if(
                F.isnotnull("customer_id") & (F.col(f"{level}_loans") > 0)
            ).alias(f"{level}_customers")
            for level in severity_filters
        ),
    )

    def build_summary_struct(level: str) -> Column:
        loan_count = F.col(f"{level}_loans")
        industry_sort_key = F.when(
            F.isnotnull("industry") & (loan_count > 0),
            F.struct(-loan_count, "industry"),
        )
        return F.struct(
            F.lit(level).alias("severity"),
            coalesce_zero(F.sum(loan_count)).alias("loan_count"),
            coalesce_zero(F.sum(f"{level}_customers")).alias("customer_count"),
            coalesce_zero(money_sum(f"{level}_exposure")).alias("exposure"),
            percent(F.sum(loan_count), F.sum("book")).alias("book_pct"),
            F.min(industry_sort_key)["industry"].alias("top_industry"),
            F.lit(RECOMMENDED_ACTIONS.get(level)).cast("string").alias("actions"),
        )

    summary = per_industry.agg(
        F.array(*map(build_summary_struct, severity_filters)).alias("rows")
    )
    return summary.select(F.inline("rows"))


def compute_segment_lift(graded_loans: DataFrame) -> DataFrame:
    """Compute each segment's over-representation among flagged loans. A `lift` of 1 means none."""
    segments = (
        graded_loans.withColumn(
            "application_year", F.year("application_date").cast("string")
        )
        .unpivot("severity", list(PATTERN_DIMENSIONS), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("book_loans"), F.count("severity").alias("flagged_loans")
        )
    )

    def compute_share(count_column: str) -> Column:
        return F.try_divide(
            F.col(count_column),
            F.sum(count_column).over(Window.partitionBy("dimension")),
        )

    return segments.withColumn(
        "lift", compute_share("flagged_loans") / compute_share("book_loans")
    )


def compute_severity_migration(
    loans: DataFrame, transactions: DataFrame, cutoff_date: date
) -> DataFrame:
    """Aggregate loan count and exposure by severity at `cutoff_date` and current severity.

    Totals for both dates come from a single scan of the transactions. Loans not yet decided at
    the cutoff have previous severity 'New'; unflagged loans are labelled 'None'.
    """
    period_filters = {
        "previous": f"transaction_date <= DATE '{cutoff_date:%Y-%m-%d}'",
        "current": "true",
    }
    payment_totals = (
        transactions.where(F.col("transaction_type").isin("Repayment", "Late Fee"))
        .groupBy(F.col("loan_id").alias("application_id"))
        .agg(
            *(
                gold.payment_total_expr(total_name, condition).alias(
                    f"{period}_{total_name}"
                )
                for period, condition in period_filters.items()
                for total_name in gold.HEALTH_TOTALS
            )
        )
    )

    def classify_for_period(period: str) -> Column:
        repaid = coalesce_zero(f"{period}_total_repaid")
        late_count = coalesce_zero(f"{period}_late_payment_count")
        severity = classify_severity(
            gold.payment_health(repaid, late_count),
            late_count,
            gold.repayment_ratio(repaid),
        )
        return F.coalesce(severity, F.lit("None"))

    previous_severity = F.when(
        F.col("decision_date") <= cutoff_date, classify_for_period("previous")
    ).otherwise("New")
    severity_increased = _severity_rank("current_severity") > _severity_rank(
        "previous_severity"
    )
    return (
        lookup_join(with_size_flag(loans), payment_totals, "application_id")
        .groupBy(
            previous_severity.alias("previous_severity"),
            classify_for_period("current").alias("current_severity"),
        )
        .agg(
            F.count("*").alias("loan_count"),
            coalesce_zero(money_sum("loan_amount")).alias("exposure"),
        )
        .withColumn(
            "deteriorated", (F.col("previous_severity") != "New") & severity_increased
        )
    )


def _severity_rank(column: str) -> Column:
    """Return a rank that increases with severity, or 0 for labels not in `SEVERITIES`."""
    return F.array_position(F.lit(list(reversed(SEVERITIES))), F.col(column))
