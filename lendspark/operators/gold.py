"""Gold layer transformations: loan performance, customer 360 and the monthly portfolio summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import (
    MONEY,
    MONEY_TOTAL,
    decimal_mean,
    money_sum,
    coalesce_zero,
    rounded_percent,
    rounded_ratio,
)
from lendspark.functions.bands import first_match
from lendspark.operators.relational import lookup_join
from lendspark.operators.silver import filter_approved

# Payment health scoring: maximum score, penalties, and the low-repayment threshold in percent.
MAX_HEALTH_SCORE = 100
LATE_PAYMENT_PENALTY = 10
LOW_REPAYMENT_PENALTY = 20
LOW_REPAYMENT_PERCENT = 20

# Minimum average payment health for the low-risk and medium-risk customer categories.
GOOD_HEALTH_THRESHOLD = 80
POOR_HEALTH_THRESHOLD = 50

LOAN_COLUMNS = (
    "application_id",
    "customer_id",
    "loan_product",
    "loan_amount",
    "loan_term_months",
    "interest_rate",
    "risk_tier",
    "credit_score",
    "application_date",
    "decision_date",
)
PROFILE_COLUMNS = (
    "customer_id",
    "business_name",
    "industry",
    "state",
    "annual_revenue",
    "employees",
    "years_in_business",
    "revenue_band",
    "employee_band",
)
SUMMARY_DIMENSIONS = ("application_month", "industry", "state", "loan_product")

# Per-loan running totals and counts, mapped to the transaction type that each aggregates.
PAYMENT_SUMS = {
    "total_repaid": "Repayment",
    "total_interest_paid": "Interest",
    "total_late_fees": "Late Fee",
}
PAYMENT_COUNTS = {"late_payment_count": "Late Fee", "repayment_count": "Repayment"}
TRANSACTION_TYPE_BY_TOTAL = PAYMENT_SUMS | PAYMENT_COUNTS
ALL_TOTALS = (*TRANSACTION_TYPE_BY_TOTAL, "last_payment_date")
HEALTH_TOTALS = ("total_repaid", "late_payment_count")


def loan_performance(applications: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return approved loans with their payment totals, repayment ratio and payment health score."""
    return with_payments(
        loan_terms(applications), aggregate_payment_totals(transactions)
    )


def loan_terms(applications: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `LOAN_COLUMNS` and any extra columns from approved applications."""
    return filter_approved(applications).select(*LOAN_COLUMNS, *extra_columns)


def aggregate_payment_totals(
    transactions: DataFrame, total_columns: Sequence[str] = ALL_TOTALS
) -> DataFrame:
    """Aggregate cleaned transactions to one row per loan. Supports batch and streaming input.

    Filters out unneeded transaction types at the scan. Partial aggregation reduces high-volume
    loans before the shuffle.
    """
    if "last_payment_date" not in total_columns:
        transaction_types = sorted(
            {TRANSACTION_TYPE_BY_TOTAL[name] for name in total_columns}
        )
        transactions = transactions.where(
            F.col("transaction_type").isin(transaction_types)
        )
    by_loan = transactions.groupBy(F.col("loan_id").alias("application_id"))
    return by_loan.agg(
        *(payment_total_expr(name).alias(name) for name in total_columns)
    )


def payment_total_expr(name: str, predicate: str = "true") -> Column:
    """Build the aggregate for one of `ALL_TOTALS` over transactions matching the SQL `predicate`.

    Unlike a conditional sum, a FILTER clause skips decimal arithmetic on non-matching rows.
    """
    if name == "last_payment_date":
        return F.expr(f"max(transaction_date) FILTER (WHERE {predicate})")
    filter_clause = f"FILTER (WHERE transaction_type = '{TRANSACTION_TYPE_BY_TOTAL[name]}' AND ({predicate}))"
    if name in PAYMENT_SUMS:
        return F.expr(f"sum(amount) {filter_clause}").cast(MONEY_TOTAL)
    return F.expr(f"count(*) {filter_clause}")


def get_first_late_fees(transactions: DataFrame) -> DataFrame:
    """Return the first late fee date for each loan with late fees, or null if all are undated."""
    return (
        transactions.where(F.col("transaction_type") == "Late Fee")
        .groupBy(F.col("loan_id").alias("application_id"))
        .agg(F.min("transaction_date").alias("first_late_fee_date"))
    )


def with_payments(loans: DataFrame, totals: DataFrame, how: str = "left") -> DataFrame:
    """Join payment totals to loans, adding the ratio and score if `HEALTH_TOTALS` are present."""
    amounts_and_counts = [
        name for name in TRANSACTION_TYPE_BY_TOTAL if name in totals.columns
    ]
    joined = lookup_join(loans, totals, "application_id", how)
    joined = joined.withColumns(
        {name: coalesce_zero(name) for name in amounts_and_counts}
    )
    return with_scores(joined) if set(HEALTH_TOTALS) <= set(totals.columns) else joined


def apply_payment_increments(loans: DataFrame, totals: DataFrame) -> DataFrame:
    """Apply incremental `aggregate_payment_totals` output and return only the affected loans."""
    increments = totals.withColumnsRenamed(
        {name: f"added_{name}" for name in ALL_TOTALS}
    )
    updates = {
        name: F.col(name) + coalesce_zero(f"added_{name}")
        for name in TRANSACTION_TYPE_BY_TOTAL
    }
    updates["last_payment_date"] = F.greatest(
        "last_payment_date", "added_last_payment_date"
    )
    affected_loans = lookup_join(loans, increments, "application_id", "inner")
    return with_scores(affected_loans.withColumns(updates)).select(loans.columns)


def with_scores(loans: DataFrame) -> DataFrame:
    """Add each loan's repayment ratio and payment health score, derived from `HEALTH_TOTALS`."""
    repaid = F.col("total_repaid")
    late_payments = F.col("late_payment_count")
    return loans.withColumns(
        {
            "repayment_ratio": repayment_ratio(repaid),
            "payment_health_score": payment_health(repaid, late_payments),
        }
    )


def repayment_ratio(repaid: Column) -> Column:
    """Return the percentage of `loan_amount` repaid, to 2 decimals; null for a null or zero amount."""
    return rounded_percent(repaid, F.col("loan_amount"), 2)


def payment_health(repaid: Column, late_payments: Column) -> Column:
    """Return a score from 0 to 100, penalizing each late payment and low repayment."""
    amount = F.col("loan_amount")
    # Compare the unrounded ratio. A negative loan amount never has a positive ratio.
    is_low_repayment = (amount < 0) | (repaid * 100 < amount * LOW_REPAYMENT_PERCENT)
    repayment_penalty = F.when(is_low_repayment, LOW_REPAYMENT_PENALTY).otherwise(0)
    score = MAX_HEALTH_SCORE - late_payments * LATE_PAYMENT_PENALTY - repayment_penalty
    return F.greatest(score, F.lit(0)).cast("int")


def is_delinquent() -> Column:
    """Return whether a loan has had at least one late payment."""
    return F.col("late_payment_count") > 0


def is_high_risk_tier() -> Column:
    """Return whether a loan is in one of the two highest risk tiers."""
    return F.col("risk_tier").isin("High", "Very High")


def is_borrower() -> Column:
    """Return whether a customer has at least one loan."""
    return F.col("total_loans") > 0


def join_customer_columns(
    df: DataFrame, customers: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join customer columns on `customer_id`. `how="inner"` drops unmatched rows."""
    return lookup_join(
        df, customers.select("customer_id", *columns), "customer_id", how
    )


def with_segment(customer_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Add industry and state to totals pre-aggregated to a few rows per customer.

    Pre-aggregation removes key skew, so a plain join suffices and reuses the customer partitioning.
    """
    segments = customers.select("customer_id", "industry", "state")
    return customer_totals.join(segments, "customer_id", "left")


def customer_360(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Return every cleaned customer with loan totals, averages and a risk category."""
    customer_metrics = loans.groupBy("customer_id").agg(
        F.count("*").alias("total_loans"),
        money_sum("loan_amount").alias("total_exposure"),
        money_sum("total_repaid").alias("total_repaid"),
        F.avg("credit_score").alias("avg_credit_score"),
        F.avg("payment_health_score").alias("avg_payment_health"),
        F.sum("late_payment_count").alias("total_late_payments"),
        F.max("last_payment_date").alias("last_activity_date"),
        decimal_mean("interest_rate").alias("avg_interest_rate"),
    )
    total_columns = (
        "total_loans",
        "total_exposure",
        "total_repaid",
        "total_late_payments",
    )
    avg_health = F.col("avg_payment_health")
    risk_category = first_match(
        [
            (avg_health >= GOOD_HEALTH_THRESHOLD, "Low Risk"),
            (avg_health >= POOR_HEALTH_THRESHOLD, "Medium Risk"),
            (avg_health.isNotNull(), "High Risk"),
        ],
        "No Loan History",
    )
    # Both sides have one row per customer, so the join has no skew and reuses their partitioning.
    return (
        customers.select(*PROFILE_COLUMNS)
        .join(customer_metrics, "customer_id", "left")
        .withColumns({name: coalesce_zero(name) for name in total_columns})
        .withColumn("customer_risk_category", risk_category)
    )


def portfolio_summary(applications: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate applications, approvals and averages by month, industry, state and product.

    Applications are pre-aggregated by customer, month and product. This reduces skew from
    high-volume customers before the join, and replaces a distinct customer count with a plain count.
    """
    avg_columns = ("loan_amount", "credit_score", "days_to_decision")
    customer_totals = applications.groupBy(
        "customer_id", "application_month", "loan_product"
    ).agg(
        F.count("*").alias("applications"),
        F.sum("is_approved").alias("approvals"),
        *(F.sum(name).alias(f"{name}_sum") for name in avg_columns),
        *(F.count(name).alias(f"{name}_count") for name in avg_columns),
    )

    def rounded_mean(name: str, scale: int) -> Column:
        return rounded_ratio(F.sum(f"{name}_sum"), F.sum(f"{name}_count"), scale)

    return (
        with_segment(customer_totals, customers)
        .groupBy(*SUMMARY_DIMENSIONS)
        .agg(
            F.sum("applications").alias("total_applications"),
            F.sum("approvals").alias("total_approvals"),
            money_sum("loan_amount_sum").alias("total_loan_amount"),
            rounded_mean("loan_amount", 2).cast(MONEY).alias("avg_loan_amount"),
            rounded_mean("credit_score", 0).cast("int").alias("avg_credit_score"),
            rounded_mean("days_to_decision", 1)
            .cast("double")
            .alias("avg_days_to_decision"),
            F.count("customer_id").alias("unique_customers"),
            rounded_percent(F.sum("approvals"), F.sum("applications")).alias(
                "approval_rate"
            ),
        )
    )


def aggregate_application_volumes(
    applications: DataFrame, customers: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return partial counts that roll up to the `portfolio_summary` counts for `dimensions`.

    This is cheaper than the full summary, and reads customers only if industry or state is needed.
    """
    application_dimensions = [
        name for name in dimensions if name in applications.columns
    ]
    counts = F.count("*").alias("total_applications"), F.sum("is_approved").alias(
        "total_approvals"
    )
    if len(application_dimensions) == len(dimensions):
        return applications.groupBy(*application_dimensions).agg(*counts)
    return with_segment(
        applications.groupBy("customer_id", *application_dimensions).agg(*counts),
        customers,
    )
