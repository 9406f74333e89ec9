"""Queries for recurring business questions on approvals, delinquency and exposure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import (
    coalesce_zero,
    percent,
    rounded_percent,
    to_wide_decimal,
)
from lendspark.functions.labels import whole_dollars
from lendspark.operators import metrics
from lendspark.operators.gold import POOR_HEALTH_THRESHOLD, is_delinquent
from lendspark.operators.relational import ascending, over_global_window, get_top_rows

HIGH_EXPOSURE_THRESHOLD = 1_000_000

_CUSTOMER_COLUMNS = ("customer_id", "business_name", "industry", "state")


def compute_approval_rates(summary: DataFrame, dimension: str) -> DataFrame:
    """Aggregate the monthly summary into applications, approvals and approval rate by `dimension`."""
    applications = F.sum("total_applications")
    approvals = F.sum("total_approvals")
    return summary.groupBy(dimension).agg(
        applications.alias("total_applications"),
        approvals.alias("total_approvals"),
        rounded_percent(approvals, applications).alias("approval_rate"),
    )


def rank_approval_rates(summary: DataFrame, dimension: str) -> DataFrame:
    """Return approval rates by `dimension`, highest first."""
    return compute_approval_rates(summary, dimension).orderBy(F.desc("approval_rate"))


def get_recent_approval_rates(summary: DataFrame, num_months: int) -> DataFrame:
    """Return approval rates for the latest months that have applications, newest first."""
    dated_df = summary.where(F.isnotnull("application_month"))
    monthly_rates = compute_approval_rates(dated_df, "application_month")
    return monthly_rates.orderBy(F.desc("application_month")).limit(num_months)


def compute_delinquency_rates(loans: DataFrame, dimension: str) -> DataFrame:
    """Return total loans, delinquent loans and delinquency rate by `dimension`, highest rate first."""
    return _rank_by_delinquency(_count_loans(loans, dimension))


def delinquency_by_industry(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute delinquency rates by industry for loans with a matching customer.

    Loans are pre-aggregated by customer, so the join has one row per key on both sides.
    """
    return _rank_by_delinquency(
        _count_loans(loans, "customer_id")
        .join(customers.select("customer_id", "industry"), "customer_id")
        .groupBy("industry")
        .agg(*(F.sum(name).alias(name) for name in ("total_loans", "delinquent_loans")))
    )


def _count_loans(loans: DataFrame, dimension: str) -> DataFrame:
    return loans.groupBy(dimension).agg(
        F.count("*").alias("total_loans"),
        F.count_if(is_delinquent()).alias("delinquent_loans"),
    )


def _rank_by_delinquency(loan_counts: DataFrame) -> DataFrame:
    rate = rounded_percent(F.col("delinquent_loans"), F.col("total_loans"))
    return loan_counts.withColumn("delinquency_rate", rate).orderBy(
        F.desc("delinquency_rate")
    )


def size_and_repayment_by_product(loans: DataFrame) -> DataFrame:
    """Compute average loan size, repayment ratio and health by product, ranked by repayment."""
    metric_names = [
        "total_loans",
        "avg_loan_size",
        "avg_repayment_ratio",
        "avg_payment_health",
    ]
    product_metrics = metrics.compute_metrics(
        metrics.LOANS, loans, metric_names, by=["loan_product"]
    )
    rank = F.rank().over(Window.orderBy(F.desc("avg_repayment_ratio")))
    return product_metrics.withColumn(
        "repayment_rank", F.when(F.isnotnull("avg_repayment_ratio"), rank)
    )


def get_top_customers(customers: DataFrame, limit: int) -> DataFrame:
    """Return the customers with the largest positive exposure, with a formatted exposure label."""
    return _get_top_by_exposure(
        customers.where(F.col("total_exposure") > 0), limit
    ).select(
        "row_no",
        *_CUSTOMER_COLUMNS,
        "total_loans",
        "total_exposure",
        "avg_payment_health",
        "customer_risk_category",
        whole_dollars(F.col("total_exposure")).alias("exposure_label"),
    )


def high_risk_customers(customers: DataFrame, limit: int) -> DataFrame:
    """Return the high-risk customers with the largest exposure."""
    top_customers = _get_top_by_exposure(customers.where(_is_high_risk()), limit)
    return top_customers.select(
        "row_no", *_CUSTOMER_COLUMNS, "total_exposure", "avg_payment_health"
    )


def high_exposure_poor_health(customers: DataFrame, threshold: int) -> DataFrame:
    """Return customers with poor average payment health and exposure above `threshold`."""
    return customers.where(
        (F.col("avg_payment_health") < POOR_HEALTH_THRESHOLD)
        & (F.col("total_exposure") > threshold)
    ).select(
        *_CUSTOMER_COLUMNS,
        "total_loans",
        "total_exposure",
        "avg_payment_health",
        "total_late_payments",
    )


def count_high_risk_over(customers: DataFrame, threshold: int) -> DataFrame:
    """Count high-risk customers with exposure above `threshold`."""
    filtered_df = customers.where(
        _is_high_risk() & (F.col("total_exposure") > threshold)
    )
    return filtered_df.agg(F.count("*").alias("customer_count"))


def _is_high_risk() -> Column:
    return F.col("customer_risk_category") == "High Risk"


def _get_top_by_exposure(customers: DataFrame, limit: int) -> DataFrame:
    return get_top_rows(
        customers, [F.desc("total_exposure"), *ascending("customer_id")], limit
    )


def compare_state_approval(
    summary: DataFrame, state_a: str, state_b: str, dimension: str
) -> DataFrame:
    """Decompose the gap between two states' approval rates into mix and rate effects.

    Uses the Kitagawa (1955) decomposition. `mix_effect` comes from differences in a segment's share
    of applications, and `rate_effect` from differences in its approval rate. The effects sum to
    the gap in percentage points.
    """
    states = {"a": state_a, "b": state_b}

    def sum_for_state(column: str, side: str) -> Column:
        return coalesce_zero(
            F.sum(F.when(F.col("state") == states[side], F.col(column)))
        )

    def compute_share(side: str) -> Column:
        applications = F.col(f"applications_{side}")
        return F.try_divide(applications, over_global_window(F.sum(applications)))

    segments = (
        summary.where(F.col("state").isin(state_a, state_b))
        .groupBy(dimension)
        .agg(
            *(
                sum_for_state("total_applications", side).alias(f"applications_{side}")
                for side in states
            ),
            *(
                percent(
                    sum_for_state("total_approvals", side),
                    sum_for_state("total_applications", side),
                ).alias(f"rate_{side}")
                for side in states
            ),
        )
    )
    rate_a = F.coalesce("rate_a", "rate_b")
    rate_b = F.coalesce("rate_b", "rate_a")
    return segments.withColumns(
        {
            "mix_effect": (compute_share("a") - compute_share("b"))
            * (rate_a + rate_b)
            / 2,
            "rate_effect": (rate_a - rate_b)
            * (compute_share("a") + compute_share("b"))
            / 2,
        }
    )


def compare_product_delinquency(
    loans: DataFrame, product_a: str, product_b: str
) -> DataFrame:
    """Return one row with two products' delinquency rates and the gap between them."""
    product = F.col("loan_product")
    loans_a = F.count_if(product == product_a)
    loans_b = F.count_if(product == product_b)
    delinquent_a = F.count_if((product == product_a) & is_delinquent())
    delinquent_b = F.count_if((product == product_b) & is_delinquent())
    # A common denominator keeps the gap exact until it is rounded.
    gap = rounded_percent(
        to_wide_decimal(delinquent_a) * loans_b
        - to_wide_decimal(delinquent_b) * loans_a,
        to_wide_decimal(loans_a) * loans_b,
    )
    return loans.where(product.isin(product_a, product_b)).agg(
        loans_a.alias("loans_a"),
        delinquent_a.alias("delinquent_a"),
        rounded_percent(delinquent_a, loans_a).alias("rate_a"),
        loans_b.alias("loans_b"),
        delinquent_b.alias("delinquent_b"),
        rounded_percent(delinquent_b, loans_b).alias("rate_b"),
        gap.alias("rate_gap"),
    )
