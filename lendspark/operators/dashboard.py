"""Aggregated datasets for the portfolio dashboard, each small enough to chart directly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import (
    mean_from_total,
    money_sum,
    coalesce_zero,
    rounded_ratio,
)
from lendspark.functions.labels import short_dollars, format_compact_number
from lendspark.operators.gold import is_borrower
from lendspark.operators.questions import compute_approval_rates
from lendspark.operators.relational import ascending, combine_single_rows


def monthly_trend(summary: DataFrame) -> DataFrame:
    """Return applications, approvals and approval rate per month, oldest first."""
    return compute_approval_rates(summary, "application_month").orderBy(
        ascending("application_month")
    )


def exposure_by_industry(customers: DataFrame) -> DataFrame:
    """Sum positive exposures per non-null industry, sorted by ascending total."""
    return (
        customers.where((F.col("total_exposure") > 0) & F.isnotnull("industry"))
        .groupBy("industry")
        .agg(money_sum("total_exposure").alias("total_exposure"))
        .orderBy("total_exposure")
    )


def risk_distribution(customers: DataFrame) -> DataFrame:
    """Count borrowers per risk category."""
    borrowers = customers.where(is_borrower())
    return borrowers.groupBy("customer_risk_category").agg(
        F.count("*").alias("customer_count")
    )


def headline_figures(
    loans: DataFrame, customers: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return one row with the dashboard's four headline metrics and their display labels.

    The approval rate is the unweighted mean of the monthly rates shown in the chart.
    """
    totals = combine_single_rows(
        loans.agg(
            coalesce_zero(money_sum("loan_amount")).alias("portfolio_value"),
            F.sum("payment_health_score").alias("health_total"),
            F.count("payment_health_score").alias("health_count"),
        ),
        compute_approval_rates(summary, "application_month").agg(
            F.sum(F.col("approval_rate").cast("decimal(4,1)")).alias("rate_total"),
            F.count("approval_rate").alias("rate_count"),
        ),
        customers.agg(F.count_if(is_borrower()).alias("active_customers")),
    )

    def compute_mean(metric: str) -> Column:
        return mean_from_total(F.col(f"{metric}_total"), F.col(f"{metric}_count"))

    def format_mean(metric: str, decimal_places: int, unit: str) -> Column:
        total = F.col(f"{metric}_total")
        count = F.col(f"{metric}_count")
        rounded_value = rounded_ratio(total, count, decimal_places, half_even=True)
        return F.concat(rounded_value.cast("string"), F.lit(unit))

    return totals.select(
        "portfolio_value",
        compute_mean("rate").alias("avg_approval_rate"),
        compute_mean("health").alias("avg_payment_health"),
        "active_customers",
        short_dollars(F.col("portfolio_value")).alias("portfolio_value_label"),
        format_mean("rate", 1, "%").alias("approval_rate_label"),
        format_mean("health", 0, "/100").alias("payment_health_label"),
        format_compact_number(F.col("active_customers")).alias(
            "active_customers_label"
        ),
    )
