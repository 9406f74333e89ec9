"""Exploratory analysis of the loan portfolio: customer, application and score distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import MONEY, decimal_mean, percent, rounded_mean
from lendspark.functions.sketches import (
    distinct_sketch,
    estimate_distinct_count,
    fingerprint,
    merge_sketches,
)
from lendspark.operators.gold import SUMMARY_DIMENSIONS, with_segment
from lendspark.operators.relational import over_global_window
from lendspark.operators.silver import RISKIEST_TIER, TIER_MIN_SCORES


def customers_by_industry(customers: DataFrame) -> DataFrame:
    """Count customers per industry, largest count first."""
    counts = customers.groupBy("industry").agg(F.count("*").alias("customer_count"))
    return counts.orderBy(F.desc("customer_count"))


def revenue_by_industry(customers: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum annual revenue per industry."""
    return customers.groupBy("industry").agg(
        F.count("*").alias("customer_count"),
        decimal_mean("annual_revenue").alias("avg_revenue"),
        F.min("annual_revenue").alias("min_revenue"),
        F.max("annual_revenue").alias("max_revenue"),
    )


def status_profile(applications: DataFrame) -> DataFrame:
    """Return the count, mean amount and mean credit score per status, most frequent first."""
    profile = applications.groupBy("status").agg(
        F.count("*").alias("application_count"),
        rounded_mean("loan_amount", 2).cast(MONEY).alias("avg_loan_amount"),
        rounded_mean("credit_score", 0).cast("int").alias("avg_credit_score"),
    )
    return profile.orderBy(F.desc("application_count"))


def risk_tier_profile(applications: DataFrame) -> DataFrame:
    """Return the count and mean credit score per non-null risk tier, highest score first."""
    return (
        applications.where(F.isnotnull("risk_tier"))
        .groupBy("risk_tier")
        .agg(
            F.count("*").alias("application_count"),
            rounded_mean("credit_score", 0).cast("int").alias("avg_credit_score"),
        )
        .orderBy(F.desc("avg_credit_score"))
    )


def seasonal_volume(applications: DataFrame) -> DataFrame:
    """Return the count and share of applications per calendar month, across all years."""
    count = F.col("application_count")
    return (
        applications.groupBy(F.month("application_date").alias("calendar_month"))
        .agg(F.count("*").alias("application_count"))
        .withColumn("share_pct", percent(count, over_global_window(F.sum(count))))
    )


def credit_score_by_industry(
    applications: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return credit score statistics per industry for applications with a matching customer.

    Applications are pre-aggregated by customer, so the join key is unique on both sides.
    """
    per_customer = applications.groupBy("customer_id").agg(
        F.count("*").alias("applications"),
        F.count("credit_score").alias("scores"),
        F.sum("credit_score").alias("score_total"),
        F.min("credit_score").alias("lowest"),
        F.max("credit_score").alias("highest"),
    )
    return (
        per_customer.join(customers, "customer_id")
        .groupBy("industry")
        .agg(
            F.sum("applications").alias("application_count"),
            F.sum("scores").alias("scored_count"),
            F.try_divide(F.sum("score_total"), F.sum("scores")).alias(
                "avg_credit_score"
            ),
            F.min("lowest").alias("min_credit_score"),
            F.max("highest").alias("max_credit_score"),
        )
    )


def score_by_model_version(assessments: DataFrame) -> DataFrame:
    """Return the mean credit score and risk tier distribution per risk model version."""
    tiers = [*TIER_MIN_SCORES, RISKIEST_TIER]
    tier = F.col("risk_tier")
    return assessments.groupBy("model_version").agg(
        F.count("*").alias("assessment_count"),
        F.avg("credit_score").alias("avg_credit_score"),
        *(
            F.count_if(tier == name).alias(f"{name.lower().replace(' ', '_')}_count")
            for name in tiers
        ),
        (F.count("*") - F.count_if(tier.isin(tiers))).alias("other_count"),
    )


def late_fee_share_by_industry(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the late fee percentage per industry for transactions with a matching customer.

    Transactions are pre-aggregated by customer, so the join key is unique on both sides.
    """
    per_customer = transactions.groupBy("customer_id").agg(
        F.count("*").alias("transactions"),
        F.count_if("is_late_payment").alias("late_fees"),
    )
    return (
        per_customer.join(customers, "customer_id")
        .groupBy("industry")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            F.sum("late_fees").alias("late_fee_count"),
            percent(F.sum("late_fees"), F.sum("transactions")).alias("late_fee_pct"),
        )
    )


def unique_customers_cube(applications: DataFrame, customers: DataFrame) -> DataFrame:
    """Cube application counts and approximate distinct applicants over the summary dimensions.

    `grain` has one digit per dimension: 1 if it is grouped by, 0 if it is rolled up. Sketches are
    built from the applications only at the finest grain, then merged for all coarser grains.
    """
    per_customer = applications.groupBy(
        "customer_id", "application_month", "loan_product"
    ).count()
    finest_grain_df = (
        with_segment(per_customer, customers)
        .withColumn("applicant", fingerprint("customer_id"))
        .groupBy(*SUMMARY_DIMENSIONS)
        .agg(
            F.sum("count").alias("applications"),
            distinct_sketch("applicant").alias("applicants"),
        )
    )
    grain = F.concat(
        *((1 - F.grouping(name)).cast("string") for name in SUMMARY_DIMENSIONS)
    )
    return (
        finest_grain_df.cube(*SUMMARY_DIMENSIONS)
        .agg(
            grain.alias("grain"),
            F.sum("applications").alias("total_applications"),
            estimate_distinct_count(merge_sketches("applicants")).alias(
                "approx_customers"
            ),
        )
        .select("grain", *SUMMARY_DIMENSIONS, "total_applications", "approx_customers")
    )
