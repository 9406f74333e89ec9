"""The silver layer: cleaned customers, enriched applications and validated transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.bands import assign_band, first_match
from lendspark.operators.relational import ascending, skew_safe_left_join
from lendspark.sources.schemas import SCHEMAS

BUSINESS_NUMBER_LENGTH = 11

# Exclusive upper bound of each size band.
REVENUE_BANDS = {"Micro": 500_000, "Small": 2_000_000, "Medium": 10_000_000}
EMPLOYEE_BANDS = {"1-4": 5, "5-19": 20, "20-99": 100}
AMOUNT_CATEGORIES = {"Small": 1_000, "Medium": 10_000, "Large": 100_000}

# Minimum credit score for each risk tier except the riskiest.
TIER_MIN_SCORES = {"Low": 750, "Medium": 650, "High": 550}
RISKIEST_TIER = "Very High"

ASSESSMENT_COLUMNS = (
    "credit_score",
    "risk_tier",
    "debt_service_ratio",
    "collateral_value",
    "model_version",
)


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Select and standardise each customer's latest record with a valid business number."""
    return standardise_profiles(get_latest_valid_customers(raw_customers))


def get_latest_valid_customers(raw_customers: DataFrame) -> DataFrame:
    """Return the latest valid raw record for each customer.

    Ties are broken by sorting on all columns in ascending order, so the result is deterministic.
    Spark also applies the window group limit before the shuffle, so a customer with many versions
    shuffles only one row per input partition.
    """
    dedup_window = Window.partitionBy("customer_id").orderBy(
        F.desc_nulls_last("created_at"), *ascending(*SCHEMAS["raw_customers"].names)
    )
    return (
        raw_customers.where(has_valid_business_number())
        .withColumn("_place", F.row_number().over(dedup_window))
        .where(F.col("_place") == 1)
        .drop("_place")
    )


def has_valid_business_number() -> Column:
    """Check whether the business number (`abn`) has the expected length."""
    return F.length("abn") == BUSINESS_NUMBER_LENGTH


def standardise_profiles(customers: DataFrame) -> DataFrame:
    """Trim and uppercase `state` and add size bands. Null sizes fall into the top band."""
    return customers.withColumns(
        {
            "state": F.upper(F.trim("state")),
            "revenue_band": assign_band(
                F.col("annual_revenue"), REVENUE_BANDS, "Large"
            ),
            "employee_band": assign_band(F.col("employees"), EMPLOYEE_BANDS, "100+"),
        }
    )


def filter_valid_applications(raw_applications: DataFrame) -> DataFrame:
    """Return applications that have a non-null status and were not withdrawn."""
    return raw_applications.where(F.col("status") != "Withdrawn")


def filter_approved(applications: DataFrame) -> DataFrame:
    """Return approved applications, which represent loans."""
    return applications.where(F.col("status") == "Approved")


def filter_pending(applications: DataFrame) -> DataFrame:
    """Return applications that are pending a decision."""
    return applications.where(F.col("status") == "Pending")


def risk_tier_from_score(score: Column) -> Column:
    """Map a credit score to its risk tier, or null if the score is null."""
    tier_rules = [
        (score >= min_score, tier) for tier, min_score in TIER_MIN_SCORES.items()
    ]
    return first_match([*tier_rules, (score.isNotNull(), RISKIEST_TIER)])


def application_month() -> Column:
    """Truncate `application_date` to the first day of the month."""
    return F.trunc("application_date", "month")


def enrich_applications(
    raw_applications: DataFrame, raw_assessments: DataFrame
) -> DataFrame:
    """Left join valid applications to risk assessments and add derived columns.

    Each application yields one row per assessment, or a single row if it has none.
    """
    assessments = raw_assessments.select("application_id", *ASSESSMENT_COLUMNS)
    valid_df = filter_valid_applications(raw_applications)
    return skew_safe_left_join(valid_df, assessments, "application_id").withColumns(
        {
            "days_to_decision": F.datediff("decision_date", "application_date"),
            "application_month": application_month(),
            "is_approved": (F.col("status") == "Approved").cast("int"),
        }
    )


def clean_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Keep non-failed transactions with a positive amount and add derived columns.

    Supports both batch and streaming DataFrames.
    """
    valid_df = raw_transactions.where(
        (F.col("status") != "Failed") & (F.col("amount") > 0)
    )
    return valid_df.withColumns(
        {
            "is_late_payment": F.col("transaction_type").eqNullSafe("Late Fee"),
            "transaction_month": F.trunc("transaction_date", "month"),
            "amount_category": assign_band(
                F.col("amount"), AMOUNT_CATEGORIES, "Very Large"
            ),
        }
    )
