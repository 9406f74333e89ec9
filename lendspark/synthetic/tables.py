"""Synthetic transactions and risk assessments for the applications in a real loan book.

Every value is derived from the seed and row number, so the output is reproducible on any cluster.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import rounded_ratio
from lendspark.functions.bands import assign_band, translate
from lendspark.operators import gold, silver
from lendspark.operators.relational import with_row_number
from lendspark.sources.schemas import SCHEMAS
from lendspark.synthetic.draws import RandomColumnGenerator, format_id

# Distributions of the generated data. Weights are percentages, and ranges are inclusive.
CREDIT_SCORE_RANGES = {
    "Agriculture": (540, 800),
    "Retail": (530, 780),
    "Manufacturing": (580, 820),
    "Healthcare": (650, 880),
    "Technology": (620, 850),
    "Construction": (550, 790),
    "Hospitality": (480, 720),
    "Professional Services": (640, 860),
}
SUBSEQUENT_TRANSACTION_TYPE_WEIGHTS = {
    "Repayment": 74,
    "Interest": 14,
    "Fee": 7,
    "Late Fee": 5,
}
TRANSACTION_STATUS_WEIGHTS = {"Completed": 92, "Failed": 5, "Pending": 3}
PAYMENT_METHOD_WEIGHTS = {
    "Direct Debit": 40,
    "Bank Transfer": 20,
    "BPAY": 20,
    "Manual Payment": 20,
}
VALUE_RANGES = {
    "percent of the instalment": (80, 120),
    "fee": (50, 500),
    "late fee": (100, 1_000),
    "days until assessment": (0, 3),
    "debt in percent of the amount": (80, 200),
    "collateral in percent of the amount": (50, 150),
    "assessor": (1, 15),
}
MONTHLY_INTEREST_RATE = Decimal("0.005")
MAX_DEBT_SERVICE_RATIO = 5

# Retirement date of each previous risk model version.
MODEL_RETIREMENT_DATES = {"v1.0": date(2022, 7, 1), "v2.0": date(2023, 6, 1)}
CURRENT_MODEL = "v3.0"


def transactions(
    raw_applications_df: DataFrame, row_count: int, seed: int
) -> DataFrame:
    """Generate `row_count` transactions round-robin across approved loans, at least one per loan.

    A loan's first transaction is its disbursement, on the decision date. The rest fall on random
    later dates within its term, or on the decision date if it has no term.
    """
    rng = RandomColumnGenerator(seed, VALUE_RANGES)
    row_number = F.col("n")
    approved_df = silver.filter_approved(raw_applications_df).where(
        F.isnotnull("decision_date")
    )
    loan_columns = (
        "application_id",
        "customer_id",
        "loan_amount",
        "loan_term_months",
        "decision_date",
    )
    loans_df = _add_row_number(approved_df.select(*loan_columns), "loan")
    loan_count = approved_df.count()
    is_disbursement = row_number <= loan_count
    transaction_type = F.when(is_disbursement, "Disbursement").otherwise(
        rng.category("type", SUBSEQUENT_TRANSACTION_TYPE_WEIGHTS)
    )
    transactions_df = (
        raw_applications_df.sparkSession.range(1, max(row_count, loan_count) + 1)
        .toDF("n")
        .withColumn("loan", F.try_mod(row_number - 1, F.lit(loan_count)) + 1)
        .join(loans_df, "loan")
        .withColumn("transaction_type", transaction_type)
    )
    principal = F.col("loan_amount")
    term_months = F.col("loan_term_months")
    scaled_principal = principal * rng.figure("percent of the instalment")
    amounts_by_type = {
        "Disbursement": principal,
        "Repayment": rounded_ratio(scaled_principal, term_months * 100, 2),
        "Interest": rounded_ratio(scaled_principal * MONTHLY_INTEREST_RATE, 100, 2),
        "Fee": rng.figure("fee"),
        "Late Fee": rng.figure("late fee"),
    }
    term_days = F.datediff(F.add_months("decision_date", term_months), "decision_date")
    day_offset = F.when(
        ~is_disbursement & (term_months > 0), rng.between("day", 1, term_days)
    ).otherwise(0)
    transaction_date = F.date_add("decision_date", day_offset)
    return _select_schema_columns(
        transactions_df,
        "raw_transactions",
        transaction_id=format_id("TXN-", 7, row_number),
        loan_id=F.col("application_id"),
        transaction_date=transaction_date,
        amount=translate(F.col("transaction_type"), amounts_by_type),
        status=F.when(is_disbursement, "Completed").otherwise(
            rng.category("status", TRANSACTION_STATUS_WEIGHTS)
        ),
        payment_method=rng.category("method", PAYMENT_METHOD_WEIGHTS),
        created_at=transaction_date,
    )


def generate_assessments(
    raw_applications_df: DataFrame, profiles_df: DataFrame, seed: int
) -> DataFrame:
    """Generate one assessment per application, with a credit score based on the applicant's industry.

    Expects one profile per customer. Unknown applicants or industries use the riskiest score range.
    """
    rng = RandomColumnGenerator(seed, VALUE_RANGES)
    loan_amount = F.col("loan_amount")
    application_columns = (
        "application_id",
        "customer_id",
        "application_date",
        "loan_amount",
    )
    numbered_df = _add_row_number(raw_applications_df.select(*application_columns), "n")
    min_score, max_score = (
        translate(
            F.col("industry"), dict(zip(CREDIT_SCORE_RANGES, bounds)), min(bounds)
        )
        for bounds in zip(*CREDIT_SCORE_RANGES.values())
    )
    scored_df = gold.join_customer_columns(
        numbered_df, profiles_df, "industry", "annual_revenue"
    ).withColumn("credit_score", rng.between("credit_score", min_score, max_score))
    debt_cents = loan_amount * rng.figure("debt in percent of the amount")
    debt_ratio = rounded_ratio(debt_cents, F.col("annual_revenue") * 100, 2)
    assessment_date = F.date_add(
        "application_date", rng.figure("days until assessment")
    )
    collateral_cents = loan_amount * rng.figure("collateral in percent of the amount")
    return _select_schema_columns(
        scored_df,
        "raw_risk_assessments",
        assessment_id=format_id("RISK-", 6, F.col("n")),
        assessment_date=assessment_date,
        risk_tier=silver.risk_tier_from_score(F.col("credit_score")),
        debt_service_ratio=F.when(
            debt_ratio >= 0, F.least(debt_ratio, F.lit(MAX_DEBT_SERVICE_RATIO))
        ),
        collateral_value=rounded_ratio(collateral_cents, 100, 2),
        assessor_id=format_id("ASR-", 3, rng.figure("assessor")),
        model_version=assign_band(
            F.col("application_date"), MODEL_RETIREMENT_DATES, CURRENT_MODEL
        ),
        created_at=assessment_date,
    )


def _add_row_number(df: DataFrame, column_name: str) -> DataFrame:
    """Add a row number ordered by all columns, breaking ties between duplicates by scan order."""
    indexed_df = df.withColumn("copy", F.monotonically_increasing_id())
    return with_row_number(indexed_df, indexed_df.columns, column_name).drop("copy")


def _select_schema_columns(
    df: DataFrame, table_name: str, **overrides: Column
) -> DataFrame:
    """Select and cast the table's schema columns, taking each from `overrides` or else `df`."""
    return df.select(
        *(
            overrides.get(field.name, F.col(field.name))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in SCHEMAS[table_name]
        )
    )
