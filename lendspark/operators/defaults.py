"""Training data and prediction reports for the loan default models.

A loan is labelled as defaulted once it has incurred a late fee.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import coalesce_zero, rounded_percent
from lendspark.operators import gold, silver
from lendspark.operators.evaluation import QUALITY_COLUMNS, compute_binary_metrics
from lendspark.operators.relational import (
    ascending,
    create_literal_df,
    lookup_join,
    over_global_window,
    union_by_name,
    get_top_rows,
)

# Features are limited to values known at approval time, which avoids target leakage.
NUMERIC_FEATURES = ("loan_amount", "loan_term_months", "interest_rate", "credit_score")
CATEGORICAL_FEATURES = ("risk_tier", "loan_product")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
TRAINING_COLUMNS = ("application_id", *FEATURES, "is_default")

MIN_TRAINING_ROWS = 100
MIN_CLASS_ROWS = 10

# Probabilities that are equal after rounding to this many decimals count as ties in ROC AUC.
AUC_DECIMALS = 6

TOP_RISKS = 20


def has_risk_assessment() -> Column:
    """Return whether an application has the credit score and risk tier that the models require."""
    return F.isnotnull("credit_score") & F.isnotnull("risk_tier")


def labelled_loans(
    applications: DataFrame, transactions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return `TRAINING_COLUMNS` for all approved loans with a risk assessment.

    `extra_columns` may include other application columns or `first_late_fee_date`.
    """
    late_fees = gold.get_first_late_fees(transactions).withColumn(
        "is_default", F.lit(1)
    )
    loans = silver.filter_approved(applications).where(has_risk_assessment())
    labelled_loans = lookup_join(loans, late_fees, "application_id").fillna(
        {"is_default": 0}
    )
    return labelled_loans.select(*TRAINING_COLUMNS, *extra_columns)


def check_training_readiness(training_set: DataFrame) -> DataFrame:
    """Report the class distribution and check the minimum total and per-class row counts."""
    total = F.count("*")
    class_counts = [F.count_if(F.col("is_default") == label) for label in (0, 1)]
    class_structs = (
        F.struct(
            F.lit(label).alias("is_default"),
            count.alias("class_count"),
            rounded_percent(count, total).alias("class_pct"),
        )
        for label, count in enumerate(class_counts)
    )
    checks = training_set.agg(
        F.array(*class_structs).alias("classes"),
        total.alias("total_rows"),
        F.when(total >= MIN_TRAINING_ROWS, "PASS - sufficient data")
        .otherwise("WARNING - very small dataset")
        .alias("data_check"),
        F.when(
            F.least(*class_counts) >= MIN_CLASS_ROWS, "PASS - both classes represented"
        )
        .otherwise("WARNING - severe class imbalance")
        .alias("balance_check"),
    )
    return checks.select(
        F.inline("classes"), "total_rows", "data_check", "balance_check"
    )


def get_loans_labelled_as_of(loans: DataFrame, as_of_date: date) -> DataFrame:
    """Return loans decided before `as_of_date`, labelled using only late fees before that date."""
    had_defaulted = (F.col("first_late_fee_date") < as_of_date).eqNullSafe(True)
    decided_loans = loans.where(F.col("decision_date") < as_of_date)
    return decided_loans.withColumn("is_default", had_defaulted.cast("int"))


def filter_by_decision_month(loans: DataFrame, month_start: date) -> DataFrame:
    """Return loans decided in the month beginning on `month_start`, adding it as `model_month`."""
    loans_with_month = loans.withColumn(
        "model_month", F.trunc("decision_date", "month")
    )
    return loans_with_month.where(F.col("model_month") == month_start)


def build_retraining_schedule(
    loans: DataFrame, month_count: int, end_date: date | None = None
) -> DataFrame:
    """Return the latest months with decisions, with the loan and default counts known before each.

    Counts match `get_loans_labelled_as_of`: a default is known once both the decision and the
    first late fee have occurred.
    """
    decision_date = F.col("decision_date")
    first_fee_date = F.col("first_late_fee_date")
    event_dates = loans.where(decision_date.isNotNull()).select(
        decision_date.alias("training_rows"),
        F.when(
            first_fee_date.isNotNull(), F.greatest(decision_date, first_fee_date)
        ).alias("training_defaults"),
    )
    monthly_counts = (
        event_dates.unpivot([], event_dates.columns, "fact", "day")
        .where(F.isnotnull("day"))
        .groupBy(F.trunc("day", "month").alias("model_month"))
        .agg(
            *(
                F.count_if(F.col("fact") == name).alias(f"new_{name}")
                for name in event_dates.columns
            )
        )
    )
    prior_months_window = Window.orderBy("model_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_counts = {
        name: coalesce_zero(F.sum(f"new_{name}").over(prior_months_window))
        for name in event_dates.columns
    }
    return (
        monthly_counts.withColumns(cumulative_counts)
        .where(
            (F.col("new_training_rows") > 0)
            & (F.col("model_month") <= (end_date or date.max))
        )
        .select("model_month", *cumulative_counts)
        .orderBy(F.desc("model_month"))
        .limit(month_count)
    )


def compute_holdout_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row of classification metrics for the holdout set."""
    return compute_binary_metrics(
        predictions.where("is_holdout"),
        actual=F.col("is_default") == 1,
        predicted=_is_flagged(),
        score=F.round("default_probability", AUC_DECIMALS),
    )


def evaluate_credit_score_baseline(loans: DataFrame, threshold: int) -> DataFrame:
    """Evaluate a credit score below `threshold` as a predictor of default, per `model_version`."""
    score = F.col("credit_score")
    metrics = compute_binary_metrics(
        loans,
        F.col("is_default") == 1,
        score < threshold,
        -score.cast("bigint"),
        ["model_version"],
    )
    default_count = F.col("tp") + F.col("fn")
    return metrics.select(
        "model_version",
        (default_count + F.col("fp") + F.col("tn")).alias("loan_count"),
        default_count.alias("default_count"),
        *QUALITY_COLUMNS,
    )


def get_highest_risk_loans(predictions: DataFrame, limit: int) -> DataFrame:
    """Return the top loans by displayed default probability (a percentage rounded to 1 decimal)."""
    probability_pct = F.round(F.col("default_probability") * 100, 1)
    sort_order = [
        F.desc("default_probability_pct"),
        *ascending(
            "application_id", "credit_score", "risk_tier", "loan_product", "loan_amount"
        ),
        F.desc("default_probability"),
    ]
    return get_top_rows(
        predictions.withColumn("default_probability_pct", probability_pct),
        sort_order,
        limit,
    ).select(
        "row_no",
        "application_id",
        "loan_product",
        "loan_amount",
        "risk_tier",
        "credit_score",
        "predicted_class",
        "default_probability_pct",
    )


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """Count scored and flagged loans per product, with a total row even for empty input."""
    counts = predictions.rollup("loan_product").agg(
        (F.grouping("loan_product") == 1).alias("is_total"),
        F.count("*").alias("scored"),
        F.count_if(_is_flagged()).alias("flagged"),
    )
    empty_total = create_literal_df(
        predictions.sparkSession,
        [(True, 0, 0)],
        "is_total boolean, scored bigint, flagged bigint",
    )
    return (
        union_by_name([counts, empty_total])
        .groupBy("is_total", "loan_product")
        .agg(
            F.sum("scored").alias("scored_loans"),
            F.sum("flagged").alias("predicted_defaults"),
            rounded_percent(F.sum("flagged"), F.sum("scored")).alias("default_pct"),
        )
    )


def compute_prediction_drift(predictions: DataFrame) -> DataFrame:
    """Return predicted and observed default rates and drift per application month.

    `drift` is the month's mean predicted probability minus the overall mean.
    """
    loan_count = F.col("scored_loans")
    probability = F.col("avg_probability")
    overall_mean = over_global_window(
        F.sum(probability * loan_count)
    ) / over_global_window(F.sum(loan_count))
    return (
        predictions.groupBy("application_month")
        .agg(
            F.count("*").alias("scored_loans"),
            F.avg("is_default").alias("default_rate"),
            F.avg("default_probability").alias("avg_probability"),
            (F.count_if(_is_flagged()) / F.count("*")).alias("flagged_rate"),
        )
        .withColumn("drift", probability - overall_mean)
    )


def _is_flagged() -> Column:
    return F.col("predicted_class") == "1"
