"""Customer risk model: predicts a borrower's risk category from its profile and exposure.

The categories are ordinal, so the model chains two binary outcomes: P(above low risk) and
P(high risk | above low risk). Payment columns define the label and are excluded to avoid leakage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.bands import first_match
from lendspark.ml.encoding import BINS, Encoding
from lendspark.ml.forests import ProbabilityForests
from lendspark.ml.splits import validation_condition
from lendspark.operators.evaluation import compute_class_metrics

LABEL = "customer_risk_category"
NUMERIC_FEATURES = (
    "annual_revenue",
    "employees",
    "years_in_business",
    "total_loans",
    "total_exposure",
    "avg_credit_score",
    "avg_interest_rate",
)
CATEGORICAL_FEATURES = ("industry", "state", "revenue_band", "employee_band")

# Maps each risk category to its probability column.
PROBABILITY_COLUMNS = {
    "Low Risk": "p_low",
    "Medium Risk": "p_medium",
    "High Risk": "p_high",
}


def fit(borrowers: DataFrame, bins: int = BINS) -> ProbabilityForests:
    """Tune and fit the model."""
    is_above_low = F.col(LABEL) != "Low Risk"
    is_high = F.col(LABEL) == "High Risk"
    risk_target = (is_above_low.cast("int") + is_high.cast("int")) / 2
    return ProbabilityForests.fit(
        borrowers,
        Encoding.learn(
            borrowers, NUMERIC_FEATURES, CATEGORICAL_FEATURES, risk_target, bins
        ),
        {"beyond_low": is_above_low, "then_high": F.when(is_above_low, is_high)},
        validation_condition("customer_id"),
    )


def predict(model: ProbabilityForests, borrowers: DataFrame) -> DataFrame:
    """Add each category's probability, and the most likely category as `predicted_category`."""
    p_above_low = F.col("beyond_low")
    p_high_given_above_low = F.col("then_high")
    scored_df = model.with_probabilities(borrowers).select(
        *borrowers.columns,
        (1 - p_above_low).alias("p_low"),
        (p_above_low * (1 - p_high_given_above_low)).alias("p_medium"),
        (p_above_low * p_high_given_above_low).alias("p_high"),
    )
    max_probability = F.greatest(*PROBABILITY_COLUMNS.values())
    predicted_category = first_match(
        (F.col(column) == max_probability, category)
        for category, column in PROBABILITY_COLUMNS.items()
    )
    return scored_df.withColumn("predicted_category", predicted_category)


def compute_holdout_metrics(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and per-category precision and recall on the holdout set."""
    holdout_df = predictions.where("is_holdout")
    metrics = compute_class_metrics(
        holdout_df, LABEL, F.col("predicted_category"), PROBABILITY_COLUMNS
    )
    return metrics.withColumnRenamed("row_count", "holdout_customers")
