"""Loan default model: predicts the probability of a late fee from features known at approval."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import clamp
from lendspark.ml.encoding import BINS, Encoding
from lendspark.ml.forests import CANDIDATE_DEPTHS, ProbabilityForests
from lendspark.ml.splits import validation_condition
from lendspark.operators import defaults
from lendspark.operators.relational import create_literal_df

# A loan is flagged when its probability of default exceeds this threshold.
FLAG_THRESHOLD = 0.5

# Clamp probabilities away from 0 and 1: no outcome is certain, even if a small sample suggests so.
PROBABILITY_FLOOR = 0.0001

_OUTCOME = "default_probability"


def fit(
    training_set: DataFrame,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    default_weight: int = 1,
    bins: int = BINS,
) -> ProbabilityForests:
    """Tune and fit the model. A `default_weight` above 1 trades precision for recall."""
    is_default = F.col("is_default") == 1
    features = defaults.NUMERIC_FEATURES, defaults.CATEGORICAL_FEATURES
    return ProbabilityForests.fit(
        training_set,
        Encoding.learn(training_set, *features, is_default, bins),
        {_OUTCOME: is_default},
        validation_condition("application_id"),
        depths,
        weight=F.when(is_default, default_weight).otherwise(1),
    )


def predict(model: ProbabilityForests, loans: DataFrame) -> DataFrame:
    """Add `default_probability` and `predicted_class`, which is '1' for a flagged loan."""
    probability = clamp(F.col(_OUTCOME), PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
    return (
        model.with_probabilities(loans)
        .withColumn(_OUTCOME, probability)
        .withColumn(
            "predicted_class",
            F.when(F.col(_OUTCOME) > FLAG_THRESHOLD, "1").otherwise("0"),
        )
    )


def screen_applications(
    model: ProbabilityForests, applications: DataFrame
) -> DataFrame:
    """Score new applications. Those that are flagged or cannot be scored need manual review."""
    is_scored = defaults.has_risk_assessment()
    return predict(model, applications).select(
        "application_id",
        *defaults.FEATURES,
        is_scored.alias("is_scored"),
        F.when(is_scored, F.col(_OUTCOME)).alias(_OUTCOME),
        (~is_scored | (F.col("predicted_class") == "1")).alias("needs_review"),
    )


def feature_importance(spark: SparkSession, model: ProbabilityForests) -> DataFrame:
    """Return the features ranked by descending importance."""
    ranked = sorted(
        model.importances(_OUTCOME).items(), key=lambda item: (-item[1], item[0])
    )
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_literal_df(
        spark, rows, "feature string, importance double, importance_rank int"
    )
