"""Logistic regression scorecard: a loan default model with interpretable weights.

Its terms are an intercept, the standardised numeric features, and an indicator for each tier and
product. Rare indicators make the problem so ill-conditioned that MLlib's solver needs over a
hundred passes. Newton's method needs about six, each a single aggregation that returns a few
sums per term.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.concurrency import run_concurrently
from lendspark.functions.arithmetic import coalesce_zero
from lendspark.operators.defaults import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lendspark.operators.relational import create_literal_df
from lendspark.sources.scratch import stage

# Coefficient of the L2 penalty added to the mean log loss. The intercept is not penalised.
WEIGHT_PENALTY = 0.005

CONVERGENCE_TOLERANCE = 1e-8
MAX_ITERATIONS = 100

# Number of most frequent terms that use the full Hessian. Rarer terms are dominated by the penalty,
# so they use a diagonal approximation. This affects the convergence path but not the optimum.
COUPLED_TERMS = 512


class Term(NamedTuple):
    """A model term: a numeric input, or a category indicator when `value` is set."""

    feature: str
    value: str | None = None


class FeatureScale(NamedTuple):
    """The mean and standard deviation used to standardise a numeric feature."""

    mean: float | None = None
    deviation: float | None = None


_INTERCEPT = Term("intercept")
_NUMERIC_TERMS = (_INTERCEPT, *map(Term, NUMERIC_FEATURES))


@dataclass(frozen=True)
class Scorecard:
    """A fitted scorecard. `weights` is empty unless the training set contained both classes."""

    scales: Mapping[str, FeatureScale]
    weights: Mapping[Term, float]
    passes: int = 0
    converged: bool = False

    @classmethod
    def fit(cls, training_set: DataFrame) -> "Scorecard":
        """Fit the weights on all rows using Newton's method with step halving."""
        scales, terms, has_both_classes = _profile_training_set(training_set)
        if not has_both_classes:
            return cls(scales, {})

        encoded_df = stage(_encode_features(training_set, scales, terms))
        weights = np.zeros(len(terms))
        step = np.zeros(len(terms))
        best_loss, passes, converged = np.inf, 0, False
        while not converged and passes < MAX_ITERATIONS:
            loss, next_step = _loss_and_newton_step(encoded_df, weights + step)
            passes += 1
            if loss > best_loss and not np.isclose(loss, best_loss, rtol=1e-10, atol=0):
                step /= 2
                continue
            weights = weights + step
            best_loss = loss
            step = next_step
            converged = bool(np.abs(step).max() < CONVERGENCE_TOLERANCE)
        return cls(
            scales, dict(zip(terms, (weights + step).tolist())), passes, converged
        )

    def score_applications(self, loans: DataFrame) -> DataFrame:
        """Return each application's highest default probability across its assessments."""
        log_odds = _log_odds(np.array(list(self.weights.values())))
        return (
            _encode_features(loans, self.scales, list(self.weights))
            .where(F.isnotnull("application_id") & bool(self.weights))
            .groupBy("application_id", "is_default")
            .agg(_logistic(F.max(log_odds)).alias("default_probability"))
        )

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return each term's log-odds weight, plus mean and standard deviation if it is numeric."""
        rows = [
            (*term, weight, *self.scales.get(term.feature, FeatureScale()))
            for term, weight in self.weights.items()
        ]
        schema = (
            "feature string, value string, weight double, mean double, deviation double"
        )
        return create_literal_df(spark, rows, schema)

    def fit_report(self, spark: SparkSession) -> DataFrame:
        """Return a single row with the convergence status and the number of training passes."""
        return create_literal_df(
            spark, [(self.converged, self.passes)], "converged boolean, passes int"
        )


def _profile_training_set(
    training_set: DataFrame,
) -> tuple[dict[str, FeatureScale], list[Term], bool]:
    """Return the feature scales, the model terms, and whether both classes are present."""

    def mean_and_stddev(name: str) -> Column:
        value = F.col(name).cast("double")
        # The standard deviation of a constant column must be exactly 0, with no rounding error.
        stddev = F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0)
        return F.struct(F.avg(value), stddev)

    stats_df = training_set.agg(
        F.min("is_default") < F.max("is_default"),
        *map(mean_and_stddev, NUMERIC_FEATURES),
    )
    categories_df = training_set.unpivot(
        [], CATEGORICAL_FEATURES, *Term._fields
    ).dropna()
    (has_both_classes, *scales), counts = run_concurrently(
        training_set.sparkSession,
        stats_df.first,
        categories_df.groupBy(*Term._fields).count().collect,
    )
    sorted_counts = sorted(counts, key=lambda row: (-row["count"], row))
    indicators = [Term(row.feature, row.value) for row in sorted_counts]
    return (
        {name: FeatureScale(*scale) for name, scale in zip(NUMERIC_FEATURES, scales)},
        [*_NUMERIC_TERMS, *indicators],
        bool(has_both_classes),
    )


def _encode_features(
    loans: DataFrame, scales: Mapping[str, FeatureScale], terms: list[Term]
) -> DataFrame:
    """Standardise and mean-impute numeric features, and map categories to their term indices."""
    scaled_cols = {
        name: coalesce_zero(
            F.try_divide(F.col(name).cast("double") - mean, F.lit(stddev))
        )
        for name, (mean, stddev) in scales.items()
    }
    for name in CATEGORICAL_FEATURES:
        term_indices = [
            (term.value, i) for i, term in enumerate(terms) if term.feature == name
        ]
        lookup_df = create_literal_df(
            loans.sparkSession, term_indices, f"{name} string, place int"
        )
        loans = (
            loans.join(lookup_df, name, "left")
            .drop(name)
            .withColumnRenamed("place", name)
        )
    return loans.withColumns({_INTERCEPT.feature: F.lit(1.0), **scaled_cols})


def _loss_and_newton_step(
    encoded_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the penalised mean log loss and the Newton step at `weights`."""
    num_numeric = len(_NUMERIC_TERMS)
    num_coupled = min(len(weights), COUPLED_TERMS)
    gradient = np.zeros(len(weights))
    curvature = np.zeros(len(weights))
    hessian = np.zeros((num_coupled, num_coupled))
    for indices, loan_count, loss, grad_sums, hess_sums in _term_sums(
        encoded_df, weights
    ).collect():
        # An active indicator equals 1, like the intercept, so it reuses its group's intercept sums.
        if not indices:
            total_loans, mean_loss, gradient[:num_numeric] = (
                loan_count,
                loss / loan_count,
                grad_sums,
            )
            hessian[:num_numeric, :num_numeric] = np.reshape(
                hess_sums, (num_numeric, num_numeric)
            )
        elif len(indices) == 2:
            hessian[indices, indices[::-1]] = hess_sums[0]
        else:
            gradient[indices], curvature[indices] = grad_sums[0], hess_sums[0]
            if indices[0] < num_coupled:
                hessian[indices[0], :num_numeric] = hessian[
                    :num_numeric, indices[0]
                ] = hess_sums[:num_numeric]

    penalties = WEIGHT_PENALTY * (np.arange(len(weights)) > 0)
    gradient = gradient / total_loans + 2 * penalties * weights
    curvature = curvature / total_loans + 2 * penalties
    coupled_delta = np.linalg.solve(
        hessian / total_loans + np.diag(curvature[:num_coupled]), gradient[:num_coupled]
    )
    step = -np.concatenate(
        [coupled_delta, gradient[num_coupled:] / curvature[num_coupled:]]
    )
    return mean_loss + penalties @ weights**2, step


def _term_sums(encoded_df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Aggregate count, loss, gradient and Hessian overall, per indicator and per coupled pair."""
    inputs = [F.col(term.feature) for term in _NUMERIC_TERMS]
    log_odds = F.col("log_odds")
    label = F.col("is_default")
    residual = F.col("residual")
    variance = F.col("variance")
    grad_cols = [residual * x for x in inputs]
    hess_cols = [variance * (x * y) for x in inputs for y in inputs]
    summands = [
        F.lit(1.0),
        _softplus(log_odds) - label * log_odds,
        *grad_cols,
        *hess_cols,
    ]
    segments = (
        encoded_df.withColumn("log_odds", _log_odds(weights))
        .withColumns(
            {
                "residual": _logistic(log_odds) - label,
                "variance": _logistic(log_odds) * _logistic(-log_odds),
            }
        )
        .groupBy(*CATEGORICAL_FEATURES)
        .agg(F.array(*map(F.sum, summands)).alias("sums"))
    )
    index_cols = [F.col(name) for name in CATEGORICAL_FEATURES]
    singletons = [F.when(index.isNotNull(), F.array(index)) for index in index_cols]
    pairs = [
        F.when((a < COUPLED_TERMS) & (b < COUPLED_TERMS), F.array(a, b))
        for a, b in combinations(index_cols, 2)
    ]
    term_sets = F.explode(F.array_compact(F.array(F.array(), *singletons, *pairs)))
    loan_count, loss, *sums = (F.sum(F.col("sums")[i]) for i in range(len(summands)))
    grouped = segments.withColumn("terms", term_sets).groupBy("terms")
    return grouped.agg(
        loan_count,
        loss,
        F.array(*sums[: len(grad_cols)]),
        F.array(*sums[len(grad_cols) :]),
    )


def _log_odds(weights: np.ndarray) -> Column:
    # Pass the weights as JSON to build a constant array of any size in a single call.
    weight_array = F.from_json(F.lit(json.dumps(weights.tolist())), "array<double>")
    numeric_terms = (
        F.col(term.feature) * F.get(weight_array, i)
        for i, term in enumerate(_NUMERIC_TERMS)
    )
    return sum(numeric_terms) + sum(
        coalesce_zero(F.get(weight_array, name)) for name in CATEGORICAL_FEATURES
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _softplus(value: Column) -> Column:
    """Compute log(1 + exp(value)) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
