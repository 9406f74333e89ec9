"""Tests that the scorecard converges to its unique optimum regardless of input layout."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendspark.ml import scorecard
from lendspark.ml.scorecard import Scorecard, Term
from lendspark.operators.defaults import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lendspark.plans.default_risk import default_scorecard, default_training_set
from lendspark.sources.scratch import stage
from lendspark.sources.store import MODELS, REPORTS, Store
from tests.support import collect_by_key, run_report_sql, collect_records


def score_with_gradient_descent(loans_pdf):
    numeric_pdf = loans_pdf[list(NUMERIC_FEATURES)].astype(float)
    standardised_pdf = (
        (numeric_pdf - numeric_pdf.mean()) / numeric_pdf.std(ddof=0)
    ).fillna(0)
    features = np.hstack(
        [standardised_pdf, pd.get_dummies(loans_pdf[list(CATEGORICAL_FEATURES)])]
    )
    labels = loans_pdf.is_default.to_numpy()
    weights = np.zeros(features.shape[1])
    intercept = 0.0
    for _ in range(6_000):
        probabilities = 1 / (1 + np.exp(-intercept - features @ weights))
        weights -= features.T @ (probabilities - labels) / len(labels) + 0.01 * weights
        intercept -= (probabilities - labels).mean()
    return (
        loans_pdf.assign(chance=probabilities)
        .groupby("application_id")
        .chance.max()
        .to_dict()
    )


@pytest.fixture(scope="module")
def loans(spark, awkward):
    return default_training_set(spark, awkward)


@pytest.mark.parametrize("book", ["sample", "awkward"])
def test_probabilities_match_gradient_descent_reference(request, spark, store, book):
    source = request.getfixturevalue(book)

    scores_df = default_scorecard(spark, source, store).select(
        "application_id", "default_probability"
    )

    training_pdf = pd.DataFrame(run_report_sql("default_training_set", source))
    assert dict(scores_df.collect()) == pytest.approx(
        score_with_gradient_descent(training_pdf), abs=1e-8
    )
    (fit_summary,) = collect_records(
        Store(spark, store).table(REPORTS, "scorecard_fit").read()
    )
    assert fit_summary["converged"] and fit_summary["passes"] <= 8
    weights_df = Store(spark, store).table(MODELS, "scorecard").read()
    credit_score_row = collect_by_key(weights_df.where(F.isnull("value")), "feature")[
        "credit_score"
    ]
    assert credit_score_row["mean"] == pytest.approx(training_pdf.credit_score.mean())
    assert credit_score_row["deviation"] == pytest.approx(
        training_pdf.credit_score.std(ddof=0)
    )


def test_duplicating_training_set_does_not_change_weights(loans):
    doubled_model = Scorecard.fit(loans.union(loans).repartition(3))

    assert doubled_model.weights == pytest.approx(
        Scorecard.fit(loans).weights, abs=1e-10
    )


def test_constant_and_all_null_features_get_zero_weight(loans):
    constant_features = {
        "interest_rate": F.lit(0.1),
        "loan_amount": F.lit(None).cast("double"),
        "loan_product": F.lit(None).cast("string"),
    }

    model = Scorecard.fit(loans.repartition(3).withColumns(constant_features))

    assert model.converged
    assert (
        model.weights[Term("interest_rate")] == model.weights[Term("loan_amount")] == 0
    )


def test_fit_converges_on_linearly_separable_data(loans):
    separable_df = loans.withColumn(
        "is_default", (F.col("credit_score") < 550).cast("int")
    )

    assert Scorecard.fit(separable_df).converged


def test_single_class_training_set_produces_no_scores(loans):
    non_default_df = loans.where("is_default = 0")

    model = Scorecard.fit(non_default_df)

    assert not model.converged and model.score_applications(non_default_df).count() == 0


@pytest.mark.parametrize("coupled_terms", [scorecard.COUPLED_TERMS, 40])
def test_fit_matches_reference_with_high_cardinality_features(
    loans, monkeypatch, coupled_terms
):
    monkeypatch.setattr(scorecard, "COUPLED_TERMS", coupled_terms)
    replicated_df = loans.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), 4_000 // loans.count()))
    )
    category_exprs = {
        name: F.pmod(F.xxhash64(F.lit(name), F.monotonically_increasing_id()), 70).cast(
            "string"
        )
        for name in CATEGORICAL_FEATURES
    }
    training_df = stage(replicated_df.withColumns(category_exprs))

    model = Scorecard.fit(training_df)

    assert (
        model.converged
        and training_df.select(*category_exprs).distinct().count() > 2_000
    )
    scores = dict(model.score_applications(training_df).drop("is_default").collect())
    assert scores == pytest.approx(
        score_with_gradient_descent(pd.DataFrame(collect_records(training_df))),
        abs=1e-7,
    )
