"""Training, scoring and monitoring for the loan default models.

The prediction reports read the output that `loan_default_classifier` wrote to the store. If it has
not run against that store yet, they train the model first.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.concurrency import run_concurrently, map_concurrently
from lendspark.ml import default_model
from lendspark.ml.forests import ProbabilityForests
from lendspark.ml.scorecard import Scorecard
from lendspark.ml.splits import holdout_condition
from lendspark.operators import defaults, silver
from lendspark.operators.relational import (
    create_literal_df,
    create_empty_df,
    union_by_name,
)
from lendspark.plans.book import LoanBook
from lendspark.sources.scratch import stage
from lendspark.sources.store import ML, MODELS, Store
from lendspark.sources.tables import Table

MODEL_NAME = "loan_default"

# The monthly models use a fixed tree depth, so they differ only in their training data.
MONTHLY_DEPTH = 5

_MONTHLY_SCORES_SCHEMA = (
    "model_month date, application_id string, default_probability double"
)


def default_training_set(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write the training set: each loan's features at approval and its late-payment label."""
    return (
        Store(spark, store)
        .table(ML, "default_training_set")
        .replace(_load_labelled_loans(spark, source))
    )


def training_readiness(spark: SparkSession, source: str) -> DataFrame:
    """Check whether there are enough loans, overall and per class, to train the default model."""
    return defaults.check_training_readiness(_load_labelled_loans(spark, source))


def credit_score_evaluation(
    spark: SparkSession, source: str, cut_off: int = silver.TIER_MIN_SCORES["Medium"]
) -> DataFrame:
    """Evaluate each credit score version as a baseline predictor of default."""
    return defaults.evaluate_credit_score_baseline(
        _load_labelled_loans(spark, source, "model_version"), cut_off
    )


def loan_default_classifier(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    model_name: str = MODEL_NAME,
    default_weight: int = 1,
) -> DataFrame:
    """Train, evaluate and save the default model, and write predictions for all approved loans.

    About 20% of loans form the holdout set. Training data warnings are published but do not fail
    the job. A `default_weight` above 1 makes the model flag more loans.
    """
    target = Store(spark, store)
    loans = stage(_load_labelled_loans(spark, source, "application_month"))
    training_set = loans.select(*defaults.TRAINING_COLUMNS)
    _, _, (model, predictions) = run_concurrently(
        spark,
        lambda: target.table(ML, "default_training_set").replace(training_set),
        lambda: target.deliver(
            training_readiness=defaults.check_training_readiness(training_set)
        ),
        lambda: _train_and_score(loans, target, model_name, default_weight),
    )
    target.deliver(
        classifier_metrics=defaults.compute_holdout_metrics(predictions),
        feature_importance=default_model.feature_importance(spark, model),
        top_default_risks=defaults.get_highest_risk_loans(
            predictions, defaults.TOP_RISKS
        ),
        prediction_summary=defaults.prediction_summary(predictions),
    )
    return predictions.drop("application_month")


def classifier_metrics(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Return the default model's evaluation metrics on the holdout set."""
    return defaults.compute_holdout_metrics(
        _predictions(spark, source, store, model_name)
    )


def feature_importance(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Return the default model's feature importances."""
    target = Store(spark, store)
    train_if_missing(spark, source, target, model_name)
    model = ProbabilityForests.load(target.model(model_name))
    return default_model.feature_importance(spark, model)


def top_default_risks(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    model_name: str = MODEL_NAME,
    count: int = defaults.TOP_RISKS,
) -> DataFrame:
    """Return the approved loans with the highest predicted default risk."""
    return defaults.get_highest_risk_loans(
        _predictions(spark, source, store, model_name), count
    )


def prediction_summary(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Count the loans flagged by the default model, per product and overall."""
    return defaults.prediction_summary(_predictions(spark, source, store, model_name))


def prediction_drift(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Measure drift in the default model's scores over time to show if it needs retraining."""
    return defaults.compute_prediction_drift(
        _predictions(spark, source, store, model_name)
    )


def default_scorecard(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    model_name: str = "scorecard",
) -> DataFrame:
    """Fit a logistic scorecard that credit officers can check by hand, and score each loan with it.

    The weights are stored as a table, and the `scorecard_fit` report records convergence.
    """
    target = Store(spark, store)
    loans = stage(_load_labelled_loans(spark, source))
    scorecard = Scorecard.fit(loans)
    run_concurrently(
        spark,
        lambda: target.table(MODELS, model_name).replace(scorecard.weight_table(spark)),
        lambda: target.deliver(scorecard_fit=scorecard.fit_report(spark)),
    )
    return scorecard.score_applications(loans)


def default_model_monthly_retrain(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    model_name: str = MODEL_NAME,
    months: int = 3,
    through: date | None = None,
) -> DataFrame:
    """Retrain on point-in-time labels for each recent month, and score that month's new loans.

    If `through` is given, the range ends with the month containing it. Models are saved and scores
    are upserted per month, so rerunning one month does not affect the others.
    """
    target = Store(spark, store)
    loans = stage(
        _load_labelled_loans(spark, source, "decision_date", "first_late_fee_date")
    )
    schedule = defaults.build_retraining_schedule(loans, months, through)
    schedule_rows = schedule.collect()

    def retrain_and_score(
        month: date, training_rows: int, training_defaults: int
    ) -> DataFrame:
        new_loans = defaults.filter_by_decision_month(loans, month)
        if not 0 < training_defaults < training_rows:
            return new_loans
        model = default_model.fit(
            defaults.get_loans_labelled_as_of(loans, month), depths=[MONTHLY_DEPTH]
        )
        model.save(target.model(f"{model_name}_{month:%Y_%m}"))
        return default_model.predict(model, new_loans)

    monthly_scores = map_concurrently(
        spark, lambda row: retrain_and_score(*row), schedule_rows
    )
    empty_scores = create_empty_df(spark, _MONTHLY_SCORES_SCHEMA)
    scores_table = target.table(ML, f"{model_name}_monthly_scores")
    scores_table.upsert(
        union_by_name([empty_scores, *monthly_scores]).select(empty_scores.columns),
        ["model_month"],
    )

    by_month = scores_table.read().groupBy("model_month")
    monthly_summary = by_month.agg(
        F.count("*").alias("scored_loans"),
        F.avg("default_probability").alias("avg_probability"),
    )
    return create_literal_df(spark, schedule_rows, schedule.schema).join(
        monthly_summary, "model_month"
    )


def train_if_missing(spark: SparkSession, source: str, store: Store, name: str) -> None:
    """Train and save the default model if the store has no model with this name."""
    if store.model(name).current() is None:
        _train_and_score(
            stage(_load_labelled_loans(spark, source, "application_month")), store, name
        )


def _load_labelled_loans(spark: SparkSession, source: str, *extra: str) -> DataFrame:
    book = LoanBook(spark, source)
    return defaults.labelled_loans(book.applications(), book.transactions(), *extra)


def _train_and_score(
    loans: DataFrame, store: Store, name: str, default_weight: int = 1
) -> tuple[ProbabilityForests, DataFrame]:
    """Train a model and score the loans, writing predictions first so a saved model has them."""
    loans = loans.withColumn("is_holdout", holdout_condition(loans, "application_id"))
    model = default_model.fit(
        loans.where(~F.col("is_holdout")), default_weight=default_weight
    )
    predictions = _predictions_table(store, name).replace(
        default_model.predict(model, loans)
    )
    model.save(store.model(name))
    return model, predictions


def _predictions(
    spark: SparkSession, source: str, store: str | None, name: str
) -> DataFrame:
    target = Store(spark, store)
    train_if_missing(spark, source, target, name)
    return _predictions_table(target, name).read()


def _predictions_table(store: Store, model_name: str) -> Table:
    return store.table(ML, f"{model_name}_predictions")
