"""Predict a borrower's risk category before payment history is available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.concurrency import run_concurrently
from lendspark.ml import customer_model
from lendspark.ml.splits import holdout_condition
from lendspark.operators.gold import is_borrower
from lendspark.plans.book import LoanBook
from lendspark.sources.store import ML, Store

MODEL_NAME = "customer_risk"


def customer_risk_model(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Train and save the customer risk model, and write its predictions for all borrowers.

    About 20% of borrowers form the holdout set, which `customer_risk_metrics` evaluates.
    """
    target = Store(spark, store)
    customers = LoanBook(spark, source).compute_once("gold_customer_360").customer_360()
    borrowers = customers.where(is_borrower())
    borrowers = borrowers.withColumn(
        "is_holdout", holdout_condition(borrowers, "customer_id")
    )

    model = customer_model.fit(borrowers.where(~F.col("is_holdout")))
    scored = customer_model.predict(model, borrowers).select(
        "customer_id",
        customer_model.LABEL,
        "is_holdout",
        "predicted_category",
        *customer_model.PROBABILITY_COLUMNS.values(),
    )
    _, predictions = run_concurrently(
        spark,
        lambda: model.save(target.model(model_name)),
        lambda: target.table(ML, f"{model_name}_predictions").replace(scored),
    )
    target.deliver(
        customer_risk_metrics=customer_model.compute_holdout_metrics(predictions)
    )
    return predictions


def customer_risk_metrics(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Return the customer risk model's accuracy, precision and recall on the holdout set.

    The model is trained first if its predictions table does not exist.
    """
    target = Store(spark, store)
    predictions_table = target.table(ML, f"{model_name}_predictions")
    if not predictions_table.exists():
        customer_risk_model(spark, source, target.root, model_name)
    return customer_model.compute_holdout_metrics(predictions_table.read())
