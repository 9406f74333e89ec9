"""Historical month-end loan snapshots, reconstructed from transaction dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import coalesce_zero
from lendspark.operators import gold
from lendspark.operators.relational import lookup_join

_SNAPSHOT_TOTALS = (*gold.HEALTH_TOTALS, "last_payment_date")


def aggregate_monthly_payments(transactions: DataFrame) -> DataFrame:
    """Aggregate payments by loan and `month`, which bounds the row count of high-volume loans."""
    dated = transactions.where(F.isnotnull("transaction_date"))
    keys = F.col("loan_id").alias("application_id"), F.col("transaction_month").alias(
        "month"
    )
    return dated.groupBy(*keys).agg(
        *(gold.payment_total_expr(name).alias(name) for name in _SNAPSHOT_TOTALS)
    )


def build_month_end_snapshots(
    loans: DataFrame, monthly_payments: DataFrame
) -> DataFrame:
    """Return one row per loan and month, from its decision to the latest month with any transaction."""
    cumulative_window = Window.partitionBy("application_id").orderBy("month")
    running_totals = monthly_payments.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in gold.HEALTH_TOTALS}
    )
    payment_history = running_totals.groupBy("application_id").agg(
        F.sort_array(F.collect_list(F.struct("month", *_SNAPSHOT_TOTALS))).alias(
            "standings"
        )
    )

    decision_month = F.trunc("decision_date", "month")
    latest_month = F.col("latest")
    snapshot_months = F.explode(
        F.sequence(decision_month, latest_month, F.expr("INTERVAL 1 MONTH"))
    )
    history_to_date = F.filter(
        "standings", lambda entry: entry["month"] <= F.col("snapshot_month")
    )
    snapshots = (
        lookup_join(loans, payment_history, "application_id")
        .withColumn("latest", monthly_payments.agg(F.max("month")).scalar())
        .where(decision_month <= latest_month)
        .withColumn("snapshot_month", snapshot_months)
        .withColumn("standing", F.try_element_at(history_to_date, F.lit(-1)))
        .select(
            *("snapshot_month", "application_id", "customer_id", "loan_amount"),
            *(
                coalesce_zero(f"standing.{name}").alias(name)
                for name in gold.HEALTH_TOTALS
            ),
            "standing.last_payment_date",
        )
    )
    return gold.with_scores(snapshots)
