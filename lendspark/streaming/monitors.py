"""Streaming jobs that monitor loans, new applications and warehouse credit usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.ml import default_model
from lendspark.ml.forests import ProbabilityForests
from lendspark.operators import early_warning, gold, silver, workload
from lendspark.operators.relational import create_empty_df, union_by_name
from lendspark.plans.book import LoanBook
from lendspark.plans.default_risk import MODEL_NAME, train_if_missing
from lendspark.sources.files import compute_input_fingerprint
from lendspark.sources.landing import stream_source
from lendspark.sources.store import LIVE, Store
from lendspark.sources.tables import IdempotencyKey
from lendspark.streaming.runner import create_update_writer, computed, run


def stream_early_warnings(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the table of flagged loans as repayments and late fees arrive.

    The first run snapshots the loan book and grades every loan as having no payments. Each batch
    then recomputes severity for the affected loans only, and removes those that have recovered.
    """
    target_store = Store(spark, store)
    book = LoanBook(spark, source)
    transactions_df = stream_source(spark, source, "raw_transactions", files_per_batch)
    totals_df = gold.aggregate_payment_totals(
        silver.clean_transactions(transactions_df), gold.HEALTH_TOTALS
    )

    key = ["application_id"]
    loans_table = target_store.table(LIVE, "watched_loans")
    warnings_table = target_store.table(LIVE, "early_warnings")

    def grade_loans(
        loans_df: DataFrame, payments_df: DataFrame, join_type: str
    ) -> DataFrame:
        loan_payments_df = gold.with_payments(loans_df, payments_df, join_type)
        return early_warning.with_severity(loan_payments_df).select(
            *early_warning.WARNING_COLUMNS
        )

    def upsert_warnings(updated_totals_df: DataFrame) -> None:
        # Materialize the batch: a join may skip partitions, and state is saved only for those read.
        with computed(updated_totals_df):
            regraded_df = grade_loans(
                loans_table.rows_for(updated_totals_df), updated_totals_df, "inner"
            )
            warnings_table.upsert(regraded_df, key, remove=F.isnull("severity"))

    if not warnings_table.exists():
        loans_df = early_warning.with_size_flag_and_customer(
            book.compute_terms_once().loan_terms(), book.customers()
        )
        unpaid_df = grade_loans(
            loans_table.replace(loans_df, key=key),
            create_empty_df(spark, totals_df.schema),
            "left",
        )
        warnings_table.replace(early_warning.filter_flagged_loans(unpaid_df))
    run(
        create_update_writer(totals_df, upsert_warnings),
        target_store,
        "early_warnings",
        every,
    )
    return warnings_table.read()


def stream_application_scoring(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    model_name: str = MODEL_NAME,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming pending applications with the saved default-risk model and flag risky ones.

    The model must exist in `store`; it is trained here only for a trial run without a store.
    Assessments are reclustered by application when their files change, so batches can prune files.
    """
    target_store = Store(spark, store)
    if store is None:
        train_if_missing(spark, source, target_store, model_name)
    model = ProbabilityForests.load(target_store.model(model_name))
    raw_assessments_df = LoanBook(spark, source).table("raw_risk_assessments")
    assessments_table = target_store.table(LIVE, "assessments_by_application")
    if not assessments_table.has_taken(
        idempotency_key := IdempotencyKey(compute_input_fingerprint(raw_assessments_df))
    ):
        assessments_table.replace(
            raw_assessments_df, [idempotency_key], ["application_id"]
        )
    pending_df = silver.filter_pending(
        stream_source(spark, source, "raw_loan_applications", files_per_batch)
    )
    scores_table = target_store.table(LIVE, "application_scores")

    def score_applications(
        applications_df: DataFrame, assessments_df: DataFrame
    ) -> DataFrame:
        return default_model.screen_applications(
            model, silver.enrich_applications(applications_df, assessments_df)
        )

    def append_scores(batch_df: DataFrame, batch_id: int) -> None:
        scores_table.append(
            score_applications(batch_df, assessments_table.rows_for(batch_df)),
            IdempotencyKey("stream", batch_id),
        )

    scores_table.create(
        score_applications(
            create_empty_df(spark, pending_df.schema),
            create_empty_df(spark, raw_assessments_df.schema),
        ).schema
    )
    run(
        pending_df.writeStream.foreachBatch(append_scores),
        target_store,
        "application_scores",
        every,
    )
    return scores_table.read()


def stream_hourly_credits(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain credit usage totals per hour and warehouse, including late-arriving readings.

    Each batch is merged into the stored totals for the affected hours, so the query is stateless.
    """
    target_store = Store(spark, store)
    table = target_store.table(LIVE, "hourly_credits")
    readings_df = workload.to_hourly_totals(
        stream_source(spark, source, "metering_history", files_per_batch)
    )

    def upsert_hourly_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = workload.merge_hourly_totals(
            union_by_name([batch_df, table.rows_for(batch_df)])
        )
        table.upsert(totals_df, workload.HOUR_KEY, IdempotencyKey("stream", batch_id))

    table.create(workload.merge_hourly_totals(readings_df).schema, workload.HOUR_KEY)
    run(
        readings_df.writeStream.foreachBatch(upsert_hourly_totals),
        target_store,
        "hourly_credits",
        every,
    )
    return table.read()
