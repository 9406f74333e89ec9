"""Streaming jobs that build silver tables incrementally, with the same result as a full refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.concurrency import map_concurrently
from lendspark.operators import silver
from lendspark.operators.relational import create_empty_df, union_by_name
from lendspark.sources.landing import stream_source
from lendspark.sources.schemas import SCHEMAS
from lendspark.sources.store import LIVE, Store
from lendspark.sources.tables import IdempotencyKey
from lendspark.streaming.runner import run


def stream_silver_transactions(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean incoming transactions and append each exactly once to the live silver table."""
    target_store = Store(spark, store)
    path = target_store.table(LIVE, "silver_transactions").path
    raw_df = stream_source(spark, source, "raw_transactions", files_per_batch)
    cleaned_df = silver.clean_transactions(raw_df)
    writer = cleaned_df.writeStream.format("parquet").option("path", path)
    run(writer, target_store, "silver_transactions", every)
    return spark.read.schema(cleaned_df.schema).parquet(path)


def stream_customer_upsert(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest valid profile per customer, ignoring late-arriving older versions."""
    target_store = Store(spark, store)
    table = target_store.table(LIVE, "silver_customers")
    raw_df = stream_source(spark, source, "raw_customers", files_per_batch)

    def build_profiles(candidates_df: DataFrame) -> DataFrame:
        # Deduplication breaks ties on raw values, so preserve `state` before standardising it.
        latest_df = silver.get_latest_valid_customers(candidates_df).withColumn(
            "_raw_state", F.col("state")
        )
        return silver.standardise_profiles(latest_df)

    def upsert_profiles(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.rows_for(batch_df).withColumn("state", F.col("_raw_state"))
        candidates_df = batch_df.union(existing_df.select(batch_df.columns))
        table.upsert(
            build_profiles(candidates_df),
            ["customer_id"],
            IdempotencyKey("stream", batch_id),
        )

    table.create(
        build_profiles(create_empty_df(spark, raw_df.schema)).schema, ["customer_id"]
    )
    run(
        raw_df.writeStream.foreachBatch(upsert_profiles),
        target_store,
        "silver_customers",
        every,
    )
    return table.read()


def stream_application_enrichment(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join applications to their assessments, regardless of arrival order or lateness.

    A stream-stream join cannot emit an unmatched application and retract it when its assessment
    arrives. Instead, both inputs are stored as tables, and each batch recomputes the join for its
    application IDs, reading only the files that can contain them.
    """
    target_store = Store(spark, store)
    join_key = "application_id"
    enriched_table = target_store.table(LIVE, "silver_loan_applications")
    input_tables = {
        name: target_store.table(LIVE, name)
        for name in ("raw_loan_applications", "raw_risk_assessments")
    }
    for name, input_table in input_tables.items():
        input_table.create(SCHEMAS[name], [join_key])
    empty_dfs = (create_empty_df(spark, SCHEMAS[name]) for name in input_tables)
    enriched_table.create(silver.enrich_applications(*empty_dfs).schema)

    def upsert_applications(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_key = IdempotencyKey("stream", batch_id)

        def append_input(name: str) -> None:
            input_df = batch_df.where(F.col("side") == name).select(
                *SCHEMAS[name].names
            )
            input_tables[name].append(input_df, idempotency_key)

        map_concurrently(spark, append_input, input_tables)
        input_dfs = (
            input_table.rows_for(batch_df) for input_table in input_tables.values()
        )
        enriched_table.upsert(
            silver.enrich_applications(*input_dfs), [join_key], idempotency_key
        )

    combined_df = union_by_name(
        stream_source(spark, source, name, files_per_batch).withColumn(
            "side", F.lit(name)
        )
        for name in input_tables
    )
    run(
        combined_df.writeStream.foreachBatch(upsert_applications),
        target_store,
        "silver_loan_applications",
        every,
    )
    return enriched_table.read()
