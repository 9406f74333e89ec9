"""Jobs that build the raw, silver and gold layers."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.concurrency import map_concurrently
from lendspark.functions.bands import translate
from lendspark.operators import exploration, history, quality, rejects
from lendspark.operators.relational import create_literal_df
from lendspark.plans.book import TABLE_SPECS, LoanBook, get_layer
from lendspark.sources.files import compute_input_fingerprint
from lendspark.sources.scratch import stage
from lendspark.sources.store import GOLD, QUARANTINE, RAW, SILVER, Store, folder_name
from lendspark.sources.tables import IdempotencyKey, Table

log = logging.getLogger(__name__)


class LayerBuild:
    """A single run that writes the silver and gold tables to a pair of namespaces.

    `tables` starts with the raw tables, and each derived table is added once written. Restarting
    an incomplete run with the same `run_id` and unchanged input files reuses the tables it already
    wrote. `batches` identifies the merged batches included in the raw transactions.
    """

    def __init__(
        self,
        raw_tables: Mapping[str, DataFrame],
        store: Store,
        silver_namespace: str = SILVER,
        gold_namespace: str = GOLD,
        run_id: str | None = None,
        batches: Sequence[IdempotencyKey] = (),
    ):
        self.store = store
        self.namespaces = {
            SILVER: folder_name(silver_namespace),
            GOLD: folder_name(gold_namespace),
        }
        self.tables = dict(raw_tables)
        self.failures: dict[str, Exception] = {}
        self._attempt = self._next_attempt(run_id) if run_id else None
        self._deliveries = {*batches, self._attempt} - {None}

    def target(self, name: str) -> Table:
        """Return this build's target table for `name`."""
        return self.store.table(self.namespaces[get_layer(name)], name)

    def derived_tables(self) -> dict[str, DataFrame]:
        """Return the silver and gold tables built so far."""
        return {name: df for name, df in self.tables.items() if name in TABLE_SPECS}

    def run(self, layer: str) -> None:
        """Overwrite a layer's tables in dependency order, building independent ones concurrently.

        A failed table is recorded in `failures`, and only its downstream tables are skipped.
        """
        self.store.create_namespace(self.namespaces[layer])
        while ready := [
            name
            for name in TABLE_SPECS
            if get_layer(name) == layer and self._is_due(name)
        ]:
            map_concurrently(self.store.spark, self._replace, ready)

    def raise_on_failure(self) -> None:
        """Raise the error of the first failed table, if any."""
        for error in self.failures.values():
            raise error

    def status(self) -> DataFrame:
        """Return each table's status: 'success', 'failed' with the error, or 'skipped'.

        A table is skipped when one of its inputs is missing.
        """

        def get_status(name: str) -> tuple[str, str | None]:
            if name in self.failures:
                return "failed", str(self.failures[name])
            return "success" if name in self.tables else "skipped", None

        rows = [
            (name, self.namespaces[get_layer(name)], *get_status(name))
            for name in TABLE_SPECS
        ]
        schema = (
            "table_name string, target_namespace string, status string, error string"
        )
        return create_literal_df(self.store.spark, rows, schema)

    def _next_attempt(self, run_id: str) -> IdempotencyKey:
        """Return the latest attempt's key for this run and input, or a new key if it completed."""
        writer_id = (
            f"run {run_id} on {compute_input_fingerprint(*self.tables.values())}"
        )
        last_attempts = {
            dict(self.target(name).deliveries()).get(writer_id, -1)
            for name in TABLE_SPECS
        }
        return IdempotencyKey(writer_id, max(last_attempts) + (len(last_attempts) == 1))

    def _is_due(self, name: str) -> bool:
        is_pending = name not in self.tables and name not in self.failures
        return is_pending and all(
            input_name in self.tables for input_name in TABLE_SPECS[name].inputs
        )

    def _replace(self, name: str) -> None:
        spec = TABLE_SPECS[name]
        target = self.target(name)
        if self._attempt and set(target.deliveries()) == self._deliveries:
            self.tables[name] = target.read()
            return
        try:
            df = spec.build(*(self.tables[input_name] for input_name in spec.inputs))
            self.tables[name] = target.replace(
                df, self._deliveries, spec.key, spec.partition, spec.rebalance
            )
        except Exception as error:
            log.error("could not build %s: %s", name, error)
            self.failures[name] = error
        else:
            log.info("%s is stored at %s", name, target.path)


def refresh_layers(build: LayerBuild) -> dict[str, DataFrame]:
    """Build silver, write its data quality reports, then build gold. Return all ten tables."""
    build.run(SILVER)
    build.raise_on_failure()
    tables = build.tables
    build.store.deliver(
        raw_silver_reconciliation=quality.reconcile_row_counts(tables),
        customers_by_industry=exploration.customers_by_industry(
            tables["silver_customers"]
        ),
        application_status_profile=exploration.status_profile(
            tables["silver_loan_applications"]
        ),
        risk_tier_profile=exploration.risk_tier_profile(
            tables["silver_loan_applications"]
        ),
    )
    build.run(GOLD)
    build.raise_on_failure()
    return tables


def load_raw_sources(
    spark: SparkSession, source: str, store: str | None = None, namespace: str = RAW
) -> DataFrame:
    """Load the four lending sources into the raw layer unchanged and return their row counts.

    Nothing is overwritten unless every source exists and is compatible with its declared schema.
    """
    raw_tables = LoanBook(spark, source).checked_raw_tables()
    target_store = Store(spark, store)
    target_store.create_namespace(namespace)
    return quality.count_table_rows(target_store.replace(namespace, raw_tables))


def refresh_lending_layers(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    silver_namespace: str = SILVER,
    gold_namespace: str = GOLD,
    run_id: str | None = None,
    raw_namespace: str | None = None,
) -> DataFrame:
    """Rebuild all silver and gold tables from raw and return row counts for all ten tables.

    Each table is replaced atomically, so an interrupted job is safe to rerun. With the same
    `run_id` and unchanged raw files, the rerun skips the tables that were already built.
    """
    book = LoanBook(spark, source, {RAW: raw_namespace})
    target_store = Store(spark, store)
    raw_tables = book.checked_raw_tables()
    batches = book.batches_in("raw_transactions")
    tables = refresh_layers(
        LayerBuild(
            raw_tables, target_store, silver_namespace, gold_namespace, run_id, batches
        )
    )
    layer = translate(
        F.col("table_name"), {name: get_layer(name).upper() for name in tables}
    )
    return quality.count_table_rows(tables).select(
        layer.alias("layer"), F.upper("table_name").alias("table_name"), "row_count"
    )


def build_models_with_parity(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    silver_namespace: str = "model_silver",
    gold_namespace: str = "model_gold",
) -> DataFrame:
    """Build the six derived tables in other namespaces and compare row counts with the main build.

    This tests a change without affecting the live tables. The main build runs only if the store
    has none of its tables yet. The `build_status` report records the status of each table.
    """
    raw_tables = LoanBook(spark, source).checked_raw_tables()
    target_store = Store(spark, store)
    main = LayerBuild(raw_tables, target_store)
    candidate = LayerBuild(raw_tables, target_store, silver_namespace, gold_namespace)
    if set(candidate.namespaces.values()) & set(main.namespaces.values()):
        raise ValueError(
            f"the namespaces {SILVER!r} and {GOLD!r} belong to the main build"
        )
    if not any(main.target(name).exists() for name in TABLE_SPECS):
        refresh_layers(main)

    candidate.run(SILVER)
    candidate.run(GOLD)
    status_df = target_store.deliver(build_status=candidate.status())["build_status"]
    counts_df = quality.compare_row_counts(
        row_count=candidate.derived_tables(),
        main_row_count={
            n: main.target(n).read() for n in TABLE_SPECS if main.target(n).exists()
        },
    )
    counts_match = (F.col("row_count") == F.col("main_row_count")).eqNullSafe(True)
    comparison_df = status_df.select("table_name", "target_namespace").join(
        counts_df, "table_name", "left"
    )
    return comparison_df.withColumn("counts_match", counts_match)


def silver_customers(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write one cleaned record per customer: the latest with a valid business number."""
    return _rebuild_table(spark, source, store, "silver_customers")


def silver_loan_applications(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write non-withdrawn applications, enriched with assessment, month and decision time."""
    return _rebuild_table(spark, source, store, "silver_loan_applications")


def silver_transactions(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write the transactions that moved money, with month, size category and late-fee flag."""
    return _rebuild_table(spark, source, store, "silver_transactions")


def gold_loan_performance(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write every approved loan with its repayment totals, late fees and payment health."""
    return _rebuild_table(spark, source, store, "gold_loan_performance")


def gold_customer_360(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write one row per customer with profile, loan totals, mean scores and risk category."""
    return _rebuild_table(spark, source, store, "gold_customer_360")


def gold_portfolio_summary(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write application and approval aggregates by month, industry, state and product."""
    return _rebuild_table(spark, source, store, "gold_portfolio_summary")


def quarantine_rejected_rows(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Quarantine and list every raw row rejected during cleaning, with its rejection reason.

    The `quarantine` namespace keeps the full rows so they can be corrected and resubmitted.
    """
    book = LoanBook(spark, source)
    rejected = {
        name: reject_filter(book.table(name))
        for name, reject_filter in rejects.REJECT_FILTERS.items()
    }
    return rejects.list_rejected_rows(Store(spark, store).replace(QUARANTINE, rejected))


def backfill_loan_history(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Backfill month-end snapshots of each loan's repayments and payment health."""
    book = LoanBook(spark, source)
    monthly_payments = stage(history.aggregate_monthly_payments(book.transactions()))
    snapshots = history.build_month_end_snapshots(book.loan_terms(), monthly_payments)
    return Store(spark, store).table(GOLD, "gold_loan_history").replace(snapshots)


def list_unused_folders(spark: SparkSession, store: str) -> DataFrame:
    """List a store's superseded table versions, which can be deleted once no reader uses them."""
    paths = sorted(Store(spark, store).unused_paths())
    return create_literal_df(spark, [(path,) for path in paths], "path string")


def _rebuild_table(
    spark: SparkSession, source: str, store: str | None, name: str
) -> DataFrame:
    book = LoanBook(spark, source)
    target = Store(spark, store).table(get_layer(name), name)
    df = book.derive(name)
    batches = book.batches_behind(name)
    spec = TABLE_SPECS[name]
    return target.replace(df, batches, spec.key, spec.partition, spec.rebalance)
