"""Loan book table definitions and their dependencies."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lendspark.concurrency import map_concurrently
from lendspark.operators import gold, silver
from lendspark.sources.landing import (
    check_schema,
    check_source,
    has_source,
    read_source,
)
from lendspark.sources.schemas import RAW_TABLES, SCHEMAS
from lendspark.sources.scratch import stage
from lendspark.sources.store import GOLD, RAW, SILVER, Store
from lendspark.sources.tables import IdempotencyKey, Table

NAMESPACE_SETTING = "spark.lendspark.namespace.{layer}"
BATCH_PREFIX = "batch "


class TableSpec(NamedTuple):
    """A derived table's layer, build function, input tables and storage layout."""

    layer: str
    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    key: Sequence[str] = ()
    partition: str | None = None
    rebalance: bool = True


TABLE_SPECS = {
    "silver_customers": TableSpec(SILVER, silver.clean_customers, ["raw_customers"]),
    "silver_loan_applications": TableSpec(
        SILVER,
        silver.enrich_applications,
        ["raw_loan_applications", "raw_risk_assessments"],
        partition="application_month",
    ),
    "silver_transactions": TableSpec(
        SILVER,
        silver.clean_transactions,
        ["raw_transactions"],
        partition="transaction_month",
        rebalance=False,
    ),
    "gold_loan_performance": TableSpec(
        GOLD,
        gold.loan_performance,
        ["silver_loan_applications", "silver_transactions"],
        ["application_id"],
    ),
    "gold_portfolio_summary": TableSpec(
        GOLD,
        gold.portfolio_summary,
        ["silver_loan_applications", "silver_customers"],
        partition="application_month",
    ),
    "gold_customer_360": TableSpec(
        GOLD, gold.customer_360, ["silver_customers", "gold_loan_performance"]
    ),
}


def get_layer(name: str) -> str:
    """Return a table's layer, which is also its default namespace."""
    return TABLE_SPECS[name].layer if name in TABLE_SPECS else RAW


class LoanBook:
    """The book at a source: a landing folder, or a store.

    A table that the source has stored is read. Any other is derived on the fly, and then Spark
    computes only the parts of it that a report uses.

    Each layer is looked for in the namespace of its own name, unless `namespaces` or the session's
    `NAMESPACE_SETTING` names others. Of several, such as 'live,silver', the first that has a table
    supplies it.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        namespaces: Mapping[str, str | None] | None = None,
    ):
        self.spark = spark
        self.source = source
        self._namespaces = namespaces or {}
        self._loan_terms: DataFrame | None = None
        self._written: dict[str, DataFrame | None] = {}

    def table(self, name: str) -> DataFrame:
        """Return a source, silver or gold table by name."""
        if self._is_written(name):
            return self._written[name]
        return (
            self.derive(name)
            if name in TABLE_SPECS
            else read_source(self.spark, self.source, name)
        )

    def derive(self, name: str) -> DataFrame:
        """Recompute a silver or gold table from its input tables."""
        spec = TABLE_SPECS[name]
        return spec.build(*map(self.table, spec.inputs))

    def batches_in(self, name: str) -> list[IdempotencyKey]:
        """Return the keys of batches merged into a table, or into its inputs if it isn't stored."""
        if stored_table := self._stored(name):
            return [
                key
                for key in stored_table.deliveries()
                if key.sender.startswith(BATCH_PREFIX)
            ]
        return self.batches_behind(name) if name in TABLE_SPECS else []

    def batches_behind(self, name: str) -> list[IdempotencyKey]:
        """Return the keys of the upstream batches that a table would include if recomputed."""
        return [
            batch
            for upstream in TABLE_SPECS[name].inputs
            for batch in self.batches_in(upstream)
        ]

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the four raw tables, keyed by name."""
        return {name: self.table(name) for name in RAW_TABLES}

    def checked_raw_tables(self) -> dict[str, DataFrame]:
        """Return the four raw tables after validating that they exist and match their schemas."""

        def validate_table(name: str) -> None:
            if self._is_written(name):
                check_schema(self.table(name).schema, name)
            else:
                check_source(self.spark, self.source, name)

        map_concurrently(self.spark, validate_table, RAW_TABLES)
        return self.raw_tables()

    def compute_once(self, *names: str) -> "LoanBook":
        """Materialise the named tables for repeated reads, skipping any already stored."""
        missing = [name for name in names if not self._is_written(name)]
        staged = map_concurrently(
            self.spark, lambda name: stage(self.derive(name)), missing
        )
        self._written.update(zip(missing, staged))
        return self

    def compute_terms_once(self) -> "LoanBook":
        """Materialise the loan terms for repeated reads, unless they are already stored."""
        if not self._is_written("gold_loan_performance"):
            self._loan_terms = stage(self.loan_terms())
        return self

    def customers(self) -> DataFrame:
        """Return the cleaned customers."""
        return self.table("silver_customers")

    def applications(self) -> DataFrame:
        """Return the current applications, enriched with their risk assessments."""
        return self.table("silver_loan_applications")

    def transactions(self) -> DataFrame:
        """Return the valid transactions."""
        return self.table("silver_transactions")

    def loans(self, totals: Sequence[str] = gold.HEALTH_TOTALS) -> DataFrame:
        """Return loan performance with at least these payment totals and their derived columns."""
        if self._is_written("gold_loan_performance"):
            return self.table("gold_loan_performance")
        payments = gold.aggregate_payment_totals(self.transactions(), totals)
        return gold.with_payments(self.loan_terms(), payments)

    def loan_terms(self) -> DataFrame:
        """Return the loan terms at approval, without reading transactions."""
        if self._is_written("gold_loan_performance"):
            return self.table("gold_loan_performance").select(*gold.LOAN_COLUMNS)
        return self._loan_terms or gold.loan_terms(self.applications())

    def customer_360(self) -> DataFrame:
        """Return the customers with their loan totals and risk category."""
        return self.table("gold_customer_360")

    def summary(self) -> DataFrame:
        """Return the monthly portfolio summary."""
        return self.table("gold_portfolio_summary")

    def volumes(self, *dimensions: str) -> DataFrame:
        """Return application and approval counts, grouped by at least the given dimensions."""
        if self._is_written("gold_portfolio_summary"):
            return self.summary()
        return gold.aggregate_application_volumes(
            self.applications(), self.customers(), dimensions
        )

    def create_views(self) -> None:
        """Register a temporary view for each table that can be read or derived from the source."""
        for name in filter(self._is_available, (*SCHEMAS, *TABLE_SPECS)):
            self.table(name).createOrReplaceTempView(name)

    def _is_available(self, name: str) -> bool:
        if self._is_written(name):
            return True
        if name in TABLE_SPECS:
            return all(map(self._is_available, TABLE_SPECS[name].inputs))
        return has_source(self.spark, self.source, name)

    def _is_written(self, name: str) -> bool:
        if name not in self._written:
            stored_table = self._stored(name)
            self._written[name] = stored_table.read() if stored_table else None
        return self._written[name] is not None

    def _stored(self, name: str) -> Table | None:
        layer = get_layer(name)
        store = Store(self.spark, self.source)
        session_namespaces = self.spark.conf.get(
            NAMESPACE_SETTING.format(layer=layer), layer
        )
        namespaces = (self._namespaces.get(layer) or session_namespaces).split(",")
        return next(
            filter(
                Table.exists, (store.table(namespace, name) for namespace in namespaces)
            ),
            None,
        )
