"""Semantic layer over the gold tables, with shared definitions of metrics like "delinquency rate".

A request specifies metrics, group-by dimensions and an optional filter applied before aggregation.
Loans and customers are related, so the metrics of either can be grouped by the other's dimensions.
The monthly summary has no relationship to either.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import decimal_mean, money_sum, percent
from lendspark.operators.gold import (
    SUMMARY_DIMENSIONS,
    is_borrower,
    is_delinquent,
    join_customer_columns,
)

RowFilter = Column | str | None


@dataclass(frozen=True)
class SemanticModel:
    """The dimensions and metrics available for a gold table."""

    name: str
    dimensions: Sequence[str]
    metrics: Mapping[str, Callable[[], Column]]


def _mean_percentage(column: str) -> Column:
    """Return the exact mean of percentages stored as doubles with at most two decimals."""
    return decimal_mean(F.col(column).cast("decimal(25,2)"))


LOANS = SemanticModel(
    "loans",
    ("application_id", "customer_id", "loan_product", "risk_tier", "application_date"),
    {
        "total_portfolio_value": lambda: money_sum("loan_amount"),
        "avg_loan_size": lambda: decimal_mean("loan_amount"),
        "total_loans": lambda: F.count("application_id"),
        "overall_delinquency_rate": lambda: percent(
            F.count_if(is_delinquent()), F.count("application_id")
        ),
        "avg_payment_health": lambda: F.avg("payment_health_score"),
        "avg_repayment_ratio": lambda: _mean_percentage("repayment_ratio"),
    },
)
CUSTOMERS = SemanticModel(
    "customers",
    (
        "customer_id",
        "business_name",
        "industry",
        "state",
        "revenue_band",
        "employee_band",
        "customer_risk_category",
    ),
    {
        # The table has one row per customer, so no distinct count is needed.
        "total_active_customers": lambda: F.count_if(is_borrower()),
        "total_exposure": lambda: money_sum("total_exposure"),
        "avg_customer_health": lambda: F.avg("avg_payment_health"),
    },
)
PORTFOLIO = SemanticModel(
    "applications",
    SUMMARY_DIMENSIONS,
    {
        "total_applications": lambda: F.sum("total_applications"),
        "total_approvals": lambda: F.sum("total_approvals"),
        "avg_approval_rate": lambda: _mean_percentage("approval_rate"),
        "total_loan_volume": lambda: money_sum("total_loan_amount"),
    },
)


def compute_metrics(
    model: SemanticModel,
    df: DataFrame,
    metrics: Sequence[str] = (),
    by: Sequence[str] = (),
    where: RowFilter = None,
) -> DataFrame:
    """Compute a table's metrics grouped by its own dimensions. Defaults to all metrics."""
    _validate_request(model, metrics, by, model.dimensions)
    return _aggregate(model, _apply_filter(df, where), metrics, by)


def compute_loan_metrics_by_customer_segment(
    loans: DataFrame,
    customers: DataFrame,
    metrics: Sequence[str] = (),
    by: Sequence[str] = (),
    where: RowFilter = None,
    model: SemanticModel = LOANS,
) -> DataFrame:
    """Compute loan metrics grouped by loan and customer dimensions.

    The filter may also reference customer dimensions, which are null for unmatched loans.
    """
    _validate_request(model, metrics, by, {*LOANS.dimensions, *CUSTOMERS.dimensions})
    enriched_loans = _join_missing_customer_columns(
        loans, customers, CUSTOMERS.dimensions
    )
    return _aggregate(model, _apply_filter(enriched_loans, where), metrics, by)


def compute_customer_metrics_by_loan_segment(
    loans: DataFrame,
    customers: DataFrame,
    metrics: Sequence[str] = (),
    by: Sequence[str] = (),
    where: RowFilter = None,
    model: SemanticModel = CUSTOMERS,
) -> DataFrame:
    """Compute borrower metrics grouped by customer and loan dimensions.

    A customer counts once in each group where it has a loan matching the filter, with its total
    exposure and overall health. The filter may reference customer columns and loan dimensions.
    """
    _validate_request(model, metrics, by, {*LOANS.dimensions, *CUSTOMERS.dimensions})
    loans = loans.select(*LOANS.dimensions)
    if where is not None:
        loans = _join_missing_customer_columns(
            loans, customers, customers.columns
        ).where(where)
    dedup_keys = [
        name for name in LOANS.dimensions if name in by or name == "customer_id"
    ]
    customer_segments = loans.select(*dedup_keys).distinct()
    borrowers = _join_missing_customer_columns(
        customer_segments, customers, customers.columns, how="inner"
    )
    return _aggregate(model, borrowers, metrics, by)


def _join_missing_customer_columns(
    df: DataFrame,
    customers: DataFrame,
    required_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    missing_columns = (name for name in required_columns if name not in df.columns)
    return join_customer_columns(df, customers, *missing_columns, how=how)


def _apply_filter(df: DataFrame, where: RowFilter) -> DataFrame:
    return df if where is None else df.where(where)


def _aggregate(
    model: SemanticModel, df: DataFrame, metrics: Sequence[str], by: Sequence[str]
) -> DataFrame:
    metric_names = metrics or model.metrics
    return df.groupBy(*by).agg(
        *(model.metrics[name]().alias(name) for name in metric_names)
    )


def _validate_request(
    model: SemanticModel,
    metrics: Sequence[str],
    by: Sequence[str],
    dimensions: Collection[str],
) -> None:
    for kind, names, valid_names in (
        ("metric", metrics, model.metrics),
        ("dimension", by, dimensions),
    ):
        for name in names:
            if name in valid_names:
                continue
            if model.name != PORTFOLIO.name and name in (
                *PORTFOLIO.metrics,
                "application_month",
            ):
                raise ValueError(
                    f"{name!r} belongs to the monthly summary, which is not related to "
                    f"{model.name}"
                )
            raise ValueError(
                f"unknown {kind} {name!r} of {model.name}; use {sorted(valid_names)}"
            )
