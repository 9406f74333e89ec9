"""Loan application forecasts for planning staffing and funding."""

from pyspark.sql import DataFrame, SparkSession

from lendspark.concurrency import run_concurrently
from lendspark.operators import forecast
from lendspark.plans.book import LoanBook
from lendspark.sources.scratch import stage
from lendspark.sources.store import ML, MODELS, Store

SEGMENT_KEYS = ("industry", "state", "loan_product")


def loan_demand_forecast(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    model_name: str = "loan_demand",
    periods: int = forecast.HORIZON,
) -> DataFrame:
    """Fit and save a model of monthly applications, and return the history with its forecast.

    The job also delivers the checks on its input, a backtest and a summary of the outlook.
    """
    target = Store(spark, store)
    segment_series = stage(_load_segment_series(spark, source))
    series = target.table(ML, "forecast_input").replace(
        forecast.sum_series(segment_series)
    )

    def fit_and_predict() -> DataFrame:
        model = target.table(MODELS, model_name).replace(forecast.fit(series))
        return target.table(ML, "demand_forecast").replace(
            forecast.predict(model, periods=periods)
        )

    def publish_diagnostics() -> None:
        target.deliver(
            series_readiness=forecast.check_forecast_readiness(
                segment_series, SEGMENT_KEYS
            ),
            forecast_backtest=forecast.backtest(series, periods=periods),
        )

    predictions, _ = run_concurrently(spark, fit_and_predict, publish_diagnostics)
    target.deliver(
        forecast_summary=forecast.compute_monthly_outlook(series, predictions)
    )
    return forecast.union_actuals_and_forecasts(series, predictions).orderBy("month")


def segment_demand_forecast(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    model_name: str = "segment_demand",
    periods: int = forecast.HORIZON,
) -> DataFrame:
    """Fit, save and apply forecast models for all (industry, state, product) segments at once.

    Months in which a segment has no applications are zero-filled.
    """
    target = Store(spark, store)
    fitted = forecast.fit_pooled(
        _load_gap_filled_segment_series(spark, source), SEGMENT_KEYS
    )
    models = target.table(MODELS, model_name).replace(fitted)
    predictions = forecast.predict(models, SEGMENT_KEYS, periods)
    return target.table(ML, "segment_demand_forecast").replace(predictions)


def segment_forecast_backtest(
    spark: SparkSession,
    source: str,
    folds: int = forecast.BACKTEST_FOLDS,
    periods: int = forecast.HORIZON,
) -> DataFrame:
    """Backtest each segment's forecast and return its error and accuracy grade."""
    series = _load_gap_filled_segment_series(spark, source)
    return forecast.backtest(series, SEGMENT_KEYS, folds, periods, forecast.fit_pooled)


def segment_demand_outlook(
    spark: SparkSession, source: str, periods: int = forecast.HORIZON
) -> DataFrame:
    """Compare each segment's forecast demand with its last three months of actuals."""
    series = _load_gap_filled_segment_series(spark, source)
    predictions = forecast.predict(
        forecast.fit_pooled(series, SEGMENT_KEYS), SEGMENT_KEYS, periods
    )
    return forecast.compute_outlook_by_series(series, predictions, SEGMENT_KEYS)


def forecast_input(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write the monthly application counts used to train the demand forecast."""
    return (
        Store(spark, store)
        .table(ML, "forecast_input")
        .replace(_load_portfolio_series(spark, source))
    )


def series_readiness(spark: SparkSession, source: str) -> DataFrame:
    """Check whether the portfolio and each segment have enough gap-free history to forecast."""
    return forecast.check_forecast_readiness(
        _load_segment_series(spark, source), SEGMENT_KEYS
    )


def forecast_backtest(
    spark: SparkSession,
    source: str,
    folds: int = forecast.BACKTEST_FOLDS,
    periods: int = forecast.HORIZON,
) -> DataFrame:
    """Backtest the demand forecast to estimate its accuracy."""
    return forecast.backtest(
        stage(_load_portfolio_series(spark, source)), folds=folds, periods=periods
    )


def forecast_summary(
    spark: SparkSession, source: str, periods: int = forecast.HORIZON
) -> DataFrame:
    """Compare forecast demand with the last three months of actuals."""
    series = stage(_load_portfolio_series(spark, source))
    return forecast.compute_monthly_outlook(
        series, forecast.predict(forecast.fit(series), periods=periods)
    )


def _load_portfolio_series(spark: SparkSession, source: str) -> DataFrame:
    return forecast.build_demand_series(
        LoanBook(spark, source).volumes("application_month")
    )


def _load_segment_series(spark: SparkSession, source: str) -> DataFrame:
    return forecast.build_demand_series(LoanBook(spark, source).summary(), SEGMENT_KEYS)


def _load_gap_filled_segment_series(spark: SparkSession, source: str) -> DataFrame:
    return stage(
        forecast.fill_gaps(stage(_load_segment_series(spark, source)), SEGMENT_KEYS)
    )
