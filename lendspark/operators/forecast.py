"""Demand forecasting for multiple monthly time series.

The model is a seasonal naive forecast plus year-over-year growth estimated from each series'
history. Portfolio segments are usually too sparse for this, so their forecasts shrink toward the
portfolio's seasonality when their own is weak. Fitting is a single, non-iterative aggregation.

`keys` are the columns that identify a series; without keys the input is a single series. Each
series has one row per month, so window partition sizes are bounded by the number of months.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import coalesce_zero
from lendspark.functions.bands import assign_band, direction
from lendspark.functions.dates import month_number, month_start, offset_month_start
from lendspark.operators.relational import union_by_name

HORIZON = 6
BACKTEST_FOLDS = 3
MIN_MONTHS = 12
RECENT_MONTHS = 3

# Prior for the seasonality weight, and its effective sample size in months.
PRIOR_WEIGHT = 0.25
PRIOR_MONTHS = 2

# Mean absolute percentage error (MAPE) grades and their exclusive upper bounds, as fractions.
MAPE_GRADES = {"Excellent": 0.1, "Good": 0.25, "Fair": 0.5}

_NORMAL_QUANTILE_95 = 1.959964

# Takes (series, keys, by) and fits each series separately within each `by` group.
ForecastMethod = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def build_demand_series(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum `total_applications` by series and `month`. Months without applications have no row."""
    month = F.col("application_month")
    return (
        summary.where(month.isNotNull())
        .groupBy(*keys, month.cast("timestamp_ntz").alias("month"))
        .agg(F.sum("total_applications").cast("double").alias("total_applications"))
    )


def sum_series(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum multiple series into one series per `by` group."""
    return series.groupBy(*by, "month").agg(
        F.sum("total_applications").alias("total_applications")
    )


def fill_gaps(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Zero-fill missing months so that every series covers the global date range."""
    month_index = month_number(F.col("month"))
    calendar = series.agg(F.sequence(F.min(month_index), F.max(month_index))).scalar()
    spine = series.select(*keys).distinct().withColumn("calendar", calendar)
    spine = spine.withColumn("number", F.explode("calendar"))
    return (
        union_by_name(
            [series, spine.select(*keys, month_start(F.col("number")).alias("month"))]
        )
        .groupBy(*keys, "month")
        .agg(coalesce_zero(F.sum("total_applications")).alias("total_applications"))
    )


def check_forecast_readiness(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check each series and the overall total for sufficient history and missing months."""
    month_count = F.count_distinct("month")
    first_month = F.min("month")
    last_month = F.max("month")
    missing_months = (
        month_number(last_month) - month_number(first_month) + 1 - month_count
    )
    length_check = F.when(month_count >= MIN_MONTHS, "PASS - enough data").otherwise(
        f"WARNING - need at least {MIN_MONTHS} months"
    )
    gap_check = F.when(missing_months == 0, "PASS - no gaps").otherwise(
        F.format_string("WARNING - %d month(s) missing", missing_months)
    )
    checks = series.groupingSets([keys, []], *keys).agg(
        (F.grouping_id() != 0).alias("is_total"),
        month_count.alias("total_months"),
        first_month.alias("earliest_month"),
        last_month.alias("latest_month"),
        missing_months.alias("missing_months"),
        length_check.alias("data_check"),
        gap_check.alias("gap_check"),
    )
    return checks.select("is_total", *checks.drop("is_total").columns)


def fit(
    series: DataFrame, keys: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Return the `last_month` and fitted `model` of each series with sufficient history."""
    keys = [*by, *keys]
    # Growth is the more conservative of two estimates: the recent year-over-year (YoY) change and
    # the prior year's YoY change. The second keeps a one-off level shift from being read as a
    # trend. If either is missing, fall back to annualized month-over-month (MoM) changes.
    oldest_index = F.size("rises") - 1
    latest_yoy, second_yoy, third_yoy = (
        F.get("rises", F.least(F.lit(n), oldest_index)) for n in range(3)
    )
    min_trend, q1_trend, q3_trend, max_trend = (
        12 * F.col("paces")[n] for n in range(4)
    )
    recent_yoy = F.coalesce(
        _median_of_three(latest_yoy, second_yoy, third_yoy),
        _minmod(min_trend, max_trend),
    )
    prior_yoy = F.coalesce(
        "earlier_rise", F.when(recent_yoy > 0, q3_trend).otherwise(q1_trend)
    )
    stats = _compute_series_stats(series, keys).withColumns(
        {
            "rise": recent_yoy,
            "growth": _minmod(recent_yoy, prior_yoy),
            "fading": _minmod(latest_yoy - second_yoy, second_yoy - third_yoy),
        }
    )

    # Each YoY change, net of growth, is an in-sample residual. Growth is estimated from those same
    # changes, so inflate the variance for small samples to reflect the estimate's uncertainty.
    pair_count = F.col("pairs")
    bias = F.col("mean_rise") - F.col("growth")
    squared_errors = coalesce_zero(
        pair_count * (F.col("rise_variance") + bias**2)
    ) + F.col("pace_variance")
    variance = (
        squared_errors / F.greatest(pair_count, F.lit(1)) * (1 + 1 / (pair_count + 1))
    )
    effective_n = F.greatest(pair_count - 2, F.lit(0))
    r_squared = F.greatest("correlation", F.lit(0.0)) ** 2
    seasonal_weight = (effective_n * r_squared + PRIOR_MONTHS * PRIOR_WEIGHT) / (
        effective_n + PRIOR_MONTHS
    )
    model = F.struct(
        *("actuals", "level", "lowest", "rise", "growth", "fading"),
        variance.alias("error_variance"),
        (pair_count + 3).alias("degrees_of_freedom"),
        seasonal_weight.alias("trust"),
    )
    return stats.select(*keys, "last_month", model.alias("model"))


def fit_pooled(
    series: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fit series that end in the same month and attach the model of their total as `book_model`."""
    portfolio_models = fit(sum_series(series, by), by).withColumnRenamed(
        "model", "book_model"
    )
    return fit(series, keys, by).join(portfolio_models, [*by, "last_month"])


def _compute_series_stats(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-series statistics for `fit`. `rise` is the YoY change, `pace` the MoM change."""
    month_index = month_number(F.col("month"))
    actual = F.col("total_applications")
    series_window = Window.partitionBy(*keys)
    seasonal_window = Window.partitionBy(*keys, F.month("month")).orderBy("month")

    def change_per_month(window: WindowSpec) -> Column:
        return (actual - F.lag(actual).over(window)) / (
            month_index - F.lag(month_index).over(window)
        )

    observations = series.withColumn(
        "age", F.max(month_index).over(series_window) - month_index
    ).withColumns(
        {
            "pace": change_per_month(series_window.orderBy("month")),
            "rise": 12 * change_per_month(seasonal_window),
            "year_before": F.lag(actual).over(seasonal_window),
        }
    )
    age, yoy_change = F.col("age"), F.col("rise")
    actuals = F.collect_list(F.when(age < 24, F.struct(age, actual)))
    yoy_changes = F.collect_list(
        F.when((age < 12) & yoy_change.isNotNull(), F.struct(age, yoy_change))
    )
    corr_denominator = F.sqrt(
        F.regr_sxx(actual, "year_before") * F.regr_syy(actual, "year_before")
    )
    stats = observations.groupBy(*keys).agg(
        F.count("*").alias("months"),
        F.max("month").alias("last_month"),
        F.map_from_entries(actuals).alias("actuals"),
        F.avg(F.when(age < 12, actual)).alias("level"),
        F.min(F.when(age < 12, actual)).alias("lowest"),
        F.array_sort(yoy_changes)["rise"].alias("rises"),
        F.median(F.when(age.between(12, 23), yoy_change)).alias("earlier_rise"),
        F.percentile(F.when(age < 12, F.col("pace")), [0.0, 0.25, 0.75, 1.0]).alias(
            "paces"
        ),
        F.count(yoy_change).alias("pairs"),
        F.avg(yoy_change).alias("mean_rise"),
        F.var_pop(yoy_change).alias("rise_variance"),
        F.var_pop("pace").alias("pace_variance"),
        F.try_divide(F.regr_sxy(actual, "year_before"), corr_denominator).alias(
            "correlation"
        ),
    )
    return stats.where(F.col("months") >= MIN_MONTHS)


def _median_of_three(a: Column, b: Column, c: Column) -> Column:
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))


def _minmod(a: Column, b: Column) -> Column:
    """Return the value with the smaller magnitude if both have the same sign, otherwise 0."""
    return _median_of_three(a, b, F.lit(0.0))


def predict(
    models: DataFrame, keys: Sequence[str] = (), periods: int = HORIZON
) -> DataFrame:
    """Forecast the next `periods` months of each series, with 95% prediction intervals."""
    future = models.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    future = future.withColumn(
        "month", offset_month_start(F.col("last_month"), F.col("step"))
    )
    forecast = F.col("forecast")
    margin = F.col("margin")
    return _with_prediction(future).select(
        *keys,
        "month",
        forecast,
        F.greatest(forecast - margin, F.lit(0.0)).alias("lower_bound"),
        (forecast + margin).alias("upper_bound"),
    )


def _with_prediction(models: DataFrame) -> DataFrame:
    """Add the `forecast` for each row's `month`, and the `margin` of its prediction interval."""
    step, model = F.col("step"), F.col("model")
    months_ahead = month_number(F.col("month")) - month_number(F.col("last_month"))
    forecast = _seasonal_naive_with_growth(model, step)
    variance = model["error_variance"] * F.ceil(step / 12)
    if "book_model" in models.columns:
        portfolio = F.col("book_model")
        weight = model["trust"]
        seasonality = coalesce_zero(
            F.try_divide(
                _seasonal_naive_with_growth(portfolio, step), portfolio["level"]
            )
            - 1
        )
        pooled_forecast = model["level"] * (1 + portfolio["trust"] * seasonality)
        forecast = pooled_forecast + weight * (forecast - pooled_forecast)
        # The variance combines noise in the forecast month, noise carried over from last year's
        # actuals, and the squared bias from shrinking the portfolio's seasonal effect.
        shrinkage_bias = (
            (1 - weight) * (1 - portfolio["trust"]) * seasonality * model["level"]
        )
        variance = (
            variance * (1 + weight**2 + (1 - weight**2) / 12) / 2 + shrinkage_bias**2
        )
    margin = _t_quantile_95(model["degrees_of_freedom"]) * F.sqrt(variance)
    return models.withColumn("step", months_ahead).withColumns(
        {"forecast": forecast, "margin": margin}
    )


def _seasonal_naive_with_growth(model: Column, step: Column) -> Column:
    """Add growth to the same month last year, falling back to two years ago, then the last month."""
    growth = _minmod(model["growth"], model["rise"] + (step + 1) * model["fading"])
    seasonal_lag = F.pmod(-step, F.lit(12))
    lags = (seasonal_lag, seasonal_lag + 12, F.lit(0))
    candidates = [
        F.try_element_at(model["actuals"], lag) + growth * (lag + step) / 12
        for lag in lags
    ]
    # Damp declines with a floor that decays from the recent minimum, avoiding a linear fall to zero.
    decline = F.greatest(-growth, F.lit(0.0))
    decay_rate = coalesce_zero(F.try_divide(decline, model["level"] + decline))
    damped_floor = F.when(
        decline > 0, model["lowest"] / (1 + decay_rate * F.ceil(step / 12))
    )
    return F.greatest(F.coalesce(*candidates), damped_floor)


def _t_quantile_95(dof: Column) -> Column:
    """Approximate the two-sided 95% quantile of Student's t with the Cornish-Fisher expansion."""
    z = _NORMAL_QUANTILE_95
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)


def union_actuals_and_forecasts(series: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union the actuals and forecasts of a single series, labeled by `row_type`."""
    actuals = series.select(
        "month",
        F.lit("Actual").alias("row_type"),
        F.col("total_applications").alias("actual"),
    )
    return union_by_name([actuals, forecasts.withColumn("row_type", F.lit("Forecast"))])


def backtest(
    series: DataFrame,
    keys: Sequence[str] = (),
    folds: int = BACKTEST_FOLDS,
    periods: int = HORIZON,
    method: ForecastMethod = fit,
) -> DataFrame:
    """Run a rolling-origin backtest, returning forecasts, actuals and per-series error metrics.

    The cutoff month is an additional grouping key, so all folds are fitted together.
    """
    fold_keys = [*keys, "cutoff_month"]
    month = F.col("month")
    cutoff = F.col("cutoff_month")
    series_by_fold = (
        series.withColumn("latest", F.max(month).over(Window.partitionBy(*keys)))
        .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
        .withColumn(
            "cutoff_month",
            offset_month_start(F.col("latest"), -periods * F.col("fold")),
        )
    )
    models = method(series_by_fold.where(month <= cutoff), keys, ["cutoff_month"])
    holdout = series_by_fold.where(
        (month > cutoff) & (month <= offset_month_start(cutoff, periods))
    ).select(
        F.struct(*fold_keys).alias("fold"),
        month,
        F.col("total_applications").alias("actual"),
    )
    # Struct equality treats null fields as equal, so a struct join key makes the join null-safe.
    joined = holdout.join(models.withColumn("fold", F.struct(*fold_keys)), "fold")

    abs_error = F.abs(F.col("forecast") - F.col("actual"))
    mape = F.col("mape")
    error_exprs = {
        "mae": abs_error,
        "mse": abs_error**2,
        "mape": F.try_divide(abs_error, "actual"),
    }
    return (
        _with_prediction(joined)
        .select(*keys, month, cutoff, "actual", "forecast")
        .withColumns(
            {
                name: F.avg(expr).over(Window.partitionBy(*keys))
                for name, expr in error_exprs.items()
            }
        )
        .withColumn(
            "mape_grade",
            F.when(mape.isNotNull(), assign_band(mape, MAPE_GRADES, "Weak")),
        )
    )


def compute_outlook_by_series(
    series: DataFrame, forecasts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per forecast series, comparing its mean forecast to its recent actuals."""
    return _compare_forecast_to_actuals(series, forecasts, keys).drop("months")


def compute_monthly_outlook(series: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the monthly forecasts of a single series, comparing their mean to recent actuals."""
    return (
        _compare_forecast_to_actuals(series, forecasts, [])
        .select(F.inline("months"), "*")
        .drop("months")
    )


def _compare_forecast_to_actuals(
    series: DataFrame, forecasts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    recency_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("month"))
    )
    recent_actuals = series.withColumn("recency", recency_rank).where(
        F.col("recency") <= RECENT_MONTHS
    )
    month_label = F.date_format("month", "MMM yyyy").alias("month_label")
    forecast_struct = F.struct(
        "month", month_label, "forecast", "lower_bound", "upper_bound"
    )
    grouped = union_by_name([recent_actuals, forecasts]).groupBy(*keys)
    comparison = grouped.agg(
        F.array_sort(
            F.collect_list(F.when(F.isnotnull("forecast"), forecast_struct))
        ).alias("months"),
        F.avg("total_applications").alias("recent_avg"),
    )
    forecast_total = F.aggregate("months.forecast", F.lit(0.0), lambda acc, x: acc + x)
    recent_avg = F.col("recent_avg")
    forecast_avg = forecast_total / F.size("months")
    return comparison.where(F.size("months") > 0).withColumns(
        {
            "forecast_avg": forecast_avg,
            "change_pct": 100 * (F.try_divide(forecast_avg, recent_avg) - 1),
            "direction": direction(
                forecast_avg - recent_avg, "increasing", "decreasing"
            ),
        }
    )
