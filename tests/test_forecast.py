"""Tests for demand forecasting using synthetic time series and held-out months."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from lendspark.operators import forecast
from lendspark.plans import demand
from lendspark.plans.book import LoanBook
from lendspark.sources.scratch import stage
from lendspark.sources.store import ML, MODELS, REPORTS, Store
from tests.support import (
    assert_same_rows,
    column,
    run_report_sql,
    create_df,
    collect_records,
)

SEASONAL_PATTERN = [0, 12, 30, 18, 25, 40, 90, 95, 70, 22, 15, -20]


def month(number):
    return datetime(2021 + number // 12, number % 12 + 1, 1)


def planted(number):
    return 100.0 + 3 * number + SEASONAL_PATTERN[number % 12]


def create_series_df(spark, values, name=None):
    rows = [(name, month(number), float(value)) for number, value in values.items()]
    return create_df(
        spark, "name string, month timestamp_ntz, total_applications double", rows
    )


def run_forecast(series_df, **options):
    return collect_records(
        forecast.predict(forecast.fit(series_df), **options).orderBy("month")
    )


@pytest.mark.parametrize("missing", [(), (3, 17, 18, 34)])
def test_extrapolates_linear_trend_with_seasonality_exactly(spark, missing):
    history_df = create_series_df(
        spark, {n: planted(n) for n in range(36) if n not in missing}
    )

    predictions = run_forecast(history_df)

    assert [row["month"] for row in predictions] == [month(n) for n in range(36, 42)]
    assert [row["forecast"] for row in predictions] == pytest.approx(
        [planted(n) for n in range(36, 42)]
    )


@pytest.mark.parametrize("length, spike", [(24, 2), (36, 35)])
def test_spike_from_duplicates_does_not_bias_forecast(spark, length, spike):
    history_df = create_series_df(
        spark, {n: planted(n) + 5_000 * (n == spike) for n in range(length)}
    )

    expected = [planted(n) for n in range(length, length + 6)]
    assert [row["forecast"] for row in run_forecast(history_df)] == pytest.approx(
        expected
    )


def test_seasonal_peak_is_not_treated_as_outlier(spark):
    history_df = create_series_df(
        spark, {n: 1 + n + 5_000 * (n % 12 == 0) for n in range(36)}
    )

    assert run_forecast(history_df)[0]["forecast"] == pytest.approx(5_037)


TREND_SHAPES = {
    "growth that levels off": lambda n: 100 + 50 * min(n, 10),
    "seasonal growth that levels off late": lambda n: 100
    + 20 * min(n, 19)
    + SEASONAL_PATTERN[n % 12],
    "one step after the first year": lambda n: 100 + 400 * (n >= 12),
    "a later step in a seasonal series": lambda n: 100
    + 400 * (n >= 17)
    + SEASONAL_PATTERN[n % 12],
    "a step down": lambda n: 500 - 400 * (n >= 20),
    "a decline": lambda n: 1_000 - 10 * n + SEASONAL_PATTERN[n % 12],
    "a collapse": lambda n: 430 - 10 * n,
    "a month inflated by copies": lambda n: planted(n) + 5_000 * (n == 27),
    "a large last month": lambda n: 100 + 300 * (n in (23, 35, 41)),
    "noise": lambda n: random.Random(n).randint(80, 120),
}


def test_forecasts_are_bounded_for_all_history_lengths_and_comparable_to_seasonal_naive(
    spark,
):
    rows = [
        (name, length, month(n), float(shape(n)))
        for name, shape in TREND_SHAPES.items()
        for length in range(12, 43)
        for n in range(length)
    ]
    schema = "name string, length int, month timestamp_ntz, total_applications double"
    series_df = create_df(spark, schema, rows)
    keys = ["name", "length"]

    predictions = collect_records(forecast.predict(forecast.fit(series_df, keys), keys))
    backtest_rows = collect_records(
        forecast.backtest(series_df.where("length = 42"), keys)
    )

    assert (len(predictions), len(backtest_rows)) == (
        len(TREND_SHAPES) * 31 * 6,
        len(TREND_SHAPES) * 18,
    )
    for row in predictions:
        recent_values = [TREND_SHAPES[row["name"]](n) for n in range(row["length"])][
            -24:
        ]
        assert min(recent_values) / 2 <= row["forecast"] <= 2 * max(recent_values), row
        assert row["lower_bound"] <= row["forecast"] <= row["upper_bound"], row
    for row in backtest_rows:
        shape = TREND_SHAPES[row["name"]]
        seasonal_naive_mae = np.mean(
            [abs(shape(n) - shape(n - 12)) for n in range(24, 42)]
        )
        assert row["mae"] <= 2 + 1.25 * seasonal_naive_mae, row


@pytest.mark.parametrize("length", [13, 18, 23, 24, 25])
def test_fits_trend_and_seasonality_on_short_history(spark, length):
    predictions = run_forecast(
        create_series_df(spark, {n: planted(n) for n in range(length)})
    )

    expected = [planted(n) for n in range(length, length + 6)]
    assert [row["forecast"] for row in predictions] == pytest.approx(expected)


def test_larger_last_value_widens_interval_without_lowering_forecast(spark):
    def forecast_next_month(last_value):
        return run_forecast(
            create_series_df(spark, {**dict.fromkeys(range(35), 100), 35: last_value})
        )[0]

    small_spike = forecast_next_month(300)
    large_spike = forecast_next_month(400)

    assert 100 <= small_spike["forecast"] <= large_spike["forecast"]
    assert 150 < small_spike["upper_bound"] < large_spike["upper_bound"]


def test_newly_launched_segment_is_forecast_at_current_level(spark):
    predictions = run_forecast(
        create_series_df(spark, {n: 50 * (n >= 12) for n in range(24)})
    )

    assert all(50 == row["forecast"] < row["upper_bound"] for row in predictions)


@pytest.mark.parametrize("length", [14, 36])
@pytest.mark.parametrize("method", [forecast.fit, forecast.fit_pooled])
def test_prediction_interval_covers_about_95_percent_of_holdout(spark, method, length):
    means = [planted(n) / 5 for n in range(length + 6)]
    counts = np.random.default_rng(0).poisson(means, size=(400, len(means)))
    rows = [
        (key, month(n), float(count))
        for (key, n), count in np.ndenumerate(counts[:, :length])
    ]
    series_df = create_df(
        spark, "key int, month timestamp_ntz, total_applications double", rows
    )

    forecast_df = forecast.predict(method(series_df, ["key"]), ["key"]).orderBy(
        "key", "month"
    )

    bounds_pdf = pd.DataFrame(collect_records(forecast_df))
    actual = counts[:, length:].ravel()
    assert (
        0.9
        < np.mean(
            (bounds_pdf.lower_bound <= actual) & (actual <= bounds_pdf.upper_bound)
        )
        < 0.99
    )


def test_pooled_seasonality_improves_forecasts_for_sparse_segments(spark, large_sample):
    series_df = forecast.build_demand_series(
        LoanBook(spark, large_sample).summary(), demand.SEGMENT_KEYS
    )
    unpooled_df = forecast.backtest(
        forecast.fill_gaps(stage(series_df), demand.SEGMENT_KEYS), demand.SEGMENT_KEYS
    )

    pooled_pdf = pd.DataFrame(
        collect_records(demand.segment_forecast_backtest(spark, large_sample))
    )

    assert pooled_pdf.mse.mean() < 0.7 * np.mean(column(unpooled_df, "mse"))
    abs_errors = (pooled_pdf.forecast - pooled_pdf.actual).abs()
    by_segment = abs_errors.groupby(
        [pooled_pdf[key] for key in demand.SEGMENT_KEYS], dropna=False
    )
    assert (
        np.allclose(pooled_pdf.mae, by_segment.transform("mean"))
        and (by_segment.size() == 18).all()
    )
    assert (
        pooled_pdf.mape.isna().any()
        and (pooled_pdf.mape.isna() == pooled_pdf.mape_grade.isna()).all()
    )


def test_pooled_backtest_does_not_leak_future_data_from_other_segments(spark):
    def get_first_fold_forecasts(level_shift):
        noisy_df = create_series_df(
            spark, {n: random.Random(n).randint(0, 9) for n in range(42)}, "thin"
        )
        other_df = create_series_df(
            spark, {n: planted(n) + level_shift * (n >= 24) for n in range(42)}
        )
        backtest_df = forecast.backtest(
            noisy_df.union(other_df), ["name"], method=forecast.fit_pooled
        )
        return column(backtest_df.where("name = 'thin'").orderBy("month"), "forecast")[
            :6
        ]

    assert get_first_fold_forecasts(0) == get_first_fold_forecasts(900)


def test_segment_outlook_matches_forecasts_and_recent_actuals(spark, sample):
    keys = list(demand.SEGMENT_KEYS)

    outlook_df = demand.segment_demand_outlook(spark, sample)

    means_df = (
        demand.segment_demand_forecast(spark, sample).groupBy(keys).avg("forecast")
    )
    assert_same_rows(
        means_df.toDF(*keys, "forecast_avg"),
        collect_records(outlook_df[[*keys, "forecast_avg"]]),
    )
    history = sorted(
        run_report_sql("forecast_input", sample), key=lambda row: row["month"]
    )
    recent_avg = np.mean([row["total_applications"] for row in history[-3:]])
    assert sum(column(outlook_df, "recent_avg")) == pytest.approx(recent_avg)
    for row in collect_records(outlook_df):
        assert (row["change_pct"] is None) == (row["recent_avg"] == 0)
        assert (row["direction"] == "increasing") == (
            row["forecast_avg"] > row["recent_avg"]
        )


def test_trend_only_forecast_requires_twelve_months_of_history(spark):
    assert run_forecast(create_series_df(spark, {n: 50 + n for n in range(11)})) == []

    predictions = run_forecast(create_series_df(spark, {n: 50 + n for n in range(12)}))

    assert [row["forecast"] for row in predictions] == pytest.approx(
        list(range(62, 68))
    )


def test_unseen_calendar_month_falls_back_to_trend(spark):
    history_df = create_series_df(spark, {n: 50 + n for n in range(36) if n % 12 != 1})

    assert run_forecast(history_df)[1]["forecast"] == pytest.approx(87)


def test_declining_forecast_is_floored_at_half_the_historical_minimum(spark):
    predictions = run_forecast(
        create_series_df(spark, {n: 360 - 10 * n for n in range(36)})
    )

    assert all(5 <= row["forecast"] < 10 for row in predictions)


@pytest.mark.parametrize(
    "shape",
    [
        lambda n: 1_000 if n < 24 else 40 * (n % 2),
        lambda n: 40 * (n >= 30),
        lambda n: 240 * (n == 33),
    ],
    ids=["faded", "just launched", "one burst"],
)
def test_pooled_forecast_stays_near_trailing_year_mean(spark, shape):
    models_df = forecast.fit_pooled(
        create_series_df(spark, {n: shape(n) for n in range(36)}), ["name"]
    )

    forecast_avg = np.mean(column(forecast.predict(models_df, ["name"]), "forecast"))

    assert 10 < forecast_avg < 40


def test_backtest_trains_only_up_to_cutoff_and_isolates_series(spark):
    shifted_values = {n: planted(n) + 500 * (n >= 36) for n in range(42) if n != 35}
    short_values = {n: 10 for n in range(20)}
    series_df = create_series_df(spark, shifted_values).union(
        create_series_df(spark, short_values, "short")
    )

    backtest_rows = collect_records(
        forecast.backtest(series_df, ["name"]).orderBy("name", "month")
    )

    months = [n for n in range(24, 42) if n != 35]
    assert [row["forecast"] for row in backtest_rows] == pytest.approx(
        [*map(planted, months), *[10] * 6]
    )
    assert backtest_rows[0]["cutoff_month"] == month(23)
    assert backtest_rows[0]["mae"] == pytest.approx(6 * 500 / 17)
    assert backtest_rows[0]["mse"] == pytest.approx(6 * 500**2 / 17)
    assert (backtest_rows[0]["mape_grade"], backtest_rows[-1]["mape_grade"]) == (
        "Good",
        "Excellent",
    )


def test_forecast_beats_seasonal_naive_on_holdout(spark, large_sample):
    backtest_rows = collect_records(demand.forecast_backtest(spark, large_sample))

    history = run_report_sql("forecast_input", large_sample)
    actual = {row["month"]: row["total_applications"] for row in history}
    months = [row["month"] for row in backtest_rows]
    seasonal_naive_mae = np.mean(
        [abs(actual[m] - actual[m.replace(year=m.year - 1)]) for m in months]
    )
    assert len(backtest_rows) == 18 and backtest_rows[0]["mae"] < seasonal_naive_mae


def test_job_writes_input_model_forecast_and_reports(spark, sample, store):
    result_df = demand.loan_demand_forecast(spark, sample, store)

    get_table = Store(spark, store).table
    history = run_report_sql("forecast_input", sample)
    predictions = collect_records(get_table(ML, "demand_forecast").read())
    assert column(result_df, "row_type") == ["Actual"] * len(history) + ["Forecast"] * 6
    assert_same_rows(get_table(ML, "forecast_input").read(), history)
    assert_same_rows(
        forecast.predict(get_table(MODELS, "loan_demand").read()), predictions
    )
    for name in ("series_readiness", "forecast_backtest", "forecast_summary"):
        report_df = getattr(demand, name)(spark, sample)
        assert_same_rows(get_table(REPORTS, name).read(), collect_records(report_df))

    first_row = collect_records(
        get_table(REPORTS, "forecast_summary").read().orderBy("month")
    )[0]
    recent_rows = sorted(history, key=lambda row: row["month"])[-3:]
    recent_avg = np.mean([row["total_applications"] for row in recent_rows])
    change_pct = 100 * (
        np.mean([row["forecast"] for row in predictions]) / recent_avg - 1
    )
    assert (first_row["month_label"], first_row["change_pct"]) == (
        "Jul 2024",
        pytest.approx(change_pct),
    )
    assert first_row["direction"] == ("increasing" if change_pct > 0 else "decreasing")


@pytest.mark.parametrize("book", ["large_sample", "awkward"])
def test_every_segment_gets_a_plausible_forecast(request, spark, book):
    source = request.getfixturevalue(book)
    keys = list(demand.SEGMENT_KEYS)

    forecast_pdf = pd.DataFrame(
        collect_records(demand.segment_demand_forecast(spark, source))
    )

    summary_pdf = pd.DataFrame(run_report_sql("gold_portfolio_summary", source))
    summary_pdf = summary_pdf.dropna(subset="application_month")
    is_recent = pd.to_datetime(summary_pdf.application_month) >= datetime(2023, 7, 1)
    summary_pdf["usual"] = summary_pdf.total_applications * is_recent / 12
    history_groups, forecast_groups = (
        pdf.groupby(keys, dropna=False) for pdf in (summary_pdf, forecast_pdf)
    )
    assert (
        forecast_groups.size().index.equals(history_groups.size().index)
        and (forecast_groups.size() == 6).all()
    )
    assert forecast_pdf.month.min() == datetime(2024, 7, 1)
    assert forecast_pdf.forecast.between(
        forecast_pdf.lower_bound.clip(0), forecast_pdf.upper_bound
    ).all()
    assert (
        forecast_groups.forecast.max() <= 3 * history_groups.total_applications.max()
    ).all()
    assert (
        forecast_groups.forecast.mean()
        .between(history_groups.usual.sum() / 2, history_groups.usual.sum() * 2)
        .all()
    )


@pytest.mark.parametrize(
    "job",
    [
        demand.loan_demand_forecast,
        demand.segment_demand_forecast,
        demand.segment_forecast_backtest,
        demand.segment_demand_outlook,
    ],
)
def test_empty_input_produces_no_forecast(spark, empty, job):
    assert job(spark, empty).count() == 0
