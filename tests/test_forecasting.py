"""Seasonal decomposition and forecasting: recovery of known models and holdout accuracy."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from blotter.catalog import QUERIES
from blotter.operators import forecasting, sarima, series
from blotter.operators.forecasting import DEFAULT_ORDER
from blotter.operators.sarima import SarimaOrder
from blotter.plans.forecasts import outlook
from blotter.plans.reports import delays
from blotter.runs import add_months
from blotter.sources.tables import staged_reports
from tests.comparison import SQL_BY_QUERY, assert_same_table, run_sql, values
from tests.factories import report, make_staged_df

SEASONAL_PATTERN = np.array(
    [-30, -25, -10, 0, 10, 25, 30, 25, 10, 0, -10, -25], dtype=float
)
SERIES_SCHEMA = "k string, month_period date, month_index int, incidents double"


def seasonal(num_months: int, seed: int, noise: float = 3) -> np.ndarray:
    return (
        200
        + np.resize(SEASONAL_PATTERN, num_months)
        + np.random.default_rng(seed).normal(0, noise, num_months)
    )


def make_series_df(spark, **series_by_key):
    rows = [
        (key, add_months(date(2020, 3, 1), index), index, float(value))
        for key, observations in series_by_key.items()
        for index, value in enumerate(observations)
    ]
    return spark.createDataFrame(rows, SERIES_SCHEMA)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values("month_period", ignore_index=True)


def beats_naive_forecast(observed: pd.Series, predictions: pd.Series) -> bool:
    return ((observed - predictions) ** 2).sum() < (observed.diff() ** 2).sum()


def mean_absolute_error(predictions, observed) -> float:
    return np.abs(predictions - observed).mean()


@pytest.mark.parametrize("season", [SEASONAL_PATTERN, np.array([3.0, -1, -2, 5, -5])])
def test_decompose_has_zero_residual_for_linear_trend_and_fixed_seasonality(
    spark, season
):
    trend = 100 + 2.5 * np.arange(40)
    seasonality = np.resize(season, 40)
    half_window = len(season) // 2
    series_df = make_series_df(
        spark, long=trend + seasonality, short=trend[: 2 * len(season) - 1]
    )
    components_pdf = table(
        series.decompose(series_df, "incidents", ["k"], period=len(season))
    )
    long_pdf = components_pdf[components_pdf.k == "long"]
    short_pdf = components_pdf[components_pdf.k == "short"]
    np.testing.assert_allclose(long_pdf.trend.dropna(), trend[half_window:-half_window])
    np.testing.assert_allclose(long_pdf.seasonal, seasonality)
    assert set(long_pdf.residual.dropna()) == {0}
    assert short_pdf[["trend", "seasonal", "residual"]].isna().all(axis=None)


def test_sarima_fit_recovers_innovations_of_known_model():
    innovations = np.random.default_rng(8).normal(size=1500)
    diffs = np.zeros_like(innovations)
    for t in range(14, len(innovations)):
        ar_term = 0.5 * diffs[t - 1] + 0.6 * diffs[t - 12] - 0.3 * diffs[t - 13]
        diffs[t] = (
            ar_term
            + innovations[t]
            + 0.4 * innovations[t - 1]
            + 0.2 * innovations[t - 2]
        )
    levels = diffs.cumsum()
    (predictions,), (converged,) = sarima.predict(
        levels[None], SarimaOrder(1, 1, 2, 1, 0, 0), horizon=0
    )
    assert converged
    assert np.std((levels - predictions - innovations)[50:]) < 0.08


def test_differencing_alone_extrapolates_linear_trend_and_seasonality_exactly():
    levels = 50 + 3 * np.arange(43) + np.resize(SEASONAL_PATTERN, 43)
    (predictions,), _ = sarima.predict(
        levels[None, :36], SarimaOrder(0, 1, 0, 0, 1, 0), horizon=7
    )
    np.testing.assert_allclose(predictions[13:], levels[13:])
    np.testing.assert_allclose(predictions[:13], [np.nan, *levels[:12]])


def test_sarima_fit_is_independent_of_other_series_in_batch():
    batch = np.stack([seasonal(47, seed, noise=seed) for seed in range(1, 9)])
    batch_predictions, _ = sarima.predict(batch, DEFAULT_ORDER, 7)
    single_predictions, _ = sarima.predict(batch[3:4], DEFAULT_ORDER, 7)
    np.testing.assert_allclose(batch_predictions[3], single_predictions[0])


def test_degenerate_series_do_not_fail_other_series(spark):
    series_df = make_series_df(
        spark,
        usual=seasonal(36, 1),
        constant=[5] * 36,
        sparse=[0, 0, 4] * 12,
        short=[3, 8],
        broken=[*seasonal(20, 2), np.inf, *seasonal(15, 2)],
    )
    forecast_df = forecasting.forecast(
        series_df, "incidents", ["k"], horizon=2, min_active_months=24
    )
    assert dict(forecast_df.select("k", "fit_status").distinct().collect()) == {
        "usual": "ok",
        "constant": "ok",
        "sparse": "short_series",
        "short": "short_series",
        "broken": "not_converged",
    }
    short_rows = values(
        forecast_df.where("k = 'short'"), "month_index", "incidents", "prediction"
    )
    assert short_rows == [(0, 3, None), (1, 8, 3), (2, None, 8), (3, None, 8)]
    assert (
        values(forecast_df.where("k = 'constant'"), "prediction") == [None] + [5] * 37
    )


def test_backtest_predicts_holdout_months_without_leakage(spark):
    observed = seasonal(55, 3)
    series_df = make_series_df(
        spark, usual=observed, changed=[*observed[:-7], *[0] * 7], short=observed[:30]
    )
    backtest_pdf = table(forecasting.backtest(series_df, "incidents", ["k"]))
    usual_pdf = backtest_pdf[backtest_pdf.k == "usual"]
    changed_pdf = backtest_pdf[backtest_pdf.k == "changed"]
    assert set(backtest_pdf.k) == {"usual", "changed"}
    assert list(usual_pdf.horizon) == list(range(1, 8))
    np.testing.assert_allclose(usual_pdf.prediction, changed_pdf.prediction)
    np.testing.assert_allclose(usual_pdf.incidents, observed[-7:])
    np.testing.assert_allclose(usual_pdf.seasonal_naive, observed[-19:-12])
    assert set(usual_pdf.naive) == {observed[-8]}
    assert (
        mean_absolute_error(usual_pdf.prediction, usual_pdf.incidents)
        < mean_absolute_error(usual_pdf.naive, usual_pdf.incidents) / 2
    )


def test_order_search_selects_seasonal_order_and_forecasts_with_it(spark):
    full_series = seasonal(67, 4)
    series_df = make_series_df(
        spark, seasonal=full_series[:60], flat=[9] * 60, short=[1, 2]
    )
    best_by_key = {
        row.k: row for row in outlook.select_best_orders(series_df, ["k"]).collect()
    }
    assert best_by_key.keys() == {"seasonal", "flat"}
    assert best_by_key["flat"].best_order == "(0,1,0)(0,0,0,12)"
    assert not best_by_key["seasonal"].best_order.endswith("(0,0,0,12)")
    assert best_by_key["seasonal"].mae <= best_by_key["seasonal"].default_mae

    tuned_pdf = table(outlook.forecast_with_best_orders(series_df, ["k"]))
    assert (
        mean_absolute_error(
            tuned_pdf[tuned_pdf.k == "seasonal"].prediction[-7:], full_series[60:]
        )
        < 6
    )
    assert set(tuned_pdf[tuned_pdf.k == "short"].fit_status) == {"short_series"}


def test_city_forecast_is_published_and_scored(spark, any_data, workspace):
    result = outlook.forecast_city_rate(staged_reports(spark, any_data), workspace)
    forecast_pdf = table(result.rows)
    counts = table(QUERIES["city_seasonal_decompose"](spark, any_data)).incidents[:-1]

    np.testing.assert_allclose(forecast_pdf.crime_rate, [*counts / 38, *[np.nan] * 7])
    assert list(forecast_pdf.sl_no) == list(range(len(counts) + 7))
    assert list(forecast_pdf.month_year) == [
        f"{month:%b-%Y}" for month in forecast_pdf.month_period
    ]
    assert (
        forecast_pdf.prediction[-7:].between(0, 2 * forecast_pdf.crime_rate.max()).all()
    )
    assert result.rows.where("prediction IS NULL").count() == 1
    assert beats_naive_forecast(forecast_pdf.crime_rate, forecast_pdf.prediction)

    mape = (
        100
        * (
            (forecast_pdf.crime_rate - forecast_pdf.prediction).abs()
            / forecast_pdf.crime_rate
        ).mean()
    )
    assert result.figures["accuracy"] == pytest.approx(100 - mape, abs=0.005)
    assert "Crime_Rate" in workspace.warehouse.read(outlook.CITY_FORECAST_TABLE).columns
    mape_by_method = dict(
        values(QUERIES["city_forecast_scores"](spark, any_data), "method", "mape")
    )
    assert mape_by_method.keys() == {
        "model_in_sample",
        "model_held_out",
        "naive",
        "seasonal_naive",
    }
    assert mape_by_method["model_in_sample"] == pytest.approx(mape)


def test_city_forecast_does_not_diverge_without_clipping(spark, medium_data, workspace):
    staged_df = staged_reports(spark, medium_data)
    forecast_pdf = table(
        outlook.forecast_city_rate(staged_df, workspace, ceiling=None).rows
    )
    assert (
        forecast_pdf.prediction[1:].between(0, 2 * forecast_pdf.crime_rate.max()).all()
    )


def test_city_forecast_clips_only_future_months(spark, workspace):
    dates = [
        add_months(date(2020, 1, 1), month)
        for month in range(31)
        for _ in range(31 - month)
    ]
    downtrend_df = make_staged_df(
        spark, [report(str(n), date_occ=day) for n, day in enumerate(dates)]
    )
    unclipped_pdf, clipped_pdf = (
        table(
            outlook.forecast_city_rate(
                downtrend_df, workspace, SarimaOrder(0, 2, 0), ceiling=ceiling
            ).rows
        )
        for ceiling in (None, 0.01)
    )
    assert unclipped_pdf.prediction.min() < 0
    np.testing.assert_array_equal(
        clipped_pdf.prediction[:-7], unclipped_pdf.prediction[:-7]
    )
    np.testing.assert_allclose(
        clipped_pdf.prediction[-7:], unclipped_pdf.prediction[-7:].clip(0, 0.31 / 38)
    )


def test_fit_reports_not_converged_at_max_steps():
    _, statuses = sarima.predict_counts(
        [seasonal(47, 1)], [DEFAULT_ORDER], 7, max_steps=1
    )
    assert statuses == ["not_converged"]


def test_fits_one_model_per_area_and_offence_with_enough_active_months(spark, any_data):
    forecast_pdf = table(QUERIES["area_offence_forecasts"](spark, any_data))
    assert forecast_pdf.fit_status.eq("ok").any()
    for _, group_pdf in forecast_pdf.groupby(["area", "crm_cd"]):
        if group_pdf.incidents.gt(0).sum() >= 24:
            assert beats_naive_forecast(group_pdf.incidents, group_pdf.prediction)
        else:
            assert set(group_pdf.fit_status) == {"short_series"}
            assert group_pdf.prediction.equals(group_pdf.incidents.ffill().shift())


def test_backtest_holds_out_last_seven_full_months_per_area(spark, any_data):
    expected_sql = f"""
        SELECT area, month_period, horizon, incidents,
               lag(incidents, horizon) OVER in_order AS naive,
               lag(incidents, 12) OVER in_order AS seasonal_naive
        FROM (SELECT *, 8 - row_number() OVER (PARTITION BY area ORDER BY month_period DESC)::INT
                        AS horizon FROM ({SQL_BY_QUERY["area_monthly_rates"]}))
        WINDOW in_order AS (PARTITION BY area ORDER BY month_period) QUALIFY horizon > 0"""
    backtest_df = QUERIES["forecast_backtest"](spark, any_data)
    assert_same_table(backtest_df.drop("prediction"), run_sql(expected_sql, any_data))
    forecast_pdf = table(backtest_df)
    monthly_pdf = run_sql(SQL_BY_QUERY["area_monthly_rates"], any_data).to_pandas()
    train_by_area = (
        monthly_pdf[monthly_pdf.month_period < forecast_pdf.month_period.min()]
        .groupby("area")
        .incidents
    )
    deviation = (
        forecast_pdf.prediction - forecast_pdf.area.map(train_by_area.mean())
    ).abs()
    assert np.isfinite(deviation).all()
    assert (deviation <= forecast_pdf.area.map(train_by_area.max())).mean() >= 0.8


def test_nowcast_is_closer_to_final_counts_than_partial_counts(spark, medium_data):
    staged_df = staged_reports(spark, medium_data)
    final_by_month = (
        table(delays.nowcast_monthly_counts(staged_df))
        .set_index("month_period")
        .reported
    )
    nowcast_pdf = table(
        delays.nowcast_monthly_counts(staged_df.where("date_rptd < '2022-07-10'"))
    ).tail(6)
    final_counts = nowcast_pdf.month_period.map(final_by_month)
    assert (
        mean_absolute_error(nowcast_pdf.expected_incidents, final_counts)
        < mean_absolute_error(nowcast_pdf.reported, final_counts) / 2
    )


def test_nowcast_ignores_outlier_report_date(spark, small_data):
    staged_df = staged_reports(spark, small_data)
    with_outlier_df = staged_df.union(
        make_staged_df(spark, [report(date_rptd="2032-05-05")])
    )
    assert_same_table(
        delays.nowcast_monthly_counts(with_outlier_df),
        delays.nowcast_monthly_counts(staged_df),
    )


def test_nowcast_matches_hand_computed_reporting_triangle(spark):
    # Keyed by (occurrence month, report month). The development factors are 15/10 and then 8/6.
    triangle = {
        (1, 1): 4,
        (1, 2): 2,
        (1, 3): 2,
        (2, 2): 6,
        (2, 3): 3,
        (3, 3): 5,
        (3, 4): 9,
    }
    reports = [
        report(
            str(n),
            date_occ=date(2023, occurrence_month, 1),
            date_rptd=date(2023, report_month, 9),
        )
        for (occurrence_month, report_month), count in {**triangle, (5, 5): 9}.items()
        for n in range(count)
    ]
    nowcast_pdf = table(
        delays.nowcast_monthly_counts(
            make_staged_df(spark, reports), as_of="2023-04-20"
        )
    )
    actual = nowcast_pdf[
        ["months_observed", "reported", "completeness", "expected_incidents"]
    ]
    np.testing.assert_allclose(
        actual, [[2, 8, 1, 8], [1, 9, 0.75, 12], [0, 5, 0.5, 10]]
    )
