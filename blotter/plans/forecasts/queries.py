"""Time series, forecast and model queries that run against the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.forecasts import late_reports, outlook, trends
from blotter.sources.tables import read_table, staged_reports
from blotter.workspace import Workspace


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly incident series for each area and offence code."""
    return trends.build_incident_series(
        staged_reports(spark, data_dir), ["area", "crm_cd"]
    )


def area_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidents per 100,000 residents for each area and complete month."""
    residents = read_table(spark, data_dir, "area_residents")
    return trends.compute_area_rates(staged_reports(spark, data_dir), residents).drop(
        "month_index"
    )


def city_seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose citywide monthly incidents into trend, seasonal and residual components."""
    return trends.decompose_incident_series(staged_reports(spark, data_dir))


def district_seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly incidents per reporting district into trend, seasonality and residual."""
    return trends.decompose_incident_series(
        staged_reports(spark, data_dir), ["rpt_dist_no"]
    )


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months where an area's incident count deviates sharply from trend and seasonality."""
    return trends.detect_seasonal_anomalies(staged_reports(spark, data_dir), ["area"])


def city_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the citywide monthly crime rate with its fit and seven-month forecast."""
    return outlook.forecast_city_rate(
        staged_reports(spark, data_dir), Workspace.fresh(spark)
    ).rows


def area_offence_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the fit and seven-month forecast for each area and offence code."""
    staged = staged_reports(spark, data_dir)
    return outlook.forecast_counts(
        staged, Workspace.fresh(spark), ["area", "crm_cd"]
    ).rows


def district_ar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ARIMA(1,1,0) fit and seven-month forecast for each reporting district."""
    return outlook.compute_ar_forecasts(
        staged_reports(spark, data_dir), ["rpt_dist_no"]
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-sample MAPE and accuracy of each area's ARIMA(1,1,0) fit."""
    return outlook.compute_ar_accuracy(staged_reports(spark, data_dir), ["area"])


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the SARIMA model and two naive baselines on a seven-month holdout per area."""
    return outlook.backtest(staged_reports(spark, data_dir), ["area"])


def forecast_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best SARIMA order for each area and compare it with the default order."""
    monthly_counts = trends.build_complete_month_series(
        staged_reports(spark, data_dir), ["area"]
    )
    return outlook.select_best_orders(monthly_counts, ["area"])


def tuned_area_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's fit and seven-month forecast using its best SARIMA order."""
    monthly_counts = trends.build_complete_month_series(
        staged_reports(spark, data_dir), ["area"]
    )
    return outlook.forecast_with_best_orders(monthly_counts, ["area"])


def city_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the citywide model's in-sample and holdout accuracy, with two naive baselines."""
    return outlook.evaluate_city_model(staged_reports(spark, data_dir))


def late_report_model(
    spark: SparkSession, data_dir: str, train_before: date | str = "2023-01-01"
) -> DataFrame:
    """Predict the probability that each recent incident is reported more than a week late."""
    staged = staged_reports(spark, data_dir)
    return late_reports.score_late_reports(
        staged, Workspace.fresh(spark), train_before
    ).rows
