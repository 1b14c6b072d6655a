"""Forecast jobs, backtesting, model selection and accuracy evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    date_format,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from blotter.operators import forecasting, series
from blotter.operators.forecasting import DEFAULT_HORIZON, DEFAULT_ORDER, MIN_MONTHS
from blotter.operators.sarima import SarimaOrder
from blotter.plans.forecasts.trends import (
    build_complete_month_series,
    build_incident_series,
)
from blotter.scratch import checkpoint
from blotter.sources.warehouse import publish
from blotter.workspace import JobResult, Workspace

CITY_POPULATION = 3_800_000
CITY_FORECAST_TABLE = "city_forecast"

# Ordered simplest first, so ties resolve to the smaller model. The first is a random walk.
CANDIDATE_ORDERS = (
    *(
        SarimaOrder(*nonseasonal, *seasonal)
        for seasonal in [(0, 0, 0), (1, 0, 0), (0, 1, 1)]
        for nonseasonal in [(0, 1, 0), (0, 1, 1), (1, 1, 1)]
    ),
    SarimaOrder(0, 0, 0, 0, 1, 1),
    SarimaOrder(1, 0, 0, 0, 1, 1),
    DEFAULT_ORDER,
)


def forecast_city_rate(
    staged: DataFrame,
    workspace: Workspace,
    order: SarimaOrder = DEFAULT_ORDER,
    horizon: int = DEFAULT_HORIZON,
    population: int = CITY_POPULATION,
    ceiling: float | None = 2.0,
) -> JobResult:
    """Forecast citywide monthly incidents per 100,000 residents and publish the fit and forecast.

    Forecasts are clipped to between 0 and ``ceiling`` times the highest observed rate, unless
    ``ceiling`` is ``None``. In-sample fitted values are never clipped.
    """
    rate = series.per_capita(col("incidents"), lit(population))
    rates = build_complete_month_series(staged).withColumn("crime_rate", rate)
    prediction = col("prediction")
    if ceiling is not None:
        max_rate = F.max("crime_rate").over(Window.partitionBy())
        clipped = least(greatest(prediction, lit(0.0)), ceiling * max_rate)
        prediction = when(col("crime_rate").isNull(), clipped).otherwise(prediction)
    forecasts = forecasting.forecast(
        rates, "crime_rate", order=order, horizon=horizon
    ).select(
        "month_period",
        col("month_index").cast("long").alias("sl_no"),
        date_format("month_period", "MMM-yyyy").alias("month_year"),
        "crime_rate",
        prediction.alias("prediction"),
        "fit_status",
    )
    published = publish(workspace.warehouse, CITY_FORECAST_TABLE, forecasts)
    metrics = forecasting.forecast_accuracy(published, "crime_rate").first()
    table_location = workspace.warehouse.location(CITY_FORECAST_TABLE)
    return workspace.finish(
        "forecast_city_rate", published, table=table_location, **metrics.asDict()
    )


def forecast_counts(
    staged: DataFrame,
    workspace: Workspace,
    keys: Sequence[str],
    order: SarimaOrder = DEFAULT_ORDER,
    horizon: int = DEFAULT_HORIZON,
) -> JobResult:
    """Forecast monthly incident counts grouped by ``keys`` and publish them as ``<keys>_forecast``.

    A series is fitted only if it has at least 24 months with incidents.
    """
    forecasts = forecasting.forecast(
        build_complete_month_series(staged, keys),
        "incidents",
        keys,
        order,
        horizon,
        min_active_months=MIN_MONTHS,
    )
    table_name = "_".join([*keys, "forecast"])
    published = publish(workspace.warehouse, table_name, forecasts.drop("month_index"))
    return workspace.finish(
        "forecast_counts", published, table=workspace.warehouse.location(table_name)
    )


def compute_ar_forecasts(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit and forecast each series with ARIMA(1,1,0). ``sl_no`` is the zero-based month index."""
    return forecasting.ar_forecast(
        build_complete_month_series(staged, keys), "incidents", keys
    ).select(
        *keys,
        "month_period",
        col("month_index").cast("long").alias("sl_no"),
        "incidents",
        "phi",
        "prediction",
    )


def compute_ar_accuracy(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the in-sample error of each series' ARIMA(1,1,0) fit over its complete months.

    The last month is set to null instead of dropped, so a single-month series still gets a row.
    """
    masked_count = when(series.months_to_end(keys) > 0, col("incidents"))
    monthly_counts = build_incident_series(staged, keys).withColumn(
        "incidents", masked_count
    )
    fitted = forecasting.ar_forecast(monthly_counts, "incidents", keys, horizon=0)
    return forecasting.forecast_accuracy(fitted, "incidents", keys)


def backtest(
    staged: DataFrame, keys: Sequence[str], order: SarimaOrder = DEFAULT_ORDER
) -> DataFrame:
    """Hold out and forecast each series' latest complete months, alongside two naive baselines."""
    return forecasting.backtest(
        build_complete_month_series(staged, keys), "incidents", keys, order
    )


def select_best_orders(
    monthly_counts: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[SarimaOrder] = CANDIDATE_ORDERS,
) -> DataFrame:
    """Select the SARIMA order with the lowest holdout error for each incident series.

    ``mae`` is that order's mean absolute error over the ``scored_months``; ``default_mae`` is the
    default order's, if it is a candidate. Series too short for a holdout set are omitted.
    """
    scores = forecasting.score_orders(monthly_counts, "incidents", keys, candidates)
    order_name = _order_names_array(candidates)[col("candidate")]
    return scores.groupBy(*keys).agg(
        min_by(order_name, struct(F.round("mae", 9), "candidate")).alias("best_order"),
        F.min("mae").alias("mae"),
        F.min(when(order_name == str(DEFAULT_ORDER), col("mae"))).alias("default_mae"),
        F.max("scored_months").alias("scored_months"),
        count("*").cast("int").alias("candidates"),
    )


def forecast_with_best_orders(
    monthly_counts: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[SarimaOrder] = CANDIDATE_ORDERS,
) -> DataFrame:
    """Refit each series on all its months with its ``best_order``; return the fit and forecast."""
    monthly_counts = checkpoint(monthly_counts)
    best_orders = checkpoint(
        select_best_orders(monthly_counts, keys, candidates).select(*keys, "best_order")
    )
    candidate_index = (
        array_position(_order_names_array(candidates), col("best_order")) - 1
    )
    forecasts = forecasting.forecast_with_orders(
        monthly_counts,
        "incidents",
        keys,
        candidates,
        best_orders.withColumn("candidate", candidate_index),
    )
    return forecasts.drop("month_index").join(best_orders, [*keys], "left")


def evaluate_city_model(
    staged: DataFrame, order: SarimaOrder = DEFAULT_ORDER
) -> DataFrame:
    """Compute the citywide model's in-sample and holdout error.

    In-sample error is optimistic for a model with many coefficients, so two naive baselines are
    also scored on the holdout months. Percentage errors are the same for counts and rates.
    """
    monthly_counts = checkpoint(build_complete_month_series(staged))
    fitted = forecasting.forecast(
        monthly_counts, "incidents", order=order, horizon=0
    ).select("incidents", lit("model_in_sample").alias("method"), "prediction")
    holdout = forecasting.backtest(monthly_counts, "incidents", order=order).select(
        "incidents",
        col("prediction").alias("model_held_out"),
        "naive",
        "seasonal_naive",
    )
    predictions = fitted.unionByName(
        holdout.unpivot("incidents", None, "method", "prediction")
    )
    return forecasting.forecast_accuracy(predictions, "incidents", ["method"])


def _order_names_array(orders: Sequence[SarimaOrder]) -> Column:
    return lit([str(order) for order in orders])
