"""Per-series forecasting and forecast evaluation for monthly time series.

Spark builds the series and distributes them across the cluster. Each task receives complete series,
as arrays with one value per calendar month, and fits them independently.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_remove,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    pandas_udf,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructField

from blotter.operators.sarima import MAX_STEPS, SarimaOrder, predict_counts
from blotter.operators.series import (
    MONTHS_PER_YEAR,
    lag_months,
    months_to_end,
    zero_if_negligible,
)

DEFAULT_ORDER = SarimaOrder(5, 1, 10, 6, 0, 0, MONTHS_PER_YEAR)
DEFAULT_HORIZON = 7
MIN_MONTHS = 2 * MONTHS_PER_YEAR


def forecast(
    series: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    order: SarimaOrder = DEFAULT_ORDER,
    horizon: int = DEFAULT_HORIZON,
    min_active_months: int = 0,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Extend each series by ``horizon`` months and add a seasonal ARIMA ``prediction``.

    The prediction is null for the first month, the one-step-ahead fit for other observed months,
    and the forecast after that. Predictions are not clipped, so they can be negative.

    ``fit_status`` is ``ok``, ``not_converged`` after ``max_steps``, or ``short_series`` for a
    series with less than two years of data or fewer than ``min_active_months`` non-zero months.
    Short series fall back to a naive forecast that repeats the latest value.
    """
    values = col("values")
    active_months = size(array_remove(values, 0.0))
    has_enough_data = (size(values) >= MIN_MONTHS) & (
        active_months >= min_active_months
    )
    packed_df = _pack_series(series, value_col, keys).withColumn(
        "candidate", when(has_enough_data, 0)
    )
    return _fit_and_forecast(
        packed_df, series.schema[value_col], keys, [order], horizon, max_steps
    )


def forecast_with_orders(
    series: DataFrame,
    value_col: str,
    keys: Sequence[str],
    orders: Sequence[SarimaOrder],
    selections: DataFrame,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Like `forecast`, using each series' ``candidate`` in ``selections`` to index ``orders``.

    A series with no selected candidate is treated as a short series.
    """
    packed_df = _pack_series(series, value_col, keys).join(
        selections.select(*keys, "candidate"), [*keys], "left"
    )
    return _fit_and_forecast(packed_df, series.schema[value_col], keys, orders, horizon)


def backtest(
    series: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    order: SarimaOrder = DEFAULT_ORDER,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Hold out each series' last ``horizon`` months and forecast them from the preceding months.

    Returns the model's ``prediction`` and two baselines: the last training value (``naive``) and
    the value a year earlier (``seasonal_naive``). Series with less than two years of training data
    are excluded.
    """
    values = col("values")
    train_size = size(values) - horizon
    fit = _make_predictor([order], horizon)(F.slice(values, 1, train_size), lit(0))
    month_index = train_size + col("step")

    def value_at(index: Column) -> Column:
        return get(values, index).cast(series.schema[value_col].dataType)

    return (
        _repartition_series(
            _pack_series(series, value_col, keys).where(train_size >= MIN_MONTHS), keys
        )
        .withColumn("forecasts", F.slice(fit["predictions"], -horizon, horizon))
        .select("*", posexplode_outer("forecasts").alias("step", "prediction"))
        .select(
            *keys,
            add_months("first_month", month_index).alias("month_period"),
            (col("step") + 1).alias("horizon"),
            value_at(month_index).alias(value_col),
            value_at(train_size - 1).alias("naive"),
            value_at(month_index - MONTHS_PER_YEAR).alias("seasonal_naive"),
            "prediction",
        )
    )


def score_orders(
    series: DataFrame,
    value_col: str,
    keys: Sequence[str],
    orders: Sequence[SarimaOrder],
    horizon: int = DEFAULT_HORIZON,
    folds: int = 2,
) -> DataFrame:
    """Compute the mean absolute error per series and order with rolling-origin cross-validation.

    Fold ``k`` trains on all but the last ``k * horizon`` months and is scored on the next
    ``horizon`` months. Folds with less than two years of training data are skipped. Returns one row
    per series and ``candidate`` (an index into ``orders``) with its ``mae`` and ``scored_months``.
    """
    values = col("values")
    train_size = size(values) - col("fold") * horizon
    fit = _make_predictor(orders, horizon)(
        F.slice(values, 1, train_size), col("candidate")
    )
    trials_df = (
        _pack_series(series, value_col, keys)
        .withColumn("fold", explode(sequence(lit(1), lit(folds))))
        .where(train_size >= MIN_MONTHS)
        .withColumn("candidate", explode(sequence(lit(0), lit(len(orders) - 1))))
    )
    abs_error = F.abs(col("prediction") - get(values, train_size + col("step")))
    return (
        _repartition_series(trials_df, [*keys, "candidate"])
        .withColumn("forecasts", F.slice(fit["predictions"], -horizon, horizon))
        .select("*", posexplode_outer("forecasts").alias("step", "prediction"))
        .groupBy(*keys, "candidate")
        .agg(avg(abs_error).alias("mae"), count("*").cast("int").alias("scored_months"))
    )


def ar_forecast(
    series: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Like `forecast` for ARIMA(1,1,0), fitted by least squares using only window functions.

    Each month's first difference is predicted as ``phi`` times the previous difference.
    """
    series_window = Window.partitionBy(*keys)
    observed = col(value_col)
    diff = col("change")
    prev_diff = col("earlier_change")
    phi, step = col("phi"), col("step")
    sum_squares = F.sum(when(diff.isNotNull(), prev_diff**2))
    slope = try_divide(
        F.sum(diff * prev_diff).over(series_window), sum_squares.over(series_window)
    )
    last_step = when(col("to_end") == 0, horizon).otherwise(0)
    fitted = observed - diff + phi * coalesce(prev_diff, lit(0.0))
    phi_power_sum = aggregate(
        array_repeat(phi, step), lit(0.0), lambda acc, x: (acc + 1) * x
    )
    prediction = when(step == 0, fitted).otherwise(observed + phi_power_sum * diff)
    return (
        series.withColumn(
            "change", (observed - lag_months(value_col, 1, keys)).cast("double")
        )
        .withColumn("earlier_change", lag_months("change", 1, keys))
        .withColumns({"phi": coalesce(slope, lit(0.0)), "to_end": months_to_end(keys)})
        .withColumn("step", explode(sequence(lit(0), last_step)))
        .select(
            *keys,
            add_months("month_period", step).alias("month_period"),
            (col("month_index") + step).alias("month_index"),
            when(step == 0, observed).alias(value_col),
            phi,
            zero_if_negligible(prediction).alias("prediction"),
        )
    )


def forecast_accuracy(
    forecasts: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each series' mean absolute percentage error (MAPE) and ``accuracy`` (100 - MAPE).

    Only months with a prediction and a positive observed value are scored.
    """
    observed = col(value_col)
    pct_error = when(observed > 0, 100 * F.abs(observed - col("prediction")) / observed)
    return forecasts.groupBy(*keys).agg(
        count(pct_error).cast("int").alias("scored_months"),
        avg(pct_error).alias("mape"),
        F.round(100 - avg(pct_error), 2).alias("accuracy"),
    )


def _pack_series(series: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Aggregate each series into one row: its keys, ``first_month`` and ordered ``values``."""
    month_struct = struct("month_index", col(value_col).cast("double").alias("value"))
    packed_df = series.groupBy(*keys).agg(
        F.min("month_period").alias("first_month"),
        sort_array(collect_list(month_struct))["value"].alias("values"),
    )
    return packed_df.where(size("values") > 0)


def _fit_and_forecast(
    packed_df: DataFrame,
    value_field: StructField,
    keys: Sequence[str],
    orders: Sequence[SarimaOrder],
    horizon: int,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit each packed series and explode its values and predictions to one row per month."""
    return (
        _repartition_series(packed_df, keys)
        .withColumn(
            "fit", _make_predictor(orders, horizon, max_steps)("values", "candidate")
        )
        .select("*", posexplode("fit.predictions").alias("month_index", "prediction"))
        .select(
            *keys,
            add_months("first_month", "month_index").alias("month_period"),
            "month_index",
            get("values", "month_index")
            .cast(value_field.dataType)
            .alias(value_field.name),
            when(col("month_index") > 0, col("prediction")).alias("prediction"),
            col("fit.status").alias("fit_status"),
        )
    )


def _repartition_series(packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition the series round-robin to parallelise model fitting.

    Fitting is CPU-heavy but the data is small, so Spark would otherwise use very few tasks.
    Repartitioning by key would not be reliable, as the optimizer may remove it as redundant.
    """
    if not keys:
        return packed_df
    return packed_df.repartition(packed_df.sparkSession.sparkContext.defaultParallelism)


def _make_predictor(
    orders: Sequence[SarimaOrder], horizon: int, max_steps: int = MAX_STEPS
):
    """Build a pandas UDF of a series' values and an index into ``orders`` (null skips the fit)."""
    orders_by_index = dict(enumerate(orders))

    @pandas_udf("predictions array<double>, status string")
    def fit_and_predict(values: pd.Series, order_indices: pd.Series) -> pd.DataFrame:
        selected_orders = list(map(orders_by_index.get, order_indices))
        predictions, statuses = predict_counts(
            list(values), selected_orders, horizon, max_steps
        )
        return pd.DataFrame({"predictions": predictions, "status": statuses})

    return fit_and_predict
