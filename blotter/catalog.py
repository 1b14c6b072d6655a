"""Registry of the queries that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.etl import queries as etl
from blotter.plans.forecasts import queries as forecasts
from blotter.plans.quality import queries as quality
from blotter.plans.reports import queries as reports
from blotter.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (etl, quality, reports, forecasts, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
