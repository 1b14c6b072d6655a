"""Monthly incident series, per-capita rates, seasonal decomposition and anomaly detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blotter.operators import series
from blotter.operators.incidents import count_incidents


def build_incident_series(staged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count incidents by month of occurrence and source columns ``keys``, filling in any gaps."""
    return series.fill_missing_months(
        count_incidents(staged, *map(col, keys), "month_period"), keys
    )


def build_complete_month_series(
    staged: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return `build_incident_series` without the last month, whose reports are still arriving."""
    return series.drop_last_months(build_incident_series(staged, keys), keys)


def compute_area_rates(staged: DataFrame, residents: DataFrame) -> DataFrame:
    """Join each area's complete months to ``residents`` and add incidents per 100,000 residents."""
    rate = series.per_capita(col("incidents"), col("residents"))
    monthly_counts = build_complete_month_series(staged, ["area"]).join(
        residents, "area", "left"
    )
    return monthly_counts.withColumn("rate_per_100k", rate)


def decompose_incident_series(staged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Decompose each series' monthly counts into trend, seasonal and residual components."""
    return series.decompose(
        build_incident_series(staged, keys), "incidents", keys
    ).drop("month_index")


def detect_seasonal_anomalies(
    staged: DataFrame, keys: Sequence[str], threshold: float = 2.5
) -> DataFrame:
    """Return the months whose absolute residual exceeds ``threshold`` standard deviations."""
    anomalies = series.detect_anomalies(
        decompose_incident_series(staged, keys), keys, threshold
    )
    return anomalies.drop("trend", "seasonal")
