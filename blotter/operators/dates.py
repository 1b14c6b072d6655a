"""Helpers for small date lists, used for partition pruning and column naming."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[date | None]:
    """Collect the distinct values of a date expression in ascending order, nulls first.

    Dates have low cardinality, so the result is small regardless of the row count.
    """
    dates = [value for (value,) in df.select(date_col).distinct().collect()]
    return sorted(dates, key=lambda value: value or date.min)


def is_in_dates(column: str, dates: Sequence[date | None]) -> Column:
    """Build an ``IN`` predicate on date literals. A ``None`` in ``dates`` matches null values."""
    # Build one SQL expression: passing a thousand literals to the JVM one by one takes a second.
    literals = ", ".join(f"DATE '{day}'" for day in dates if day)
    predicate = expr(f"`{column}` IN ({literals})") if literals else lit(False)
    return predicate | col(column).isNull() if None in dates else predicate
