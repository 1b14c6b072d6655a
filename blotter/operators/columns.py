"""Column-level operators: schema conformance, renaming and dropping all-null columns."""

import re
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructField, StructType

from blotter.functions.convert import try_cast_string
from blotter.schema import TEXT


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by the ``schema`` columns matched by name and cast.

    Missing columns and values that cannot be cast become null. All other columns are dropped.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_field(field: StructField) -> Column | str:
        source_type = source_types.get(field.name)
        if source_type == field.dataType:
            return field.name
        if source_type == TEXT:
            return try_cast_string(col(field.name), field.dataType).alias(field.name)
        value = lit(None) if source_type is None else col(field.name)
        return value.try_cast(field.dataType.simpleString()).alias(field.name)

    return df.select(*keep, *map(cast_field, schema))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def dataframe_from_values(
    spark: SparkSession, name: str, values: Sequence
) -> DataFrame:
    """Create a single-column DataFrame from literal values, such as column names or run dates."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(name)
    )


def display_name(name: str) -> str:
    """Format a column name for display, e.g. ``Date Reported`` or ``Part 1-2``."""
    return re.sub(r"(?<=\d)_(?=\d)", "-", name).replace("_", " ").title()


def warehouse_name(name: str) -> str:
    """Return the display name as a warehouse identifier, e.g. ``Date_Reported`` or ``Part_1_2``."""
    return re.sub("[ -]", "_", display_name(name))


def rename_columns(
    df: DataFrame, rename_fn: Callable[[str], str], keep: Sequence[str] = ()
) -> DataFrame:
    """Rename all columns not in ``keep``. Raise ``ValueError`` if names collide, ignoring case."""
    new_names = [name if name in keep else rename_fn(name) for name in df.columns]
    duplicates = [
        name for name, count in Counter(map(str.lower, new_names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"Several columns would be named {duplicates}")
    return df.toDF(*new_names)


def non_null_counts(columns: Sequence[str]) -> list[Column]:
    """Return a non-null count aggregate for each column, aliased to the column name."""
    return [F.count(f"`{name}`").alias(name) for name in columns]


def drop_all_null_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop all-null columns, except those in ``keep``. An empty DataFrame keeps all its columns."""
    row_count, *column_counts = df.agg(
        F.count("*"), *non_null_counts(df.columns)
    ).first()
    null_columns = {
        name
        for name, count in zip(df.columns, column_counts)
        if row_count and not count
    }
    return df.drop(*null_columns.difference(keep))
