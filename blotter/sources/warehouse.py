"""Publish tables to the warehouse. Every write is a full overwrite."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.columns import rename_columns, warehouse_name
from blotter.scratch import materialize
from blotter.sources.folders import OverwriteTable


class Warehouse(Protocol):
    """A storage backend for named tables."""

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return its new rows. If computing ``rows`` fails, it is unchanged."""

    def read(self, table: str) -> DataFrame:
        """Read a table."""

    def location(self, table: str) -> str:
        """Return the location of the table's current data, for use by external tools."""


class FolderWarehouse:
    """A warehouse of Parquet tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Commit the rows as the table's new snapshot."""
        return OverwriteTable(self.spark, f"{self.path}/{table}").replace(rows)

    def read(self, table: str) -> DataFrame:
        """Read the table's latest committed snapshot."""
        return OverwriteTable(self.spark, f"{self.path}/{table}").read()

    def location(self, table: str) -> str:
        """Return the folder of the latest commit, which any Parquet reader can read."""
        return OverwriteTable(self.spark, f"{self.path}/{table}").commits()[-1].path


class ConnectorWarehouse:
    """A warehouse accessed through a Spark connector, such as ``jdbc`` or ``bigquery``.

    ``{table}`` in an option is a placeholder for the table name, as in ``{"dbtable": "crime.{table}"}``.
    The rows are fully materialized before the table is modified; whether the overwrite itself is
    atomic depends on the connector.
    """

    def __init__(self, spark: SparkSession, connector: str, options: Mapping[str, str]):
        self.spark = spark
        self.connector = connector
        self.options = options

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table through the connector."""
        rows = materialize(rows)
        rows.write.format(self.connector).options(**self._for(table)).mode(
            "overwrite"
        ).save()
        return rows

    def read(self, table: str) -> DataFrame:
        """Read the table through the connector."""
        return self.spark.read.format(self.connector).options(**self._for(table)).load()

    def location(self, table: str) -> str:
        """Return ``<connector>:<table>``. Options are omitted because they may contain passwords."""
        return f"{self.connector}:{table}"

    def _for(self, table: str) -> dict[str, str]:
        return {
            key: value.replace("{table}", table) for key, value in self.options.items()
        }


def publish(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Overwrite a table with ``rows``, using warehouse column names such as ``Rpt_Dist_No``.

    Returns the published rows with their original column names.
    """
    return warehouse.replace(table, rename_columns(rows, warehouse_name)).toDF(
        *rows.columns
    )
