"""Blotter: ingest, clean, report on and forecast police incident reports with Spark."""

__version__ = "0.1.0"
