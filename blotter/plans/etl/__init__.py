"""Batch ETL jobs that extract, stage, clean, merge and publish reports."""
