"""Warehouse modelling, incremental tables, data quality and metrics for retail data, on Apache Spark."""

__version__ = "0.1.0"
