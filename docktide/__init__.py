"""Bike-share station telemetry on Spark, from feed ingestion to reports and alerts."""

__version__ = "0.1.0"
