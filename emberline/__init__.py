"""Sensor telemetry on Spark: from landed JSON files to clean readings, overheat alerts and fleet reports."""

__version__ = "0.1.0"
