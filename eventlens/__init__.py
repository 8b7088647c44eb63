"""Event analytics on Spark: sliding-window rankings, login alerts, order timeouts and ingestion."""

__version__ = "0.1.0"
