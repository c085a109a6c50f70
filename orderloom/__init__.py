"""Sales-order ingestion, reporting and analysis on Apache Spark."""

__version__ = "0.1.0"
