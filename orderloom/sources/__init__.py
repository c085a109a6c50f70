"""Data sources and sinks: Parquet tables, the order topic, CSV files and databases."""
