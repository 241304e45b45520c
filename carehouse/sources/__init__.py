"""Data sources and sinks: Parquet and CSV files, remote schemas and stored tables."""
