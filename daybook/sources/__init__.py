"""Data sources and sinks: registered Parquet tables, local data and scratch space."""
