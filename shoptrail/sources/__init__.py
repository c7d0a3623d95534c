"""Data sources and sinks: topics, Parquet tables, text logs and working directories."""
