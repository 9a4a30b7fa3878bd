"""Sources and sinks: Parquet tables, CSV files, raw CSV export lines and models."""
