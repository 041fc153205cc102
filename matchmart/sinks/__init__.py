"""Output sinks for CSV folders, Parquet tables and SQL databases."""
