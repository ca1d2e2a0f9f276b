"""Data sources and sinks: feed files, Parquet folders, the catalog and JDBC."""
