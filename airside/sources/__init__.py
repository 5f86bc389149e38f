"""Data sources and sinks: Parquet, CSV extracts, SQL databases and the shared workspace directory."""
