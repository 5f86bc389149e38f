"""User-facing jobs. Each takes a SparkSession and a data directory and returns a result DataFrame."""
