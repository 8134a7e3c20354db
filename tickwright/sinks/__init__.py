"""Table sinks backed by plain Parquet or CSV. Interrupted writes are safe to retry; each table has a single writer."""
