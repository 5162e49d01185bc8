"""Data sources and sinks: input directories, the Parquet store and JDBC databases."""
