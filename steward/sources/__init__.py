"""Readers and sinks: Parquet, JDBC and document stores in, typed targets out."""
