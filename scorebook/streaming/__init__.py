"""Structured Streaming jobs that update results as Parquet files arrive in an inbox directory."""
