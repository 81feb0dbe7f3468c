"""Output sinks: CSV files and directories, object store buckets, and Parquet tables."""
