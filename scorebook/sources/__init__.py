"""Data sources: Parquet directories, a relational database and delivered CSV text."""
