"""Table contracts (columns, types and keys) and the data quality checks that enforce them."""
