"""ML jobs: forecasting, induction probability, position clustering and similarity search."""
