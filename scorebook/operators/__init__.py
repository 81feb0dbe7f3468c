"""Generic, skew-tolerant DataFrame operators with no baseball-specific logic."""
