"""Jobs that detect data quality issues and measure their impact on the reports."""
