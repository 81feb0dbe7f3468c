"""Validated season reports, loads, audits and analyses of baseball statistics on Apache Spark."""

__version__ = "0.1.0"
