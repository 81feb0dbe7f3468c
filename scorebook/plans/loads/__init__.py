"""Jobs that ingest, merge, refresh and export tables."""
