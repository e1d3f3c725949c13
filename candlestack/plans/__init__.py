"""Composite jobs: ingest, incremental refresh, repair and serving, plus the stored tables."""
