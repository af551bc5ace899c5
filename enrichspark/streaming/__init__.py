"""Incremental versions of the DE ingestion and the run-status jobs."""
