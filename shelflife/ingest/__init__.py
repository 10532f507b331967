"""Incremental ingestion after the initial load: CSV lines, new activity and catalogue corrections."""
