"""Bronze layer: exactly-once ingestion of raw source data."""
