"""Data quality checks, source reconciliation and checksums for a stored model."""
