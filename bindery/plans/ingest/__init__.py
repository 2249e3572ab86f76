"""Ingestion of CSV deliveries into staging, with an audit record for each run."""
