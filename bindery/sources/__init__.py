"""Readers and writers for CSV deliveries, staging tables, audit logs, snapshots and scratch storage."""
