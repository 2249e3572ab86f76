"""Incremental processing between loads: change detection, merges and upserts instead of a full rebuild."""
