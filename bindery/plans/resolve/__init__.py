"""Deduplication and conflict resolution: one rating per book and user, one record per book."""
