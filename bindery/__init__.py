"""Bindery turns raw book-rating and catalogue feeds into an audited, normalized model on Spark."""

__version__ = "0.1.0"
