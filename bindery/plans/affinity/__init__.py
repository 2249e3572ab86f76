"""Catalogue-wide book, author and genre affinity, based on shared readers."""
