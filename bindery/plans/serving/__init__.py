"""Serving layer: views, also-liked recommendations and summaries by book, author and reader."""
