"""Fuzzy matching for cases that exact keys cannot resolve: editions, misspelt titles, ambiguous records and author names."""
