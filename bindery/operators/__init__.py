"""Generic DataFrame operators, configured through arguments and free of book-specific logic."""
