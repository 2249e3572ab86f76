"""Data profiling for loads and ratings: malformed deliveries, duplicates, drift, dropped rows, conflicts and skew."""
