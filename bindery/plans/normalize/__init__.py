"""Build the eight tables of the normalized model from resolved books and ratings."""
