"""Models trained on ratings and descriptions, each evaluated on held-out data against a simple baseline."""
