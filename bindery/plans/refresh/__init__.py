"""Full refresh: rebuild the model from staging and publish it atomically."""
