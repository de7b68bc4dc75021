"""Models trained on the feed, with feature aggregation and fitting done in Spark."""
