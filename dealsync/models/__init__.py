"""Models that are trained and applied on Spark."""
