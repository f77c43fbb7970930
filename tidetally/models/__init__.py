"""Models trained on posts and feeds. Spark aggregates the data; the driver holds only parameters."""
