"""Running counts, distinct sets and rankings over streams of text lines and posts, on Spark."""

__version__ = "0.1.0"
