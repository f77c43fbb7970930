"""Data sources with explicit schemas: stored tables, live streams and replays."""
