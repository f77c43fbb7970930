"""Plain Parquet directories on shared storage, with idempotent writes."""
