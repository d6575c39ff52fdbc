"""Data sources: Parquet tables, message topics and incremental loads from a feed."""
