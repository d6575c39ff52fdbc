"""Sinks for Parquet tables, a relational database, a search index and CSV exports."""
