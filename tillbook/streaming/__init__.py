"""Structured Streaming jobs that incrementally update tables as messages and records arrive."""
