"""Structured Streaming jobs that incrementally update tables as ledgers arrive."""
