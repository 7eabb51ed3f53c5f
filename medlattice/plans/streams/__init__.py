"""Streaming queries that process all available input in a data directory and return their output table."""
