"""Schema definitions, raw data readers and output storage."""
