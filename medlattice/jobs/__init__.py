"""Batch jobs that read from source paths and publish to a store. All are safe to rerun after an interruption."""
