"""Queries about the hospital's claims and revenue."""
