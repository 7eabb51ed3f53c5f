"""Queries about clinical-trial participants and their dropout risk."""
