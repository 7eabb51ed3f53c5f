"""Structured Streaming jobs that keep stored tables up to date.

Source data can arrive arbitrarily late, so no job uses a watermark and late rows are always applied. Each job stores
its checkpoint under its output directory and resumes from it when restarted with the same directory.
"""
