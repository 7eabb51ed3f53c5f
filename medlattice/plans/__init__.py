"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data directory contains one ``<table>.parquet`` file or directory per table in ``medlattice.sources.schemas``.
Queries that run a job or a stream write its output to a scratch directory and return that output. To persist
the results, call the job directly with your own output path.

Where a query can be expressed in SQL, an adjacent ``<query>.sql`` file provides a reference implementation in
DuckDB's dialect, and the tests validate the query against it.
"""
