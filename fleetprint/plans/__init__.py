"""Predefined jobs that run against a data directory.

Each job takes a Spark session and the directory containing the ``fleetprint.sources.tables``
tables, and returns a DataFrame. Batch jobs that write output also accept ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.

Each ``<topic>_sql`` module reimplements the jobs in ``<topic>`` as single-node DuckDB SQL. The
tests compare job results against these reference queries.
"""
