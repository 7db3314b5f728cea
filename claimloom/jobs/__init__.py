"""Runnable jobs, grouped by domain.

A job is a function that takes a SparkSession and the source data directory and returns a DataFrame. Jobs that write
output also take an `output_dir`. A `.sql` file next to a job is an independent reference implementation in DuckDB SQL.
"""
