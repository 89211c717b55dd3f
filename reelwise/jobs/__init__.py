"""Batch jobs. Each takes a SparkSession and an input directory, and returns its main result.

Jobs that write tables, reports or models also take an `output_dir`. A rerun replaces the previous output
with a new version. If it is omitted, they use a new directory in the session's shared storage.

Each `<jobs>_sql` module holds DuckDB SQL reference implementations that the tests compare the jobs against.
"""
