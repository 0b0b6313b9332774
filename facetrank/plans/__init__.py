"""End-to-end jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write tables take an `out_dir`, which defaults to a new directory in the shared scratch
space. The `sql` directory contains DuckDB SQL reference implementations of the jobs, used by the tests.
"""
