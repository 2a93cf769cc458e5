"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write data also take an output directory, which defaults to a new scratch directory.
Each `*_sql` module reimplements the corresponding module's jobs in plain DuckDB SQL, as a reference for tests.
"""
