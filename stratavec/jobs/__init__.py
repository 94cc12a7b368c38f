"""Predefined jobs that run on a directory of tables. Each takes (spark, data_dir) and returns a DataFrame.

The input tables are listed in `sources.tables`. Jobs that write output also take `output_dir`. Jobs with a fully
specified result are followed by a constant holding the equivalent DuckDB SQL, which the tests use as a reference.
"""
