"""End-to-end jobs, one module per subject.

A job takes a session and a folder of Parquet tables and returns a DataFrame. Jobs that also write
tables or reports put them under ``output_dir``, by default a new folder in the shared checkpoint folder.
A module's ``_sql`` neighbour states the same results in DuckDB SQL, which the tests compare them with.
"""
