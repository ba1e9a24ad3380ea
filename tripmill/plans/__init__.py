"""Predefined jobs and reports. Each takes ``(spark, data_dir)``, reads tables from there and returns a DataFrame.

A plan only composes sources, operators and jobs. Plans that write tables put them under ``output``, which defaults
to a temporary directory kept for the lifetime of the application. Input tables are never modified.

For deterministic results, ``<module>_sql`` provides a DuckDB reference query that the tests compare against.
"""
