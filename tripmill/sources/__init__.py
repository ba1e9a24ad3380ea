"""Readers and writers: Parquet tables, CSV files, the serving database and replayed streams."""
