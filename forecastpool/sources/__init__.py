"""Readers and writers: Parquet tables, delimited exports, fold files and grids."""
