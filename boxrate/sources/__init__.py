"""Readers and writers: Parquet tables, CSV feed files and the warehouse layout."""
