"""Readers and writers: the raw Parquet tables, array archives and catalog tables."""
