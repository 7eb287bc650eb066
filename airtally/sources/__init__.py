"""Readers and writers: message channels, CSV lookups and Parquet tables."""
