"""Readers and writers: Parquet tables, the deduplicated prediction log, labels, CSV and JSON."""
