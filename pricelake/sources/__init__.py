"""Readers and writers for Parquet tables, raw documents, CSV and JSON files, and the catalog."""
