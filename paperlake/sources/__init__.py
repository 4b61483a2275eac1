"""Readers for feed pages, bronze JSON files and the Parquet tables of a capture."""
