"""Readers: the project's Parquet tables and delivered CSV lines and files."""
