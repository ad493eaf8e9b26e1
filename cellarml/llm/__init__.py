"""Operators for preparing text corpora: language, quality, duplicates, benchmark leaks, token files."""
