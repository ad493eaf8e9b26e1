"""Structured Streaming jobs: curation, scoring, hourly counts, CSV ingest, run state, requests.

Every job reads a streaming DataFrame given by the caller (for example
``spark.readStream.parquet(landing_folder)``), keeps its progress in a
checkpoint folder and writes its results to tables, so a stopped job resumes
where it left off: file sinks and batch-id logs make each micro-batch count
exactly once.
"""
