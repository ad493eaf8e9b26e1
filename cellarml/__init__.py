"""cellarml: train, store and batch-score regression trees on Spark.

The package covers the whole wine-quality modelling workflow as Spark jobs:
curating lab deliveries, splitting and assembling features, fitting and
evaluating decision trees, storing and reloading models, scoring tables and
requests, streaming ingestion and scoring, and a run-tracking store kept as
tables.  Every job takes DataFrames or a table folder and returns DataFrames.
"""

__all__ = ["schema", "session"]
