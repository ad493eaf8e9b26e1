"""Reduce delivered measurements to one current row per sample.

A sample can be delivered more than once: exact re-deliveries and later
corrections.  The current version is the row with the greatest
``received_at``; exact copies collapse into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str | list) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col`` (or the first row in
    the given list of sort columns).

    ``row_number() ... = 1`` lets Spark plan a WindowGroupLimit: each task
    drops superseded versions before the shuffle, so only one row per key
    and partition crosses the network, and the final pick is one sort per
    shuffle partition.  Rows tied on (key, order_col) must be copies of one
    another, so any of them is the answer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(order_col).desc()] if isinstance(order_col, str) else list(order_col)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def curate_measurements(measurements: DataFrame) -> DataFrame:
    """One row per ``sample_id``: its latest received version, columns unchanged."""
    return latest_per_key(measurements, "sample_id", "received_at").select(*measurements.columns)


def current_samples(measurements: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Curated samples, narrowed to ``columns`` before the shuffle.

    The projection is applied first so the scan reads only the needed
    columns; ``sample_id`` and ``received_at`` are always kept.
    """
    if columns is None:
        return curate_measurements(measurements)
    wanted = ["sample_id", "received_at"] + [c for c in columns if c not in ("sample_id", "received_at")]
    return latest_per_key(measurements.select(*wanted), "sample_id", "received_at")
