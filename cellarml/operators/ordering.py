"""Numbering rows in a global order without funnelling them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarml.session import shared_root


def number_sorted(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n following ``order``.

    The rows are range-partitioned and sorted by Spark, then saved with
    ``checkpoint()`` so both passes below see the same partitions.  One small
    aggregate counts rows per partition; a running sum over those counts (one
    row per partition) gives each partition's offset; each row adds its index
    within the partition.  No step holds more than a partition of rows.
    """
    shared_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    out = sorted_df.join(F.broadcast(offsets), "_part")
    pos = (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).alias(name)
    return out.select(pos, *df.columns)
