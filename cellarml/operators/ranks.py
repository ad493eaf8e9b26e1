"""Exact ranks over a global order, computed partition by partition.

Used for exact deciles and numbering.  Rows are range-partitioned by Spark's
sort; a per-partition total (one row per partition) gives each partition its
offset, so no task ever holds more than one sorted partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarml.session import shared_root


def cumulative_weights(df: DataFrame, order: list[Column], weight: str, out: str = "cum") -> DataFrame:
    """Add ``out`` = running sum of ``weight`` in global ``order`` (inclusive)."""
    shared_root(df.sparkSession)
    ranked = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranked = ranked.checkpoint(eager=True)
    per_part = ranked.groupBy("_part").agg(F.sum(weight).alias("_w"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    # offsets holds one row per partition: a bounded broadcast.
    out_df = ranked.join(F.broadcast(offsets), "_part").withColumn(
        out, F.col("_offset") + F.sum(weight).over(within))
    return out_df.drop("_part", "_mid", "_offset")
