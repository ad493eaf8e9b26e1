"""Reports over scored rows: frequencies, totals, top-k, sorted and previewed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarml.functions.values import fixed_decimals
from cellarml.operators.ordering import number_sorted


def prediction_frequency(scored: DataFrame) -> DataFrame:
    """Rows per exact prediction value; null predictions form one group.
    A two-phase hash aggregate: partial counts per task, then one row per value."""
    return scored.groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))


def prediction_summary(scored: DataFrame) -> DataFrame:
    """Row count and prediction sum in one pass; the sum is null when nothing was scored."""
    out = scored.agg(F.count(F.lit(1)).alias("count"), F.sum("prediction").alias("prediction_sum"))
    return out.select("count", "prediction_sum", fixed_decimals(F.col("prediction_sum")).alias("prediction_sum_text"))


def top_predictions(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-null predictions, count desc then prediction asc.
    The frequency table has one row per leaf value, so the final ordering runs
    on a handful of rows after ``TakeOrderedAndProject``."""
    freq = prediction_frequency(scored.where(F.col("prediction").isNotNull()))
    top = freq.orderBy(F.col("count").desc(), F.col("prediction").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("prediction").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "prediction", "count")


def format_predictions(scored: DataFrame) -> DataFrame:
    freq = prediction_frequency(scored.where(F.col("prediction").isNotNull()))
    return freq.select("prediction", "count", fixed_decimals(F.col("prediction")).alias("prediction_text"))


def sorted_predictions(scored: DataFrame, label: str = "quality") -> DataFrame:
    """Every scored row numbered in ascending (prediction, label, features) order.
    The vector is compared by value as an array, never by its storage form."""
    rows = scored.select("prediction", label, "features")
    return number_sorted(rows, [F.col("prediction").asc_nulls_first(), F.col(label).asc_nulls_first(),
                                F.col("features").asc_nulls_first()], "position")


def preview_predictions(scored: DataFrame, n: int = 10) -> DataFrame:
    """First n rows by (sample_id, received_at): a top-n, not a full sort."""
    return scored.orderBy("sample_id", "received_at").limit(n)
