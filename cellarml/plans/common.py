"""Shared inputs of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.operators.models import node_frame
from cellarml.session import ensure_utc
from cellarml.sources.tables import Tables


def tables(spark: SparkSession, root: str) -> Tables:
    """Handles on the tables under ``root``; sets the session to UTC."""
    ensure_utc(spark)
    return Tables(spark, root)


def scorable_models(stored_models: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Stored models without categorical splits that have a root node."""
    nodes = node_frame(tree_nodes)
    categorical = nodes.where(F.col("split.num_categories") != -1).select("model_id").distinct()
    rooted = nodes.where(F.col("node_id") == 0).select("model_id").distinct()
    return stored_models.join(categorical, "model_id", "left_anti").join(rooted, "model_id", "left_semi")


def default_model_id(t: Tables) -> str:
    """The most recently saved scorable model (ties: greater model_id)."""
    latest = (scorable_models(t.stored_models, t.tree_nodes)
              .orderBy(F.col("saved_at").desc(), F.col("model_id").desc()).select("model_id").limit(1).collect())
    if not latest:
        raise ValueError("no scorable stored model")
    return latest[0]["model_id"]


def resolve_model_id(t: Tables, model_id: str | None) -> str:
    """``model_id``, or the default model when it is None."""
    return model_id if model_id is not None else default_model_id(t)


def model_sizes(stored_models: DataFrame, tree_nodes: DataFrame) -> tuple[dict[str, int], list[str]]:
    """(node count per stored model without categorical splits, ids of the
    others).  One row per stored model reaches the driver."""
    nodes = node_frame(tree_nodes)
    per = nodes.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"),
                                        F.bool_or(F.col("split.num_categories") != -1).alias("cat"))
    rows = stored_models.select("model_id").join(per, "model_id", "left").collect()
    sizes = {r["model_id"]: int(r["n"] or 0) for r in rows if r["cat"] is not True}
    return sizes, sorted(r["model_id"] for r in rows if r["cat"] is True)
