"""Structural checks of node tables: reachability, depth, broken links.

Depth is found by walking from every root one level per step with joins on
(model_id, node_id).  A node is walked from once, so the walk ends for
trees of any depth and for broken tables with a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.session import shared_root


def node_depths(nodes: DataFrame) -> DataFrame:
    """(model_id, node_id, depth) for every node reachable from node 0, at the
    first level where the walk meets it, and how many levels meet it.  Each
    level is checkpointed, which keeps the plan of the next level short."""
    shared_root(nodes.sparkSession)
    edges = nodes.where(F.col("left_child") >= 0).select(
        "model_id", F.col("node_id").alias("parent"),
        F.explode(F.array("left_child", "right_child")).alias("child"))
    frontier = nodes.where(F.col("node_id") == 0).select("model_id", "node_id").distinct().withColumn(
        "depth", F.lit(0))
    reached, level = frontier, 0
    while not frontier.isEmpty():
        level += 1
        step = frontier.select("model_id", F.col("node_id").alias("parent"))
        nxt = (step.join(edges, ["model_id", "parent"]).select("model_id", F.col("child").alias("node_id"))
               .distinct().withColumn("depth", F.lit(level)).checkpoint(eager=True))
        frontier = nxt.join(reached, ["model_id", "node_id"], "left_anti").checkpoint(eager=True)
        reached = reached.unionByName(nxt)
    return reached.groupBy("model_id", "node_id").agg(F.min("depth").alias("depth"),
                                                      F.count(F.lit(1)).alias("times_reached"))


def tree_shape(nodes: DataFrame) -> DataFrame:
    """Per model: nodes, leaves, depth (longest root-to-leaf path), distinct split features."""
    depths = node_depths(nodes).groupBy("model_id").agg(F.max("depth").alias("depth"))
    base = nodes.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("nodes"), F.count_if(F.col("left_child") == -1).alias("leaves"),
        F.count_distinct(F.when(F.col("left_child") != -1, F.col("split.feature_index"))).alias("features_used"))
    return base.join(depths, "model_id", "left")


def tree_problems(nodes: DataFrame) -> DataFrame:
    """Per model: categorical split present, broken links or unreachable nodes, and depth."""
    ids = nodes.select("model_id", "node_id")
    children = nodes.where(F.col("left_child") >= 0).select(
        "model_id", F.explode(F.array("left_child", "right_child")).alias("node_id"))
    dangling = children.join(ids, ["model_id", "node_id"], "left_anti").groupBy("model_id").agg(
        F.count(F.lit(1)).alias("dangling"))
    reach = node_depths(nodes)
    reached = reach.groupBy("model_id").agg(F.count(F.lit(1)).alias("reached"), F.max("depth").alias("depth"),
                                            F.max("times_reached").alias("times"))
    base = nodes.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.bool_or(F.col("split.num_categories") != -1).alias("categorical"),
        F.bool_or(F.col("node_id") == 0).alias("has_root"))
    out = base.join(dangling, "model_id", "left").join(reached, "model_id", "left")
    broken = (~F.col("has_root") | (F.coalesce("dangling", F.lit(0)) > 0)
              | (F.coalesce("reached", F.lit(0)) < F.col("nodes")) | (F.coalesce("times", F.lit(1)) > 1))
    return out.select("model_id", "categorical", broken.alias("broken"), F.coalesce("depth", F.lit(0)).alias("depth"))
