"""Fitting regression trees with Spark ML and turning them into node tables.

Cut points are first taken from all training rows (:mod:`cellarml.operators.thresholds`) and values replaced by
their place among them.  Spark ML then grows the tree: executors compute binned split statistics per level and the
driver picks splits.  Splits reduce label variance, a leaf predicts the mean label of its training rows, and a value
at or below a threshold goes left.  A feature with fewer distinct values than bins can be split midway between any
two neighbouring values.  The fitted model holds thresholds in the features' own units.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.functions.values import all_present
from cellarml.operators.evaluation import metric_columns
from cellarml.operators.thresholds import binned, cut_points
from cellarml.schema import DEFAULT_MAX_BINS, LABEL, MAX_SUPPORTED_DEPTH, SPLIT_SEED
from cellarml.session import scratch_path, shared_root
from cellarml.sources.files import Files

VECTOR = "features"

# Spark ML looks for the values of each feature in a sample unless the square of its bins, a 32-bit number, reaches
# the number of rows.  Features are already binned here, so this setting only makes it look at every row.
MOST_BINS = 46_340

# Each pass over the rows ends with one table of split statistics per partition, however few rows it has.
PARTITION_ROWS = 4_000_000


class TrainingError(ValueError):
    pass


def usable_rows(samples: DataFrame, features: list[str], label: str = LABEL) -> DataFrame:
    """Rows with a label and every feature present; features cast to double."""
    return samples.where(F.col(label).isNotNull() & all_present(features)).select(
        *[F.col(f).cast("double").alias(f) for f in features], F.col(label))


def tree_pipeline(features: list[str], label: str, max_depth: int, max_bins: int = DEFAULT_MAX_BINS,
                  seed: int = SPLIT_SEED) -> Pipeline:
    if not 0 <= max_depth <= MAX_SUPPORTED_DEPTH:
        raise TrainingError(f"max depth {max_depth} is outside 0..{MAX_SUPPORTED_DEPTH}")
    assembler = VectorAssembler(inputCols=features, outputCol=VECTOR, handleInvalid="error")
    # deep trees keep each row's node id cached between levels and checkpoint
    # it every 10 levels, so lineage stays short and a lost executor costs little
    deep = max_depth > 10
    tree = DecisionTreeRegressor(featuresCol=VECTOR, labelCol=label, maxDepth=max_depth, maxBins=max_bins, seed=seed,
                                 impurity="variance", cacheNodeIds=deep, checkpointInterval=10)
    return Pipeline(stages=[assembler, tree])


def fit(train: DataFrame, features: list[str], label: str, max_depth: int, max_bins: int = DEFAULT_MAX_BINS,
        seed: int = SPLIT_SEED) -> PipelineModel:
    tree_pipeline(features, label, max_depth, max_bins, seed)  # refuses bad settings before any work
    count, cuts = cut_points(train, features, max_bins)
    if not count:
        raise TrainingError("no training rows")
    shared_root(train.sparkSession)  # checkpoints of deep fits go to the shared folder
    look_at_all = min(MOST_BINS, max(max_bins, math.isqrt(count) + 1))
    partitions = max(train.sparkSession.sparkContext.defaultParallelism, count // PARTITION_ROWS)
    # places are small whole numbers, so they take little room while Spark ML goes over the rows several times
    rows = binned(train, features, cuts).coalesce(partitions).withColumns(
        {f: F.col(f).cast("int") for f in features}).persist()
    try:
        fitted = tree_pipeline(features, label, max_depth, look_at_all, seed).fit(rows)
    finally:
        rows.unpersist()
    return PipelineModel([fitted.stages[0], _in_own_units(fitted.stages[1], cuts, max_bins)])


def _in_own_units(tree: DecisionTreeRegressionModel, cuts: list[list[float]], max_bins: int
                  ) -> DecisionTreeRegressionModel:
    """The tree with each threshold, a place among the cuts of its feature, replaced by that cut."""
    spark = SparkSession.getActiveSession()
    path = scratch_path(spark, "fitted-trees")
    tree.write().save(f"{path}/binned")
    about = json.loads(spark.read.text(f"{path}/binned/metadata").first()[0])
    about["paramMap"]["maxBins"] = max_bins
    values = F.expr("array(" + ",".join(
        "array(" + ",".join(f"{c!r}D" for c in some or [0.0]) + ")" for some in cuts) + ")")
    nodes = spark.read.parquet(f"{path}/binned/data")
    place = F.floor(F.get("split.leftCategoriesOrThreshold", F.lit(0))).cast("int")
    cut = F.get(F.get(values, F.col("split.featureIndex")), place)
    inner = F.col("leftChild") >= 0
    split = F.col("split").withField("leftCategoriesOrThreshold", F.when(inner, F.array(cut)).otherwise(
        F.col("split.leftCategoriesOrThreshold")))
    nodes.withColumn("split", split).write.parquet(f"{path}/tree/data")
    Files(spark).write(f"{path}/tree/metadata/part-00000", (json.dumps(about) + "\n").encode())
    return DecisionTreeRegressionModel.load(f"{path}/tree")


def tree_of(model: PipelineModel) -> DecisionTreeRegressionModel:
    return model.stages[-1]


def node_table(model: PipelineModel, model_id: str = "fitted") -> DataFrame:
    """The fitted tree in the stored node layout (Spark ML writes its tree as a
    node table; statistics give count, mean and population variance)."""
    spark = SparkSession.getActiveSession()
    path = scratch_path(spark, "fitted-trees")
    tree_of(model).write().save(path)
    data = spark.read.parquet(f"{path}/data")
    stats = F.col("impurityStats")
    n, s1, s2 = stats[0], stats[1], stats[2]
    var = F.greatest(s2 / n - (s1 / n) * (s1 / n), F.lit(0.0))
    leaf = F.col("leftChild") < 0
    return data.select(
        F.lit(model_id).alias("model_id"),
        F.col("id").alias("node_id"), "prediction", var.alias("impurity"),
        F.when(leaf, F.lit(-1.0)).otherwise(F.col("gain")).alias("gain"),
        F.col("leftChild").alias("left_child"), F.col("rightChild").alias("right_child"),
        F.struct(F.col("split.featureIndex").alias("feature_index"),
                 F.col("split.leftCategoriesOrThreshold").alias("left_categories_or_threshold"),
                 F.col("split.numCategories").alias("num_categories")).alias("split"),
        n.cast("bigint").alias("instance_count"))


def node_report(nodes: DataFrame) -> DataFrame:
    """Node rows as reported by the fitting job (threshold null at a leaf)."""
    leaf = F.col("left_child") < 0
    return nodes.select("node_id", "prediction", "impurity", "instance_count", "left_child", "right_child",
                        F.col("split.feature_index").alias("feature_index"),
                        F.when(~leaf, F.get(F.col("split.left_categories_or_threshold"), 0)).alias("threshold"))


def evaluate(model: PipelineModel, rows: DataFrame, label: str = LABEL) -> DataFrame:
    """rows / rmse / r2 / mae of ``model`` on ``rows`` in one aggregation."""
    return model.transform(rows).agg(*metric_columns(label, "prediction"))
