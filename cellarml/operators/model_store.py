"""Saving and restoring tree models, as a folder or a zip file.

A saved model holds:

* ``nodes/``      the model's node rows (Parquet), exactly as stored;
* ``schema.json`` the input table's schema as saved, label included when present;
* ``model.json``  feature list, label, depth and bin settings;
* ``sparkml/``    the same tree in Spark ML's own format, so that
  ``DecisionTreeRegressionModel.load`` restores it for ``transform``.

A path may be on any file system that Spark can reach.  ``model.json`` is written last: a folder without it is no
saved model, so a writer that dies leaves nothing that could be loaded.  An existing copy is replaced only when
asked; it is moved aside (never deleted, since this run did not create it).
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.operators.models import TreeModel, attach_nodes, node_frame
from cellarml.session import scratch_path
from cellarml.sources.files import FileError, Files

NODE_COLUMNS = ["model_id", "node_id", "prediction", "impurity", "gain", "left_child", "right_child", "split",
                "instance_count"]


MANIFEST = "model.json"


class StoreError(RuntimeError):
    pass


@dataclass
class Location:
    layout: str      # 'dir' or 'zip'
    uri: str         # the folder or zip file, as Hadoop names it


def parse_location(path: str, layout: str | None = None) -> Location:
    """Accept any path or URI (a folder, or a zip by its name) and ``jar:<uri>.zip`` (a zip)."""
    if path.startswith("jar:"):
        if layout not in (None, "zip"):
            raise StoreError(f"{path} is a zip path but layout {layout!r} was asked")
        return Location("zip", path[len("jar:"):].split("!")[0].rstrip("/"))
    layout = layout or ("zip" if path.endswith(".zip") else "dir")
    if layout not in ("dir", "zip"):
        raise StoreError(f"unknown layout {layout!r}")
    return Location(layout, path.rstrip("/"))


def spark_ml_nodes(nodes: DataFrame) -> DataFrame:
    """Node rows in Spark ML's tree data layout (variance statistics rebuilt
    from count, mean and population variance)."""
    n = F.col("instance_count").cast("double")
    p = F.col("prediction")
    imp = F.greatest(F.col("impurity"), F.lit(0.0))
    return nodes.select(
        F.col("node_id").alias("id"), p.alias("prediction"), F.col("impurity").alias("impurity"),
        F.array(n, p * n, (imp + p * p) * n).alias("impurityStats"),
        F.col("instance_count").alias("rawCount"), F.col("gain").alias("gain"),
        F.col("left_child").alias("leftChild"), F.col("right_child").alias("rightChild"),
        F.struct(F.col("split.feature_index").alias("featureIndex"),
                 F.col("split.left_categories_or_threshold").alias("leftCategoriesOrThreshold"),
                 F.col("split.num_categories").alias("numCategories")).alias("split"))


def _spark_ml_metadata(meta: dict, spark_version: str) -> str:
    return json.dumps({
        "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
        "timestamp": int(time.time() * 1000), "sparkVersion": spark_version,
        "uid": f"DecisionTreeRegressionModel_{meta['model_id']}",
        "paramMap": {"featuresCol": "features", "labelCol": meta["label_col"], "predictionCol": "prediction",
                     "maxDepth": max(0, min(int(meta["max_depth"]), 30)), "maxBins": int(meta["max_bins"]),
                     "impurity": "variance"},
        "defaultParamMap": {}, "numFeatures": len(meta["feature_cols"])})


def write_model_files(spark: SparkSession, nodes: DataFrame, meta: dict, schema_json: str, folder: str,
                      extra=None) -> int:
    """Write one model's files into ``folder`` (which must not exist), the manifest last."""
    files = Files(spark)
    nodes.select(*NODE_COLUMNS).coalesce(1).write.parquet(f"{folder}/nodes")
    written = spark.read.parquet(f"{folder}/nodes")
    spark_ml_nodes(written).coalesce(1).write.parquet(f"{folder}/sparkml/data")
    files.write(f"{folder}/sparkml/metadata/part-00000", (_spark_ml_metadata(meta, spark.version) + "\n").encode())
    files.write(f"{folder}/schema.json", schema_json.encode())
    if extra is not None:
        extra(folder)
    files.write(f"{folder}/{MANIFEST}", json.dumps(meta, default=str).encode())
    return written.count()


def save(spark: SparkSession, nodes: DataFrame, meta: dict, schema_json: str, path: str,
         layout: str | None = None, overwrite: bool = False, extra=None) -> tuple[Location, int]:
    """Write the model to ``path``.  ``extra(folder)`` may add files (for example a fitted Spark ML pipeline)."""
    loc, files = parse_location(path, layout), Files(spark)
    parent, _, name = loc.uri.rpartition("/")
    aside = f"{parent}/.{name}.replaced-{uuid.uuid4().hex}"
    try:
        exists = files.exists(loc.uri)
        if exists and not overwrite:
            raise StoreError(f"{path} exists; pass overwrite=True to replace it")
        if loc.layout == "dir":
            if exists:
                files.move(loc.uri, aside)
            return loc, write_model_files(spark, nodes, meta, schema_json, loc.uri, extra)
        folder = scratch_path(spark, "packed-models")
        count = write_model_files(spark, nodes, meta, schema_json, folder, extra)
        fresh = f"{parent}/.{name}.new-{uuid.uuid4().hex}"
        files.zip(folder, fresh)
        if exists:
            files.move(loc.uri, aside)
        files.move(fresh, loc.uri)
        return loc, count
    except FileError as failed:
        raise StoreError(f"cannot save a model at {path}: {failed}") from failed


def unpack(spark: SparkSession, path: str, scratch: str) -> str:
    """Folder holding the model files: the folder itself, or a fresh unpacked copy of a zip."""
    loc, files = parse_location(path), Files(spark)
    try:
        if loc.layout == "zip":
            files.unzip(loc.uri, scratch)
        folder = loc.uri if loc.layout == "dir" else scratch
        if files.exists(f"{folder}/{MANIFEST}"):
            return folder
    except FileError as failed:
        raise StoreError(f"no saved model at {path}: {failed}") from failed
    raise StoreError(f"no saved model at {path}")


@dataclass
class Restored:
    folder: str
    meta: dict
    schema_json: str
    nodes: DataFrame

    def tree(self) -> TreeModel:
        """The model, ready to be scored with."""
        model = TreeModel(self.meta["model_id"], list(self.meta["feature_cols"]), self.meta["label_col"],
                          int(self.meta["max_depth"]), int(self.meta["max_bins"]), self.schema_json,
                          self.meta.get("run_id"), self.folder)
        attach_nodes({model.model_id: model}, node_frame(self.nodes))
        return model


def restore(spark: SparkSession, path: str, scratch: str | None = None) -> Restored:
    """The model saved at ``path``; a zip is unpacked into ``scratch``, by default a new folder under the shared one."""
    folder = unpack(spark, path, scratch or scratch_path(spark, "unpacked-models"))
    files = Files(spark)
    return Restored(folder, json.loads(files.read(f"{folder}/{MANIFEST}")), files.read(f"{folder}/schema.json").decode(),
                    spark.read.parquet(f"{folder}/nodes"))


def stored_model_nodes(tree_nodes: DataFrame, model_id: str) -> DataFrame:
    return node_frame(tree_nodes.where(F.col("model_id") == model_id))
