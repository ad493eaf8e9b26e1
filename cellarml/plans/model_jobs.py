"""Jobs that save, restore, check and export stored tree models."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.functions.portable import bundle_bytes, score_batches
from cellarml.operators import model_store as MS
from cellarml.operators.models import load_model as load_tree
from cellarml.operators.scoring import predict_column
from cellarml.operators.models import flatten
from cellarml.operators.tree_checks import tree_problems, tree_shape
from cellarml.plans.common import resolve_model_id, tables
from cellarml.session import scratch_path
from cellarml.sources.files import Files


def _meta(row) -> dict:
    return {"model_id": row["model_id"], "run_id": row["run_id"], "feature_cols": list(row["feature_cols"]),
            "label_col": row["label_col"], "max_depth": row["max_depth"], "max_bins": row["max_bins"]}


def _model_row(t, model_id: str):
    row = t.stored_models.where(F.col("model_id") == model_id).first()
    if row is None:
        raise MS.StoreError(f"unknown model {model_id}")
    return row


def save_model(spark: SparkSession, root: str, model_id: str | None = None, path: str | None = None,
               layout: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write a stored model's nodes, schema.json and a Spark ML copy to ``path``."""
    t = tables(spark, root)
    mid = resolve_model_id(t, model_id)
    row = _model_row(t, mid)
    lay = layout or row["layout"]
    if path is None:
        base = scratch_path(spark, "saved-models")
        path = f"jar:{base}/{mid}.zip" if lay == "zip" else f"{base}/{mid}"
    loc, count = MS.save(spark, MS.stored_model_nodes(t.tree_nodes, mid), _meta(row), row["input_schema_json"],
                         path, lay, overwrite)
    fields = len(json.loads(row["input_schema_json"]).get("fields", []))
    return spark.createDataFrame([(mid, path, loc.layout, count, fields)],
                                 "model_id string, path string, layout string, nodes bigint, schema_fields int")


def load_model(spark: SparkSession, root: str, model_id: str | None = None, path: str | None = None) -> DataFrame:
    """Restore a saved model (folder or zip) and report its shape.  Without a
    path, the stored model is first saved in its own layout and then restored."""
    t = tables(spark, root)
    mid = resolve_model_id(t, model_id)
    if path is None:
        path = save_model(spark, root, mid).first()["path"]
    restored = MS.restore(spark, path)
    shape = tree_shape(restored.nodes).first()
    names = [f["name"] for f in json.loads(restored.schema_json).get("fields", [])]
    label = restored.meta.get("label_col")
    return spark.createDataFrame(
        [(restored.meta["model_id"], shape["nodes"], shape["leaves"], int(shape["depth"] or 0), shape["features_used"],
          len(names), label in names)],
        "model_id string, nodes bigint, leaves bigint, depth int, features_used int, schema_fields int, "
        "label_in_schema boolean")


_SCHEMA_TYPE = "struct<fields: array<struct<name: string, type: string>>>"


def validate_stored_models(spark: SparkSession, root: str) -> DataFrame:
    """First failing check per stored model, in a fixed order (see README)."""
    t = tables(spark, root)
    problems = tree_problems(MS.node_frame(t.tree_nodes))
    m = t.stored_models.select("model_id", "feature_cols", "label_col", "max_depth",
                               F.from_json("input_schema_json", _SCHEMA_TYPE)["fields"].alias("fields"))
    names = F.transform("fields", lambda f: f["name"])
    types = F.transform("fields", lambda f: f["type"])
    m = m.select("*", names.alias("names"), types.alias("types"))
    missing_feature = F.exists("feature_cols", lambda c: ~F.array_contains("names", c))
    bad_type = F.exists("feature_cols", lambda c: F.coalesce(
        F.get(F.col("types"), F.array_position("names", c).cast("int") - 1) != "double", F.lit(True)))
    missing_label = ~F.array_contains("names", F.col("label_col"))
    order = F.col("names") != F.concat("feature_cols", F.array("label_col"))
    j = m.join(problems, "model_id", "left")
    reason = (F.when(F.coalesce(F.col("categorical"), F.lit(False)), "categorical_split")
              .when(F.coalesce(F.col("broken"), F.lit(True)), "broken_tree")
              .when(F.col("depth") > F.col("max_depth"), "too_deep")
              .when(missing_feature, "schema_missing_feature")
              .when(bad_type, "schema_feature_type")
              .when(missing_label, "schema_missing_label")
              .when(order, "schema_order"))
    return j.select("model_id", reason.isNull().alias("valid"), reason.alias("reason"))


def export_portable_bundle(spark: SparkSession, root: str, model_id: str | None = None,
                           path: str | None = None) -> DataFrame:
    """Write a Spark-free bundle (nodes as JSON plus schema.json, zipped), reload
    it, and score every measurement row with it to confirm that it predicts
    exactly what the stored model predicts in Spark."""
    t = tables(spark, root)
    mid = resolve_model_id(t, model_id)
    model = load_tree(t.stored_models, t.tree_nodes, mid)
    model.check_scorable()
    nodes = [{"node_id": nid, "prediction": p, "left_child": lc, "right_child": rc,
              "feature_index": fi if fi is not None else -1, "threshold": th, "num_categories": nc}
             for nid, (p, lc, rc, fi, th, nc) in sorted(model.nodes.items())]
    doc = {"model_id": mid, "feature_cols": model.feature_cols, "label_col": model.label_col,
           "max_depth": model.max_depth, "nodes": nodes}
    data = bundle_bytes(doc, model.input_schema_json)
    if path is None:
        path = scratch_path(spark, "bundles") + f"/{mid}.zip"
    files, target = Files(spark), MS.parse_location(path, "zip").uri
    if files.exists(target):
        files.move(target, f"{target}.replaced-{uuid.uuid4().hex}")
    files.write(target, data)
    reloaded = files.read(target)
    # the bundle is a few kilobytes to a few megabytes: shipped once per task
    feats = model.feature_cols
    expected = predict_column(flatten([model]), require=feats).alias("expected")
    sub = t.wine_measurements.select(*[F.col(c).cast("double").alias(c) for c in feats], expected)
    out_schema = "expected double, prediction double"
    portable = sub.mapInPandas(score_batches(reloaded, feats), out_schema)
    none = F.col("prediction").isNull() | F.isnan("prediction")
    same = F.when(F.col("expected").isNull(), none).otherwise(~none & (F.col("expected") == F.col("prediction")))
    check = portable.agg(F.count(F.lit(1)).alias("rows_checked"), F.count_if(~F.coalesce(same, F.lit(False))).alias("mismatches"))
    return check.select(F.lit(mid).alias("model_id"), F.lit(path).alias("path"),
                        F.lit(len(nodes)).cast("bigint").alias("nodes"), F.lit(len(data)).cast("bigint").alias("bytes"),
                        "rows_checked", "mismatches")


VALIDATE_STORED_MODELS_SQL = """WITH RECURSIVE
n AS (SELECT DISTINCT model_id, node_id, left_child, right_child, split.num_categories AS nc FROM tree_nodes),
reach(model_id, node_id, depth) AS (
  SELECT DISTINCT model_id, 0, 0 FROM n WHERE node_id = 0
  UNION ALL
  SELECT r.model_id, c.child, r.depth + 1
  FROM reach r JOIN n ON n.model_id = r.model_id AND n.node_id = r.node_id,
       LATERAL (SELECT unnest([n.left_child, n.right_child]) AS child) c
  WHERE n.left_child >= 0 AND r.depth < 40),
kids AS (SELECT model_id, unnest([left_child, right_child]) AS child FROM n WHERE left_child >= 0),
dangling AS (SELECT DISTINCT k.model_id FROM kids k LEFT JOIN n ON n.model_id = k.model_id AND n.node_id = k.child
             WHERE n.node_id IS NULL),
tp AS (SELECT n.model_id, bool_or(nc <> -1) AS categorical, bool_or(node_id = 0) AS has_root, count(*) AS nodes
       FROM n GROUP BY n.model_id),
rr AS (SELECT model_id, count(DISTINCT node_id) AS reached, max(depth) AS depth FROM reach GROUP BY model_id),
sch AS (SELECT model_id, feature_cols, label_col, max_depth,
               list_transform(from_json(input_schema_json, '{"fields":[{"name":"VARCHAR","type":"VARCHAR"}]}').fields,
                              lambda f: f.name) AS names,
               list_transform(from_json(input_schema_json, '{"fields":[{"name":"VARCHAR","type":"VARCHAR"}]}').fields,
                              lambda f: f.type) AS types
        FROM stored_models),
v AS (
  SELECT s.model_id,
    CASE WHEN coalesce(tp.categorical, false) THEN 'categorical_split'
         WHEN tp.model_id IS NULL OR NOT tp.has_root OR s.model_id IN (SELECT model_id FROM dangling)
              OR coalesce(rr.reached, 0) < tp.nodes THEN 'broken_tree'
         WHEN coalesce(rr.depth, 0) > s.max_depth THEN 'too_deep'
         WHEN len(list_filter(s.feature_cols, lambda c: NOT list_contains(s.names, c))) > 0 THEN 'schema_missing_feature'
         WHEN len(list_filter(s.feature_cols, lambda c: coalesce(s.types[list_position(s.names, c)] <> 'double', true))) > 0
              THEN 'schema_feature_type'
         WHEN NOT list_contains(s.names, s.label_col) THEN 'schema_missing_label'
         WHEN s.names <> list_concat(s.feature_cols, [s.label_col]) THEN 'schema_order' END AS reason
  FROM sch s LEFT JOIN tp ON s.model_id = tp.model_id LEFT JOIN rr ON s.model_id = rr.model_id)
SELECT model_id, reason IS NULL AS valid, reason FROM v"""


def model_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much each stored model relies on each feature: the gain of every
    split weighted by the rows reaching it, summed per feature and scaled to
    sum to 1 per model (Spark ML's importance measure), with the split count."""
    t = tables(spark, root)
    nodes = MS.node_frame(t.tree_nodes).where(F.col("left_child") >= 0)
    weighted = nodes.select("model_id", F.col("split.feature_index").alias("fi"),
                            (F.greatest(F.col("gain"), F.lit(0.0)) * F.col("instance_count")).alias("w"))
    per = weighted.groupBy("model_id", "fi").agg(F.sum("w").alias("w"), F.count(F.lit(1)).alias("splits"))
    total = per.groupBy("model_id").agg(F.sum("w").alias("total"))
    named = per.join(total, "model_id").join(t.stored_models.select("model_id", "feature_cols"), "model_id")
    return named.select("model_id", F.get(F.col("feature_cols"), F.col("fi")).alias("feature"),
                        F.when(F.col("total") > 0, F.col("w") / F.col("total")).alias("importance"),
                        F.col("splits"))


MODEL_FEATURE_IMPORTANCE_SQL = """WITH n AS (SELECT DISTINCT * FROM tree_nodes),
per AS (SELECT model_id, split.feature_index AS fi, sum(greatest(gain, 0.0) * instance_count) AS w, count(*) AS splits
        FROM n WHERE left_child >= 0 GROUP BY 1, 2),
tot AS (SELECT model_id, sum(w) AS total FROM per GROUP BY 1)
SELECT p.model_id, s.feature_cols[p.fi + 1] AS feature, CASE WHEN t.total > 0 THEN p.w / t.total END AS importance,
       p.splits
FROM per p JOIN tot t ON p.model_id = t.model_id JOIN stored_models s ON p.model_id = s.model_id"""
