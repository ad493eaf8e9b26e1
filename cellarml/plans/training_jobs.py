"""Training jobs: fit, evaluate, save and log regression trees on current samples."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarml.operators import model_store as MS
from cellarml.operators import training as TR
from cellarml.operators.curate import current_samples
from cellarml.operators.evaluation import metric_columns
from cellarml.operators.models import TreeModel, flatten
from cellarml.operators.run_store import STORE_FORMAT, RunStore
from cellarml.operators.scoring import predict_column
from cellarml.plans.common import tables
from cellarml.plans.run_jobs import default_experiment_name
from cellarml.schema import DEFAULT_MAX_BINS, DEFAULT_MAX_DEPTH, FEATURES, LABEL, SPLIT_SEED, TRAIN_FRACTION
from cellarml.session import scratch_path


def _prepared(spark: SparkSession, root: str, features: list[str]):
    t = tables(spark, root)
    cur = current_samples(t.wine_measurements, features + [LABEL])
    return t, TR.usable_rows(cur, features).persist(), cur


def _split(usable: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, int, int]:
    """The training and holdout rows and their numbers.  Both sides are kept, so ``usable`` no longer needs to be."""
    train, test = usable.randomSplit([TRAIN_FRACTION, 1 - TRAIN_FRACTION], seed)
    train, test = train.persist(), test.persist()
    counts = train.count(), test.count()
    usable.unpersist()
    return train, test, *counts


def fit_tree(spark: SparkSession, root: str, features: list[str] | None = None, max_depth: int = DEFAULT_MAX_DEPTH,
             max_bins: int = DEFAULT_MAX_BINS, seed: int = SPLIT_SEED) -> DataFrame:
    """Fit a tree on every usable current sample and return its nodes (preorder ids)."""
    feats = list(features or FEATURES)
    _, usable, _ = _prepared(spark, root, feats)
    model = TR.fit(usable, feats, LABEL, max_depth, max_bins, seed)
    usable.unpersist()
    return TR.node_report(TR.node_table(model))


def input_schema(features: list[str]) -> str:
    fields = [T.StructField(f, T.DoubleType()) for f in features] + [T.StructField(LABEL, T.IntegerType())]
    return T.StructType(fields).json()


def save_fitted(spark: SparkSession, model, model_id: str, features: list[str], max_depth: int, max_bins: int,
                 path: str, overwrite: bool, run_id: str | None = None):
    nodes = TR.node_table(model, model_id)
    meta = {"model_id": model_id, "run_id": run_id, "feature_cols": features, "label_col": LABEL,
            "max_depth": max_depth, "max_bins": max_bins}
    MS.save(spark, nodes, meta, input_schema(features), path, None, overwrite,
            extra=lambda folder: model.write().save(f"{folder}/pipeline"))
    return meta, nodes


def _split_metrics(model, train: DataFrame, test: DataFrame) -> tuple[dict, dict]:
    """Holdout and training metrics of ``model`` in one pass over both sides."""
    both = train.withColumn("_side", F.lit("train")).unionByName(test.withColumn("_side", F.lit("test")))
    out = {r["_side"]: r for r in model.transform(both).groupBy("_side").agg(*metric_columns(LABEL)).collect()}
    empty = {"rows": 0, "rmse": None, "r2": None, "mae": None}

    def pick(side: str) -> dict:
        return {k: out[side][k] for k in empty} if side in out else dict(empty)

    return pick("test"), pick("train")


LOG = logging.getLogger(__name__)


def _metrics(model, rows: DataFrame) -> dict:
    r = TR.evaluate(model, rows).first()
    return {"rows": r["rows"], "rmse": r["rmse"], "r2": r["r2"], "mae": r["mae"]}


def train_and_save_model(spark: SparkSession, root: str, path: str | None = None, max_depth: int = DEFAULT_MAX_DEPTH,
                         max_bins: int = DEFAULT_MAX_BINS, seed: int = SPLIT_SEED, overwrite: bool = False
                         ) -> DataFrame:
    """Split usable current samples 70/30 at random (seed), fit assembler and
    tree as one pipeline, save it with its input schema, and report holdout
    metrics of the reloaded model."""
    feats = list(FEATURES)
    _, usable, current = _prepared(spark, root, feats)
    train, test, n_train, n_test = _split(usable, seed)
    model = TR.fit(train, feats, LABEL, max_depth, max_bins, seed)
    path = path or scratch_path(spark, "trained-models")
    save_fitted(spark, model, "trained", feats, max_depth, max_bins, path, overwrite)
    from pyspark.ml import PipelineModel

    reloaded = PipelineModel.load(MS.restore(spark, path).folder + "/pipeline")
    m = _metrics(reloaded, test)
    total = current.count()
    for df in (train, test):
        df.unpersist()
    row = (n_train, n_test, total - n_train - n_test, m["rmse"], m["r2"], m["mae"])
    return spark.createDataFrame([row], "train_rows bigint, test_rows bigint, skipped_rows bigint, rmse double, "
                                        "r2 double, mae double")


def run_store(spark: SparkSession, t, store: str | None) -> RunStore:
    return RunStore(spark, store or scratch_path(spark, "run-store"), exported=t)


def logged_fit(spark, store: RunStore, exp_id: int, train, test, feats, depth, max_bins, seed, serve=lambda m: True):
    """One tracked run: RUNNING row, fit, model and schema artifacts, param,
    metrics and tags, then FINISHED; FAILED (and no model) when fitting fails.
    The model is listed as the run's, and so found by scoring jobs, if ``serve`` approves of its holdout metrics."""
    run_id, _ = store.start_run(exp_id, f"depth-{depth}")
    try:
        model = TR.fit(train, feats, LABEL, depth, max_bins, seed)
        m, tr = _split_metrics(model, train, test)
        artifacts = store.artifact_uri(exp_id, run_id)
        if serve(m):
            meta, nodes = save_fitted(spark, model, run_id, feats, depth, max_bins, f"{artifacts}/model", False, run_id)
            store.log_model(run_id, f"{artifacts}/model", meta, input_schema(feats), nodes)
    except Exception:
        LOG.exception("run %s failed", run_id)
        store.log_params(run_id, {"maxDepth": depth})
        store.end_run(run_id, "FAILED")
        return run_id, "FAILED", None, None
    # a tracked run records exactly its depth, its three holdout metrics and the store's version tag
    store.log_params(run_id, {"maxDepth": depth})
    store.log_metrics(run_id, {"rmse": m["rmse"], "r2": m["r2"], "mae": m["mae"]})
    store.set_tags(run_id, {"mlflowVersion": STORE_FORMAT})
    store.end_run(run_id, "FINISHED")
    return run_id, "FINISHED", m, tr


def train_and_log_run(spark: SparkSession, root: str, experiment_name: str | None = None, store: str | None = None,
                      max_depth: int = 16, max_bins: int = DEFAULT_MAX_BINS, seed: int = SPLIT_SEED) -> DataFrame:
    """Fit a depth-16 tree as a tracked run in the named experiment (created on first use)."""
    feats = list(FEATURES)
    t, usable, _ = _prepared(spark, root, feats)
    name = experiment_name if experiment_name is not None else default_experiment_name(t)
    rs = run_store(spark, t, store)
    exp_id = rs.experiment_id(name)
    train, test, _, _ = _split(usable, seed)
    run_id, status, m, _ = logged_fit(spark, rs, exp_id, train, test, feats, max_depth, max_bins, seed)
    for df in (train, test):
        df.unpersist()
    m = m or {}
    return spark.createDataFrame(
        [(run_id, name, status, str(max_depth), m.get("rmse"), m.get("r2"), m.get("mae"))],
        "run_id string, experiment_name string, status string, max_depth string, rmse double, r2 double, mae double")


def depth_sweep_runs(spark: SparkSession, root: str, depths: tuple[int, ...] = (1, 2, 5, 8, 16),
                     experiment_name: str | None = None, store: str | None = None, max_bins: int = DEFAULT_MAX_BINS,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """One tracked run per depth on one shared 70/30 split."""
    feats = list(FEATURES)
    t, usable, _ = _prepared(spark, root, feats)
    name = experiment_name if experiment_name is not None else default_experiment_name(t)
    rs = run_store(spark, t, store)
    exp_id = rs.experiment_id(name)
    train, test, n_train, n_test = _split(usable, seed)
    rows = []
    for depth in depths:
        run_id, status, m, tr = logged_fit(spark, rs, exp_id, train, test, feats, depth, max_bins, seed)
        m, tr = m or {}, tr or {}
        rows.append((depth, run_id, n_train, n_test, tr.get("rmse"), m.get("rmse"), m.get("r2"), m.get("mae")))
    for df in (train, test):
        df.unpersist()
    return spark.createDataFrame(rows, "depth int, run_id string, train_rows bigint, test_rows bigint, "
                                       "train_rmse double, rmse double, r2 double, mae double")


def reference_tree_parity(spark: SparkSession, root: str, max_depth: int = DEFAULT_MAX_DEPTH,
                          max_bins: int = DEFAULT_MAX_BINS, seed: int = SPLIT_SEED) -> DataFrame:
    """Fit on the original training settings (all features but the label, by
    name; depth 5; 32 bins; seed 2019) and check, over every usable current
    sample, that the stored node table predicts exactly as the fitted Spark ML
    pipeline, that each leaf predicts the mean label of the rows reaching it,
    that child counts add up, that every split lowers variance and that no
    path exceeds the depth limit.  One row per check."""
    feats = list(FEATURES)
    _, usable, _ = _prepared(spark, root, feats)
    model = TR.fit(usable, feats, LABEL, max_depth, max_bins, seed)
    nodes = TR.node_table(model, "parity").persist()
    tm = TreeModel("parity", feats, LABEL, max_depth, max_bins, input_schema(feats))
    for r in nodes.select("node_id", "prediction", "left_child", "right_child", "split").collect():
        s = r["split"]
        thr = s["left_categories_or_threshold"][0] if s["left_categories_or_threshold"] else None
        tm.nodes[r["node_id"]] = (r["prediction"], r["left_child"], r["right_child"], s["feature_index"], thr,
                                  s["num_categories"])
    forest = flatten([tm], feats)
    scored = model.transform(usable).select(
        LABEL, F.col("prediction").alias("ml"), predict_column(forest, cols=feats, require=feats).alias("ours"),
        forest.leaf(F.array(*[F.col(c) for c in feats])).alias("leaf"))
    per_leaf = scored.groupBy("leaf").agg(F.avg(LABEL).alias("mean"), F.first("ours").alias("pred"),
                                          F.count(F.lit(1)).alias("n"))
    checks = []
    agree = scored.agg(F.count_if(F.col("ml") != F.col("ours")).alias("bad"), F.count(F.lit(1)).alias("n")).first()
    checks.append(("predictions_agree", agree["bad"] == 0, f"{agree['bad']} of {agree['n']} rows differ"))
    means = per_leaf.agg(F.max(F.abs(F.col("mean") - F.col("pred"))).alias("gap")).first()["gap"] or 0.0
    checks.append(("leaf_is_mean_label", means < 1e-9, f"largest gap {means:.3g}"))
    kids = nodes.alias("p").join(nodes.alias("l"), F.col("p.left_child") == F.col("l.node_id")).join(
        nodes.alias("r"), F.col("p.right_child") == F.col("r.node_id"))
    sums = kids.agg(
        F.count_if(F.col("p.instance_count") != F.col("l.instance_count") + F.col("r.instance_count")).alias("bad_n"),
        F.count_if(F.col("l.impurity") * F.col("l.instance_count") + F.col("r.impurity") * F.col("r.instance_count")
                   >= F.col("p.impurity") * F.col("p.instance_count")).alias("bad_v")).first()
    checks.append(("children_counts_sum", sums["bad_n"] == 0, f"{sums['bad_n']} splits differ"))
    checks.append(("splits_lower_variance", sums["bad_v"] == 0, f"{sums['bad_v']} splits do not"))
    checks.append(("depth_within_limit", forest.max_depth <= max_depth, f"depth {forest.max_depth}"))
    nodes.unpersist()
    return spark.createDataFrame(checks, "check string, passed boolean, detail string")

