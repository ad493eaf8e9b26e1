"""Training on and scoring CSV files at a path, with models saved at a path: no table is needed."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.operators import training as TR
from cellarml.operators.model_store import restore
from cellarml.plans.csv_jobs import scored_lines
from cellarml.plans.training_jobs import save_fitted
from cellarml.schema import DEFAULT_MAX_BINS, DEFAULT_MAX_DEPTH, FEATURES, LABEL, SPLIT_SEED, TRAIN_FRACTION
from cellarml.session import scratch_path
from cellarml.sources.csv_files import delivered_lines
from cellarml.sources.lab_csv import accepted_rows, headers


def score_csv_path(spark: SparkSession, model_path: str, data_path: str, report_dir: str | None = None) -> DataFrame:
    """Score the CSV files at ``data_path`` with the model saved at ``model_path`` (folder or zip), and count the rows
    per exact prediction.

    Columns are bound by header name, file by file; files that lack a feature and lines that break the format are left
    out.  Under ``report_dir`` go the number of rows with the prediction sum (``summary``), and all rows in the order
    of their features, label and prediction (``sorted``)."""
    model = restore(spark, model_path).tree()
    model.check_scorable()
    _, judged = scored_lines(delivered_lines(spark, data_path), model)
    report_dir = (report_dir or scratch_path(spark, "csv-reports")).rstrip("/")
    path = scratch_path(spark, "csv-scores")  # sorting goes over its input twice, so lines are parsed before
    judged.where("good").select("features", "label", "prediction").write.parquet(path)
    spark.read.parquet(path).orderBy("features", "label", "prediction").write.parquet(f"{report_dir}/sorted")
    rows = spark.read.parquet(f"{report_dir}/sorted")
    rows.agg(F.count(F.lit(1)).alias("rows"), F.sum("prediction").alias("prediction_sum")).write.parquet(
        f"{report_dir}/summary")
    return rows.groupBy("prediction").count()


def train_from_csv_path(spark: SparkSession, data_path: str, model_path: str | None = None,
                        max_depth: int = DEFAULT_MAX_DEPTH, max_bins: int = DEFAULT_MAX_BINS, seed: int = SPLIT_SEED,
                        overwrite: bool = False) -> DataFrame:
    """Train on the CSV files at ``data_path``, save the model with its input schema at ``model_path``, and report the
    files and rows used and the holdout metrics of the model as reloaded from there.

    Accepted rows are written once, so that the random split is the same for every pass."""
    feats, lines = list(FEATURES), delivered_lines(spark, data_path)
    found = headers(lines).agg(F.count(F.lit(1)).alias("files"), F.count_if(
        F.array_min(F.slice("pos", 1, len(FEATURES))) < 0).alias("rejected")).first()
    path = scratch_path(spark, "csv-rows")
    accepted_rows(lines).select(*feats, LABEL, (F.rand(seed) < TRAIN_FRACTION).alias("train")).write.parquet(path)
    rows = spark.read.parquet(path)
    train, test = (TR.usable_rows(rows.where(side), feats) for side in ("train", "not train"))
    model = TR.fit(train, feats, LABEL, max_depth, max_bins, seed)
    model_path = model_path or scratch_path(spark, "trained-models")
    save_fitted(spark, model, "trained", feats, max_depth, max_bins, model_path, overwrite)
    m = TR.evaluate(PipelineModel.load(restore(spark, model_path).folder + "/pipeline"), test).first()
    total, used = rows.count(), train.count()
    return spark.createDataFrame(
        [(found["files"], found["rejected"], used, m["rows"], total - used - m["rows"], m["rmse"], m["r2"], m["mae"])],
        "files bigint, rejected_files bigint, train_rows bigint, test_rows bigint, skipped_rows bigint, rmse double, "
        "r2 double, mae double")
