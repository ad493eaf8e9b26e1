"""Jobs that close the loop from training to scoring: train and score at once, retrain and promote, backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarml.functions.values import all_present
from cellarml.operators import training as TR
from cellarml.operators.curate import current_samples, latest_per_key
from cellarml.operators.evaluation import metric_columns
from cellarml.operators.model_store import restore
from cellarml.operators.models import flatten, load_model
from cellarml.operators.scoring import predict_column
from cellarml.operators.split import is_train
from cellarml.plans.common import tables
from cellarml.plans.run_jobs import default_experiment_name
from cellarml.plans.serving_jobs import latest_model
from cellarml.plans.training_jobs import logged_fit, run_store, train_and_log_run
from cellarml.schema import DEFAULT_MAX_BINS, DEFAULT_MAX_DEPTH, FEATURES, LABEL, SPLIT_SEED
from cellarml.session import scratch_path


def train_log_and_score_latest(spark: SparkSession, root: str, experiment_name: str = "cellarml/latest",
                               store: str | None = None, max_depth: int = 16, max_bins: int = DEFAULT_MAX_BINS,
                               seed: int = SPLIT_SEED) -> DataFrame:
    """Train a tree as a run of the named experiment (created on first use), look up the experiment's latest finished
    run by name, and score every measurement row with the model in that run's artifacts."""
    store = store or scratch_path(spark, "run-store")
    trained = train_and_log_run(spark, root, experiment_name, store, max_depth, max_bins, seed).first()
    if trained["status"] != "FINISHED":
        raise TR.TrainingError(f"run {trained['run_id']} failed")
    runs = run_store(spark, tables(spark, root), store)
    t = runs.tables()
    chosen = latest_model(t, experiment_name)
    saved = runs.model_uri(chosen["run_id"])
    model = restore(spark, saved).tree() if saved else load_model(t.stored_models, t.tree_nodes, chosen["model_id"])
    return t.wine_measurements.select(F.lit(chosen["run_id"]).alias("run_id"), "sample_id", "received_at", LABEL,
                                      predict_column(flatten([model])).alias("prediction"))


def retrain_and_promote(spark: SparkSession, root: str, experiment_name: str | None = None, store: str | None = None,
                        max_depth: int = 16, max_bins: int = DEFAULT_MAX_BINS, seed: int = SPLIT_SEED) -> DataFrame:
    """Fit a new tree on the training side of the keyed split and serve it only if it does better on the other side
    than the model served now.

    The run is logged with its metrics either way.  Only a promoted run gets a model, and jobs score with the latest
    finished run that has one, so the switch is the single row that ends the run."""
    t = tables(spark, root)
    runs = run_store(spark, t, store)
    t = runs.tables()
    name = experiment_name if experiment_name is not None else default_experiment_name(t)
    feats = list(FEATURES)
    usable = current_samples(t.wine_measurements, feats + [LABEL]).where(F.col(LABEL).isNotNull() & all_present(feats))
    usable = usable.select("sample_id", LABEL, *[F.col(f).cast("double").alias(f) for f in feats]).persist()
    train, test = usable.where(is_train(F.col("sample_id"), seed)), usable.where(~is_train(F.col("sample_id"), seed))
    served, served_rmse = latest_model(t, name), None
    if served is not None:
        model = load_model(t.stored_models, t.tree_nodes, served["model_id"])
        if not model.categorical:
            scored = test.withColumn("prediction", predict_column(flatten([model])))
            served_rmse = scored.agg(*metric_columns(LABEL)).first()["rmse"]
    run_id, status, new, _ = logged_fit(
        spark, runs, runs.experiment_id(name), train.drop("sample_id"), test.drop("sample_id"), feats, max_depth,
        max_bins, seed, serve=lambda m: served_rmse is None or m["rmse"] is not None and m["rmse"] < served_rmse)
    usable.unpersist()
    if status != "FINISHED":
        raise TR.TrainingError(f"run {run_id} failed")
    promoted = runs.model_uri(run_id) is not None
    return spark.createDataFrame(
        [(new["rows"], served and served["model_id"], served_rmse, run_id, new["rmse"], promoted)],
        "test_rows bigint, served_model_id string, served_rmse double, new_run_id string, new_rmse double, "
        "promoted boolean")


def snapshots_by_quarter(measurements: DataFrame, columns: list[str]) -> DataFrame:
    """Row versions with the quarters in whose opening snapshot they stand: from ``known`` until before ``replaced``.

    A row is known to the first quarter that begins after it was both measured and received, and stands until a later
    delivery of its sample is known.  Per sample and ``known`` only the last delivery can ever stand, so tasks drop
    the others before the shuffle and a sample delivered very often is at most one row per quarter.  ``current`` marks
    the last delivery of all."""
    begins = F.date_trunc("quarter", F.greatest("measured_at", "received_at")) + F.expr("interval 3 months")
    rows = measurements.select("sample_id", "received_at", F.date_trunc("quarter", "measured_at").cast("date").alias(
        "quarter"), begins.cast("date").alias("known"), *columns)
    rows = latest_per_key(rows, ["sample_id", "known"], "received_at")
    later = Window.partitionBy("sample_id").orderBy("received_at").rowsBetween(1, Window.unboundedFollowing)
    return rows.withColumn("replaced", F.min("known").over(later)).withColumn(
        "current", F.count("known").over(later) == 0)


def backtest_by_quarter(spark: SparkSession, root: str, max_depth: int = DEFAULT_MAX_DEPTH,
                        max_bins: int = DEFAULT_MAX_BINS, seed: int = SPLIT_SEED) -> DataFrame:
    """For each quarter, the error on its wines of a tree fitted on what was known before it began.

    One pass over the deliveries gives every quarter's snapshot; it is written once, and each quarter reads from it."""
    feats = list(FEATURES)
    rows = snapshots_by_quarter(tables(spark, root).wine_measurements, feats + [LABEL])
    rows = rows.where(F.col(LABEL).isNotNull() & all_present(feats))
    path = scratch_path(spark, "snapshots")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    out = []
    for row in rows.where("current").select("quarter").distinct().orderBy("quarter").collect():
        quarter = F.lit(row["quarter"])
        train = rows.where((F.col("known") <= quarter) & (F.col("replaced").isNull() | (F.col("replaced") > quarter)))
        train = TR.usable_rows(train, feats)
        known = train.agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean")).first()
        if not known["n"]:
            continue
        model = TR.fit(train, feats, LABEL, max_depth, max_bins, seed)
        test = TR.usable_rows(rows.where(F.col("current") & (F.col("quarter") == quarter)), feats)
        error = F.col(LABEL) - F.lit(known["mean"])
        m = model.transform(test).agg(*metric_columns(LABEL), F.sqrt(F.avg(error * error)).alias("baseline")).first()
        out.append((row["quarter"], known["n"], m["rows"], m["baseline"], m["rmse"], m["r2"], m["mae"]))
    return spark.createDataFrame(out, "quarter date, train_rows bigint, test_rows bigint, baseline_rmse double, "
                                      "rmse double, r2 double, mae double")
