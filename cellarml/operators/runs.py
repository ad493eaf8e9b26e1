"""The run store: experiments, training runs, their params, metrics, tags and updates.

Runs are exported at one moment (``tracked_runs``); later changes arrive as
``run_updates`` rows that set the fields they hold.  Everything here is a
join or grouped aggregate keyed by run or experiment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarml.operators.curate import latest_per_key

RUN_COLUMNS = ["run_id", "experiment_id", "run_name", "source_type", "user_id", "start_time", "end_time", "status",
               "artifact_uri", "lifecycle_stage"]
MERGED_FIELDS = ["status", "end_time", "lifecycle_stage"]


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per run, each field's newest non-null value.  ``max_by`` ignores rows
    whose ordering is null, so a row only competes for the fields it sets;
    copies of one update carry equal values, so duplicates cannot disagree."""
    return updates.groupBy("run_id").agg(*[
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("updated_at"))).alias(f"_new_{f}")
        for f in MERGED_FIELDS])


def current_run_state(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Exported runs with late updates merged in; updates for unknown runs are ignored."""
    merged = runs.join(latest_updates(updates), "run_id", "left")
    return merged.select(*[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in MERGED_FIELDS else F.col(c)
                           for c in RUN_COLUMNS])


def active(state: DataFrame) -> DataFrame:
    return state.where(F.col("lifecycle_stage") == "active")


def experiment_ids(experiments: DataFrame, name: str) -> DataFrame:
    """Experiments whose name equals ``name`` exactly (case, spaces and symbols matter)."""
    return experiments.where(F.col("name") == F.lit(name)).select("experiment_id")


def runs_of_experiment(state: DataFrame, experiments: DataFrame, name: str) -> DataFrame:
    return active(state).join(experiment_ids(experiments, name), "experiment_id", "left_semi")


def latest_run(state: DataFrame, experiments: DataFrame, finished_only: bool) -> DataFrame:
    """Per experiment, the active run started last (ties: greater run_id)."""
    cand = active(state)
    if finished_only:
        cand = cand.where(F.col("status") == "FINISHED")
    best = latest_per_key(cand, "experiment_id", [F.col("start_time").desc(), F.col("run_id").desc()])
    names = experiments.select("experiment_id", F.col("name").alias("experiment_name"))
    return best.join(names, "experiment_id", "left")


def whole_number(text: Column) -> Column:
    """Integer value of text holding a whole number after trimming spaces, else null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def logged_max_depth(params: DataFrame) -> DataFrame:
    p = params.where(F.col("key") == "maxDepth").dropDuplicates(["run_id", "key"])
    return p.select("run_id", whole_number(F.col("value")).alias("max_depth"))


def metric_latest_values(metrics: DataFrame) -> DataFrame:
    """Per (run, metric): the value logged at the greatest step, then the latest time."""
    counted = metrics.groupBy("run_id", "key").agg(
        F.count(F.lit(1)).alias("times_logged"),
        F.max_by(F.col("value"), F.struct("step", "logged_at", "value")).alias("value"))
    return counted.select("run_id", "key", "value", "times_logged")


def latest_metric_columns(metrics: DataFrame, keys=("rmse", "r2", "mae")) -> DataFrame:
    """One row per run with one column per metric key (pivot over a fixed key list)."""
    latest = metric_latest_values(metrics.where(F.col("key").isin(list(keys))))
    return latest.groupBy("run_id").pivot("key", list(keys)).agg(F.first("value"))


def run_comparison(state: DataFrame, params: DataFrame, metrics: DataFrame) -> DataFrame:
    runs = active(state).select("run_id", "experiment_id", "status", "start_time")
    out = runs.join(logged_max_depth(params), "run_id", "left").join(latest_metric_columns(metrics), "run_id", "left")
    return out.select("run_id", "experiment_id", "status", "max_depth", "rmse", "r2", "mae", "start_time")


def best_run_per_experiment(comparison: DataFrame) -> DataFrame:
    cand = comparison.where((F.col("status") == "FINISHED") & F.col("rmse").isNotNull() & ~F.isnan("rmse"))
    best = latest_per_key(cand, "experiment_id", [F.col("rmse").asc(), F.col("start_time").asc(),
                                                   F.col("run_id").asc()])
    return best.select("experiment_id", "run_id", "rmse", "max_depth")


def experiment_summary(experiments: DataFrame, state: DataFrame) -> DataFrame:
    is_active = F.col("lifecycle_stage") == "active"
    per_exp = state.groupBy("experiment_id").agg(
        F.count_if(is_active).alias("active_runs"),
        F.count_if(is_active & (F.col("status") == "FINISHED")).alias("finished"),
        F.count_if(is_active & F.col("status").isin("FAILED", "KILLED")).alias("failed"),
        F.count_if(is_active & F.col("status").isin("RUNNING", "SCHEDULED")).alias("open"),
        F.count_if(F.col("lifecycle_stage") == "deleted").alias("deleted_runs"),
        F.min(F.when(is_active, F.col("start_time"))).alias("first_start"),
        F.max(F.when(is_active, F.col("start_time"))).alias("last_start"))
    out = experiments.select("experiment_id", "name").join(per_exp, "experiment_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("experiment_id", "name",
                      *[F.coalesce(F.col(c), zero).alias(c) for c in
                        ["active_runs", "finished", "failed", "open", "deleted_runs"]],
                      "first_start", "last_start")


def stale_runs(state: DataFrame, as_of: Column, hours: float) -> DataFrame:
    age_h = (F.unix_micros(as_of) - F.unix_micros(F.col("start_time"))) / 3.6e9
    return active(state).where(F.col("status").isin("RUNNING", "SCHEDULED")).select(
        "run_id", "experiment_id", "status", "start_time", age_h.alias("hours_open")).where(
        F.col("hours_open") > hours)


def integrity_counts(experiments: DataFrame, runs: DataFrame, state: DataFrame, params: DataFrame,
                     metrics: DataFrame, tags: DataFrame, updates: DataFrame, models: DataFrame) -> DataFrame:
    """Nine consistency counts, each an anti-join or a grouped count, as one union."""
    run_ids = runs.select("run_id")

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("check"), "count")

    def unknown(name: str, df: DataFrame) -> DataFrame:
        return counted(name, df.select("run_id").join(run_ids, "run_id", "left_anti"))

    dup = updates.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("duplicate_updates").alias("check"), (F.col("n") - updates.distinct().agg(F.count(F.lit(1))).scalar())
        .alias("count"))
    parts = [
        counted("runs_unknown_experiment", runs.join(experiments.select("experiment_id"), "experiment_id", "left_anti")),
        unknown("params_unknown_run", params),
        unknown("metrics_unknown_run", metrics),
        unknown("tags_unknown_run", tags),
        unknown("updates_unknown_run", updates),
        unknown("models_unknown_run", models),
        counted("runs_without_max_depth",
                run_ids.join(params.where(F.col("key") == "maxDepth").select("run_id"), "run_id", "left_anti")),
        counted("finished_without_metrics",
                state.where(F.col("status") == "FINISHED").select("run_id")
                .join(metrics.select("run_id"), "run_id", "left_anti")),
        dup,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metrics_by_max_depth(comparison: DataFrame) -> DataFrame:
    fin = comparison.where(F.col("status") == "FINISHED")
    ok = F.col("rmse").isNotNull() & ~F.isnan("rmse")
    return fin.groupBy("max_depth").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(ok).alias("runs_with_rmse"),
        F.avg(F.when(ok, F.col("rmse"))).alias("mean_rmse"), F.min(F.when(ok, F.col("rmse"))).alias("min_rmse"))


def request_volume(requests: DataFrame) -> DataFrame:
    """Per client and day: distinct requests, retries and requests pinned to a run.
    A retry shares its request's requested_at, so both copies fall on one day."""
    day = F.to_date("requested_at")
    per_req = requests.groupBy("client_id", day.alias("day"), "request_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("run_id").isNotNull().cast("int")).alias("pinned"))
    return per_req.groupBy("client_id", "day").agg(
        F.count(F.lit(1)).alias("requests"), (F.sum("copies") - F.count(F.lit(1))).alias("retries"),
        F.sum("pinned").cast("bigint").alias("pinned"))


# Metrics where a larger value is better; for the others (rmse, mae) smaller is better.
LARGER_IS_BETTER = ("r2",)


def metric_history(metrics: DataFrame) -> DataFrame:
    """Every logged metric value in order (step, then time, then value) with the
    previous value of the same run and metric and whether it improved on it."""
    w = Window.partitionBy("run_id", "key").orderBy("step", "logged_at", "value")
    prev = F.lag("value").over(w)
    better = F.when(F.col("key").isin(*LARGER_IS_BETTER), F.col("value") > F.col("previous_value")).otherwise(
        F.col("value") < F.col("previous_value"))
    comparable = F.col("previous_value").isNotNull() & ~F.isnan("previous_value") & ~F.isnan("value")
    out = metrics.select("run_id", "key", "step", "logged_at", "value", prev.alias("previous_value"))
    return out.select("*", F.when(comparable, better).alias("improved"))
