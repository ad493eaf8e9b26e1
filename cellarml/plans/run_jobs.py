"""Jobs over the run store: current state, lookups, comparisons and checks.

Where a job takes an experiment name and none is given, it uses the
experiment of the most recently started finished run that has a stored
model, i.e. the experiment a scoring job would most likely load from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.operators import runs as R
from cellarml.plans.common import tables
from cellarml.session import scratch_path
from cellarml.sources.tables import Tables

# Merge of late run updates, in DuckDB SQL: the newest non-null value per field.
RUN_STATE_CTE = """upd AS (SELECT DISTINCT * FROM run_updates),
lu AS (SELECT run_id,
              arg_max(status, updated_at) FILTER (WHERE status IS NOT NULL) AS n_status,
              arg_max(end_time, updated_at) FILTER (WHERE end_time IS NOT NULL) AS n_end_time,
              arg_max(lifecycle_stage, updated_at) FILTER (WHERE lifecycle_stage IS NOT NULL) AS n_stage
       FROM upd GROUP BY run_id),
state AS (SELECT r.run_id, r.experiment_id, r.run_name, r.source_type, r.user_id, r.start_time,
                 coalesce(lu.n_end_time, r.end_time) AS end_time, coalesce(lu.n_status, r.status) AS status,
                 r.artifact_uri, coalesce(lu.n_stage, r.lifecycle_stage) AS lifecycle_stage
          FROM tracked_runs r LEFT JOIN lu ON r.run_id = lu.run_id)"""

LATEST_METRICS_CTE = """ml AS (SELECT run_id, key, arg_max(value, (step, logged_at, value)) AS value, count(*) AS times_logged
       FROM run_metrics GROUP BY run_id, key),
mp AS (SELECT run_id, max(value) FILTER (WHERE key = 'rmse') AS rmse, max(value) FILTER (WHERE key = 'r2') AS r2,
              max(value) FILTER (WHERE key = 'mae') AS mae FROM ml GROUP BY run_id),
md AS (SELECT DISTINCT run_id, CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(value) AS INTEGER) END
              AS max_depth FROM run_params WHERE key = 'maxDepth'),
cmp AS (SELECT s.run_id, s.experiment_id, s.status, md.max_depth, mp.rmse, mp.r2, mp.mae, s.start_time
        FROM state s LEFT JOIN md ON s.run_id = md.run_id LEFT JOIN mp ON s.run_id = mp.run_id
        WHERE s.lifecycle_stage = 'active')"""


def run_state(t: Tables, extra_updates: DataFrame | None = None) -> DataFrame:
    """Run table with late updates merged (optionally with updates written by this library)."""
    updates = t.run_updates
    if extra_updates is not None:
        updates = updates.unionByName(extra_updates, allowMissingColumns=True)
    return R.current_run_state(t.tracked_runs, updates)


def default_experiment_name(t: Tables) -> str:
    """Experiment of the most recently started finished run that has a stored model."""
    state = run_state(t)
    with_model = state.join(t.stored_models.select("run_id"), "run_id", "left_semi")
    best = R.latest_run(with_model, t.experiments, finished_only=True).where(F.col("experiment_name").isNotNull())
    row = best.orderBy(F.col("start_time").desc(), F.col("run_id").desc()).select("experiment_name").limit(1).collect()
    if not row:
        raise ValueError("no finished run with a stored model")
    return row[0][0]


def current_run_state(spark: SparkSession, root: str) -> DataFrame:
    """Every exported run with late status, end time and deletion changes merged in."""
    t = tables(spark, root)
    return run_state(t)


CURRENT_RUN_STATE_SQL = f"WITH {RUN_STATE_CTE} SELECT * FROM state"


def run_list(spark: SparkSession, root: str, experiment_name: str | None = None, store: str | None = None) -> DataFrame:
    """Active runs of the experiments named exactly ``experiment_name``, whatever their status, after
    the deletions kept in ``store`` if one is named."""
    t = tables(spark, root)
    name = experiment_name if experiment_name is not None else default_experiment_name(t)
    state = run_state(t, read_store_updates(spark, store) if store else None)
    return R.runs_of_experiment(state, t.experiments, name).select("run_id", "status", "start_time", "end_time")


# The default experiment: that of the latest finished active run with a stored model.
DEFAULT_EXPERIMENT_SQL = """(SELECT e.name FROM state s JOIN experiments e ON s.experiment_id = e.experiment_id
  WHERE s.lifecycle_stage = 'active' AND s.status = 'FINISHED' AND s.run_id IN (SELECT run_id FROM stored_models)
  ORDER BY s.start_time DESC, s.run_id DESC LIMIT 1)"""


def run_list_sql(name_sql: str) -> str:
    """Reference SQL for ``run_list`` given an SQL expression for the name."""
    return (f"WITH {RUN_STATE_CTE} SELECT run_id, status, start_time, end_time FROM state "
            f"WHERE lifecycle_stage = 'active' AND experiment_id IN "
            f"(SELECT experiment_id FROM experiments WHERE name = {name_sql})")


RUN_LIST_SQL = run_list_sql(DEFAULT_EXPERIMENT_SQL)


def run_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, its most recently started active run, whatever its status."""
    t = tables(spark, root)
    out = R.latest_run(run_state(t), t.experiments, finished_only=False)
    return out.select("experiment_id", "experiment_name", "run_id", "status", "start_time")


RUN_LATEST_SQL = f"""WITH {RUN_STATE_CTE},
b AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id DESC) AS rn
      FROM state WHERE lifecycle_stage = 'active')
SELECT b.experiment_id, e.name AS experiment_name, b.run_id, b.status, b.start_time
FROM b LEFT JOIN experiments e ON b.experiment_id = e.experiment_id WHERE rn = 1"""


def run_latest_finished(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, its most recently started active FINISHED run: the run whose model a
    scoring job should load."""
    t = tables(spark, root)
    out = R.latest_run(run_state(t), t.experiments, finished_only=True)
    return out.select("experiment_id", "experiment_name", "run_id", "start_time", "end_time")


RUN_LATEST_FINISHED_SQL = f"""WITH {RUN_STATE_CTE},
b AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id DESC) AS rn
      FROM state WHERE lifecycle_stage = 'active' AND status = 'FINISHED')
SELECT b.experiment_id, e.name AS experiment_name, b.run_id, b.start_time, b.end_time
FROM b LEFT JOIN experiments e ON b.experiment_id = e.experiment_id WHERE rn = 1"""


def purge_updates_path(store: str) -> str:
    """Folder of deletion updates written by ``run_purge`` under a run store."""
    return f"{store.rstrip('/')}/run_updates"


def read_store_updates(spark: SparkSession, store: str) -> DataFrame | None:
    """Updates written to a run store by this library, if any."""
    path = purge_updates_path(store)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    return spark.read.parquet(path)


def run_purge(spark: SparkSession, root: str, experiment_name: str | None = None,
              purge_time: dt.datetime | None = None, store: str | None = None) -> DataFrame:
    """Delete every active run of the named experiment by appending deletion
    updates to ``store``; returns the runs deleted by this call.  An unknown
    name, or a second purge, deletes nothing.  A deletion comes after all that
    is known of its run, even updates dated after the purge."""
    t = tables(spark, root)
    name = experiment_name if experiment_name is not None else default_experiment_name(t)
    store = store or scratch_path(spark, "run-store")
    when = F.lit(purge_time) if purge_time is not None else F.current_timestamp()
    kept = read_store_updates(spark, store)
    updates = t.run_updates if kept is None else t.run_updates.unionByName(kept, allowMissingColumns=True)
    newest = updates.groupBy("run_id").agg((F.max("updated_at") + F.expr("INTERVAL 1 SECOND")).alias("after_all"))
    doomed = R.runs_of_experiment(run_state(t, kept), t.experiments, name).join(newest, "run_id", "left").select(
        "run_id", F.greatest(when.cast("timestamp"), "after_all").alias("updated_at"), when.cast("timestamp").alias("purged_at"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("timestamp").alias("end_time"), F.lit("deleted").alias("lifecycle_stage"))
    batch = scratch_path(spark, "run-purge")
    doomed.write.parquet(batch)
    written = spark.read.parquet(batch)
    written.drop("purged_at").write.mode("append").parquet(purge_updates_path(store))
    return written.select("run_id", F.col("purged_at").alias("deleted_at"))


def metric_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Per run and metric, the value logged last (greatest step, then time) and how often it
    was logged."""
    return R.metric_latest_values(tables(spark, root).run_metrics)


METRIC_LATEST_VALUES_SQL = """SELECT run_id, key, arg_max(value, (step, logged_at, value)) AS value, count(*) AS times_logged
FROM run_metrics GROUP BY run_id, key"""


def _comparison(t: Tables) -> DataFrame:
    return R.run_comparison(run_state(t), t.run_params, t.run_metrics)


def run_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per active run: depth parameter and latest rmse, r2 and mae side by side."""
    return _comparison(tables(spark, root)).drop("start_time")


RUN_COMPARISON_SQL = (f"WITH {RUN_STATE_CTE}, {LATEST_METRICS_CTE} "
                      "SELECT run_id, experiment_id, status, max_depth, rmse, r2, mae FROM cmp")


def best_run_per_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, the finished run with the lowest holdout rmse (ties: earlier start,
    then smaller run id)."""
    return R.best_run_per_experiment(_comparison(tables(spark, root)))


BEST_RUN_PER_EXPERIMENT_SQL = f"""WITH {RUN_STATE_CTE}, {LATEST_METRICS_CTE},
c AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY rmse, start_time, run_id) AS rn
      FROM cmp WHERE status = 'FINISHED' AND rmse IS NOT NULL AND NOT isnan(rmse))
SELECT experiment_id, run_id, rmse, max_depth FROM c WHERE rn = 1"""


def experiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment (those without runs included): runs by state and first and last start."""
    t = tables(spark, root)
    return R.experiment_summary(t.experiments, run_state(t))


EXPERIMENT_SUMMARY_SQL = f"""WITH {RUN_STATE_CTE}
SELECT e.experiment_id, e.name,
  count(s.run_id) FILTER (WHERE s.lifecycle_stage = 'active') AS active_runs,
  count(s.run_id) FILTER (WHERE s.lifecycle_stage = 'active' AND s.status = 'FINISHED') AS finished,
  count(s.run_id) FILTER (WHERE s.lifecycle_stage = 'active' AND s.status IN ('FAILED', 'KILLED')) AS failed,
  count(s.run_id) FILTER (WHERE s.lifecycle_stage = 'active' AND s.status IN ('RUNNING', 'SCHEDULED')) AS open,
  count(s.run_id) FILTER (WHERE s.lifecycle_stage = 'deleted') AS deleted_runs,
  min(s.start_time) FILTER (WHERE s.lifecycle_stage = 'active') AS first_start,
  max(s.start_time) FILTER (WHERE s.lifecycle_stage = 'active') AS last_start
FROM experiments e LEFT JOIN state s ON e.experiment_id = s.experiment_id GROUP BY e.experiment_id, e.name"""


def model_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per stored model: its run's current state, experiment, logged depth (and whether it
    matches the model's) and latest rmse."""
    t = tables(spark, root)
    state = run_state(t).select("run_id", "status", "lifecycle_stage", "experiment_id")
    names = t.experiments.select("experiment_id", F.col("name").alias("experiment_name"))
    rmse = R.metric_latest_values(t.run_metrics.where(F.col("key") == "rmse")).select("run_id", F.col("value").alias(
        "rmse"))
    out = (t.stored_models.select("model_id", "run_id", "max_depth")
           .join(state, "run_id", "left").join(names, "experiment_id", "left")
           .join(R.logged_max_depth(t.run_params).withColumnRenamed("max_depth", "logged_max_depth"), "run_id", "left")
           .join(rmse, "run_id", "left"))
    return out.select("model_id", "run_id", "status", "lifecycle_stage", "experiment_id", "experiment_name",
                      "max_depth", "logged_max_depth",
                      F.when(F.col("logged_max_depth").isNotNull(),
                             F.col("max_depth") == F.col("logged_max_depth")).alias("depth_matches"), "rmse")


MODEL_LINEAGE_SQL = f"""WITH {RUN_STATE_CTE}, {LATEST_METRICS_CTE}
SELECT m.model_id, m.run_id, s.status, s.lifecycle_stage, s.experiment_id, e.name AS experiment_name, m.max_depth,
       md.max_depth AS logged_max_depth,
       CASE WHEN md.max_depth IS NOT NULL THEN m.max_depth = md.max_depth END AS depth_matches,
       (SELECT value FROM ml WHERE ml.run_id = m.run_id AND ml.key = 'rmse') AS rmse
FROM stored_models m LEFT JOIN state s ON m.run_id = s.run_id LEFT JOIN experiments e ON s.experiment_id = e.experiment_id
LEFT JOIN md ON m.run_id = md.run_id"""


def latest_store_time(t: Tables):
    """The newest time recorded in the run store, as a scalar subquery column:
    the default 'as of' moment."""
    runs = t.tracked_runs.agg(F.greatest(F.max("start_time"), F.max("end_time"))).scalar()
    upd = t.run_updates.agg(F.max("updated_at")).scalar()
    return F.greatest(runs, upd)


def stale_running_runs(spark: SparkSession, root: str, as_of: dt.datetime | None = None, hours: float = 24
                       ) -> DataFrame:
    """Runs still RUNNING or SCHEDULED more than ``hours`` after they started.
    ``as_of`` defaults to the newest time recorded in the run store."""
    t = tables(spark, root)
    when = F.lit(as_of).cast("timestamp") if as_of is not None else latest_store_time(t)
    return R.stale_runs(run_state(t), when, hours)


def stale_running_runs_sql(as_of_sql: str, hours: float = 24) -> str:
    """Reference SQL for ``stale_running_runs`` given an SQL expression for 'as of'."""
    return f"""WITH {RUN_STATE_CTE}, as_of_t AS (SELECT {as_of_sql} AS t)
SELECT run_id, experiment_id, status, start_time, (epoch_us(as_of_t.t) - epoch_us(start_time)) / 3.6e9 AS hours_open
FROM state, as_of_t WHERE lifecycle_stage = 'active' AND status IN ('RUNNING', 'SCHEDULED')
  AND (epoch_us(as_of_t.t) - epoch_us(start_time)) / 3.6e9 > {hours}"""


# 'as of' defaults to the newest time recorded in the run store
STALE_RUNNING_RUNS_SQL = stale_running_runs_sql(
    "(SELECT greatest((SELECT max(start_time) FROM tracked_runs), (SELECT max(end_time) FROM tracked_runs), "
    "(SELECT max(updated_at) FROM run_updates)))")


def run_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Nine counts of broken references and missing records across the run store and models,
    all always present."""
    t = tables(spark, root)
    return R.integrity_counts(t.experiments, t.tracked_runs, run_state(t), t.run_params, t.run_metrics, t.run_tags,
                              t.run_updates, t.stored_models)


RUN_INTEGRITY_CHECK_SQL = f"""WITH {RUN_STATE_CTE}
SELECT 'runs_unknown_experiment' AS "check", count(*) AS count FROM tracked_runs
  WHERE experiment_id NOT IN (SELECT experiment_id FROM experiments)
UNION ALL SELECT 'params_unknown_run', count(*) FROM run_params WHERE run_id NOT IN (SELECT run_id FROM tracked_runs)
UNION ALL SELECT 'metrics_unknown_run', count(*) FROM run_metrics WHERE run_id NOT IN (SELECT run_id FROM tracked_runs)
UNION ALL SELECT 'tags_unknown_run', count(*) FROM run_tags WHERE run_id NOT IN (SELECT run_id FROM tracked_runs)
UNION ALL SELECT 'updates_unknown_run', count(*) FROM run_updates WHERE run_id NOT IN (SELECT run_id FROM tracked_runs)
UNION ALL SELECT 'models_unknown_run', count(*) FROM stored_models WHERE run_id NOT IN (SELECT run_id FROM tracked_runs)
UNION ALL SELECT 'runs_without_max_depth', count(*) FROM tracked_runs
  WHERE run_id NOT IN (SELECT run_id FROM run_params WHERE key = 'maxDepth')
UNION ALL SELECT 'finished_without_metrics', count(*) FROM state
  WHERE status = 'FINISHED' AND run_id NOT IN (SELECT run_id FROM run_metrics)
UNION ALL SELECT 'duplicate_updates', (SELECT count(*) FROM run_updates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM run_updates))"""


def metrics_by_max_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per logged depth over finished runs: runs, runs with an rmse, mean and least rmse."""
    return R.metrics_by_max_depth(_comparison(tables(spark, root)))


METRICS_BY_MAX_DEPTH_SQL = f"""WITH {RUN_STATE_CTE}, {LATEST_METRICS_CTE}
SELECT max_depth, count(*) AS runs, count(*) FILTER (WHERE rmse IS NOT NULL AND NOT isnan(rmse)) AS runs_with_rmse,
       avg(rmse) FILTER (WHERE rmse IS NOT NULL AND NOT isnan(rmse)) AS mean_rmse,
       min(rmse) FILTER (WHERE rmse IS NOT NULL AND NOT isnan(rmse)) AS min_rmse
FROM cmp WHERE status = 'FINISHED' GROUP BY max_depth"""


def request_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per client and UTC day of request: distinct requests, retries and run-pinned requests."""
    return R.request_volume(tables(spark, root).score_requests.select("client_id", "requested_at", "request_id",
                                                                      "run_id"))


REQUEST_VOLUME_DAILY_SQL = """SELECT client_id, CAST(timezone('UTC', requested_at) AS DATE) AS day,
  count(DISTINCT request_id) AS requests, count(*) - count(DISTINCT request_id) AS retries,
  count(DISTINCT request_id) FILTER (WHERE run_id IS NOT NULL) AS pinned
FROM score_requests GROUP BY 1, 2"""


def run_metric_history(spark: SparkSession, root: str) -> DataFrame:
    """Every logged metric value of every run in logging order, with the previous
    value and whether it improved (lower rmse and mae, higher r2), to see how a
    run's error moved while it was logged."""
    return R.metric_history(tables(spark, root).run_metrics)


RUN_METRIC_HISTORY_SQL = """WITH h AS (
  SELECT run_id, key, step, logged_at, value,
         lag(value) OVER (PARTITION BY run_id, key ORDER BY step, logged_at, value) AS previous_value
  FROM run_metrics)
SELECT *, CASE WHEN previous_value IS NOT NULL AND NOT isnan(previous_value) AND NOT isnan(value) THEN
  CASE WHEN key = 'r2' THEN value > previous_value ELSE value < previous_value END END AS improved
FROM h"""
