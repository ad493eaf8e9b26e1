"""Writing training runs as tables: experiments, runs, params, metrics, tags, updates.

Every call appends a few rows to a Parquet table under the store folder, in
the same layout as the exported run tables, so the readers in
:mod:`cellarml.operators.runs` work on both.  A run is appended as RUNNING;
its end is a row in ``run_updates`` (FINISHED or FAILED with an end time),
so a run that dies mid-way stays visibly open instead of vanishing.  Models of runs are listed with their nodes,
so a job that looks up a run's model finds logged and exported ones alike.  A model counts once its run has
finished, which is one row: there is no moment at which half a model is served.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarml.sources.tables import Tables

SCHEMAS = {
    "experiments": "experiment_id bigint, name string, artifact_location string, lifecycle_stage string, "
                   "created_at timestamp",
    "tracked_runs": "run_id string, experiment_id bigint, run_name string, source_type string, user_id string, "
                    "start_time timestamp, end_time timestamp, status string, artifact_uri string, "
                    "lifecycle_stage string",
    "run_params": "run_id string, key string, value string",
    "run_metrics": "run_id string, key string, value double, step bigint, logged_at timestamp",
    "run_tags": "run_id string, key string, value string",
    "run_updates": "run_id string, updated_at timestamp, status string, end_time timestamp, lifecycle_stage string",
    "stored_models": "model_id string, run_id string, uri string, layout string, input_schema_json string, "
                     "label_col string, feature_cols array<string>, max_depth int, max_bins int, saved_at timestamp",
    "tree_nodes": "model_id string, node_id int, prediction double, impurity double, gain double, left_child int, "
                  "right_child int, split struct<feature_index: int, left_categories_or_threshold: array<double>, "
                  "num_categories: int>, instance_count bigint",
}

STORE_FORMAT = "cellarml-runs-1"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class RunStore:
    def __init__(self, spark: SparkSession, folder: str, exported: Tables | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.exported = exported

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def _append(self, table: str, rows: list[tuple]) -> None:
        if rows:
            self.spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(self.path(table))

    def _exists(self, table: str) -> bool:
        p = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(table))
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def table(self, table: str) -> DataFrame:
        """Store rows, plus the exported table when one was given."""
        parts = []
        if self.exported is not None:
            parts.append(getattr(self.exported, table))
        if self._exists(table):
            parts.append(self.spark.read.parquet(self.path(table)))
        if not parts:
            return self.spark.createDataFrame([], SCHEMAS[table])
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def experiment_id(self, name: str) -> int:
        """Id of the experiment named exactly ``name``; created on first use."""
        exps = self.table("experiments")
        hit = exps.where(F.col("name") == F.lit(name)).orderBy("experiment_id").select("experiment_id").first()
        if hit is not None:
            return int(hit[0])
        top = exps.agg(F.max("experiment_id")).first()[0]
        new_id = int(top or 0) + 1
        self._append("experiments", [(new_id, name, f"{self.folder}/artifacts/{new_id}", "active", _now())])
        return new_id

    def new_run_id(self) -> str:
        runs = self.table("tracked_runs").select("run_id")
        while True:
            rid = uuid.uuid4().hex
            if runs.where(F.col("run_id") == rid).isEmpty():
                return rid

    def artifact_uri(self, experiment_id: int, run_id: str) -> str:
        return f"{self.folder}/artifacts/{experiment_id}/{run_id}/artifacts"

    def start_run(self, experiment_id: int, run_name: str | None = None, user: str = "cellarml") -> tuple[str, dt.datetime]:
        rid = self.new_run_id()
        start = _now()
        self._append("tracked_runs", [(rid, experiment_id, run_name, "JOB", user, start, None, "RUNNING",
                                       self.artifact_uri(experiment_id, rid), "active")])
        return rid, start

    def log_params(self, run_id: str, params: dict) -> None:
        self._append("run_params", [(run_id, k, str(v)) for k, v in params.items()])

    def log_metrics(self, run_id: str, metrics: dict, step: int = 0) -> None:
        """Logs the metrics that have a value; readers show the others as null."""
        when = _now()
        self._append("run_metrics", [(run_id, k, float(v), step, when) for k, v in metrics.items() if v is not None])

    def set_tags(self, run_id: str, tags: dict) -> None:
        self._append("run_tags", [(run_id, k, str(v)) for k, v in tags.items()])

    def log_model(self, run_id: str, uri: str, meta: dict, schema_json: str, nodes: DataFrame) -> None:
        """List a saved model as that of a run; its id is the run's."""
        columns = T.StructType.fromDDL(SCHEMAS["tree_nodes"]).names
        nodes.withColumn("model_id", F.lit(run_id)).select(*columns).write.mode("append").parquet(self.path("tree_nodes"))
        self._append("stored_models", [(run_id, run_id, uri, "dir", schema_json, meta["label_col"], meta["feature_cols"],
                                        int(meta["max_depth"]), int(meta["max_bins"]), _now())])

    def model_uri(self, run_id: str) -> str | None:
        """Where the model of a run logged here is saved; None for other runs."""
        if not self._exists("stored_models"):
            return None
        row = self.spark.read.parquet(self.path("stored_models")).where(F.col("run_id") == run_id).first()
        return row["uri"] if row else None

    def tables(self) -> Tables:
        """The exported tables with everything logged here added."""
        return _WithLogged(self)

    def end_run(self, run_id: str, status: str) -> dt.datetime:
        end = _now()
        self._append("run_updates", [(run_id, end, status, end, None)])
        return end


class _WithLogged(Tables):
    def __init__(self, store: RunStore):
        super().__init__(store.spark, store.exported.root if store.exported else store.folder)
        self.store = store

    def __getattr__(self, name: str) -> DataFrame:
        return self.store.table(name) if name in SCHEMAS else super().__getattr__(name)
