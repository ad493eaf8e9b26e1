"""Small hand-built tables: a five-run store with known answers, and empty inputs."""

import datetime as dt
import shutil

import pytest

from cellarml.operators.training import TrainingError
from cellarml.plans import run_jobs as rj
from cellarml.plans import scoring_jobs as sj
from cellarml.plans import training_jobs as tj
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def run_root(spark, tmp_path_factory):
    """Made-up runs: experiment a has r1..r4 (r2 and r3 start together, r4 failed last), b has r5."""
    root = tmp_path_factory.mktemp("runs")
    spark.createDataFrame([(1, "a", "store://1", "active", T0), (2, "b", "store://2", "active", T0)],
                          "experiment_id bigint, name string, artifact_location string, lifecycle_stage string, "
                          "created_at timestamp").write.parquet(str(root / "experiments.parquet"))
    runs = [("r1", 1, T0, "FINISHED"), ("r2", 1, T0 + dt.timedelta(days=1), "FINISHED"),
            ("r3", 1, T0 + dt.timedelta(days=1), "FINISHED"), ("r4", 1, T0 + dt.timedelta(days=2), "FAILED"),
            ("r5", 2, T0, "FINISHED")]
    spark.createDataFrame([(r, e, None, "JOB", "u", s, s + dt.timedelta(hours=1), st, f"store://{r}", "active")
                           for r, e, s, st in runs],
                          "run_id string, experiment_id bigint, run_name string, source_type string, user_id string, "
                          "start_time timestamp, end_time timestamp, status string, artifact_uri string, "
                          "lifecycle_stage string").write.parquet(str(root / "tracked_runs.parquet"))
    spark.createDataFrame([], "run_id string, updated_at timestamp, status string, end_time timestamp, "
                              "lifecycle_stage string").write.parquet(str(root / "run_updates.parquet"))
    return str(root)


def test_latest_and_latest_finished(spark, run_root):
    latest = {r.experiment_name: r.run_id for r in rj.run_latest(spark, run_root).collect()}
    assert latest == {"a": "r4", "b": "r5"}
    finished = {r.experiment_name: r.run_id for r in rj.run_latest_finished(spark, run_root).collect()}
    assert finished == {"a": "r3", "b": "r5"}          # the greater id breaks the start-time tie


def test_purge(spark, run_root, tmp_path):
    store = str(tmp_path / "store")
    assert rj.run_purge(spark, run_root, "unknown", T0, store).count() == 0
    purged = {r.run_id for r in rj.run_purge(spark, run_root, "a", T0 + dt.timedelta(days=9), store).collect()}
    assert purged == {"r1", "r2", "r3", "r4"}
    t = rj.tables(spark, run_root)
    state = rj.run_state(t, rj.read_store_updates(spark, store))
    assert {r.run_id for r in state.where("lifecycle_stage = 'active'").collect()} == {"r5"}


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    src = data_dir()
    spark.read.parquet(f"{src}/wine_measurements.parquet").limit(0).write.parquet(
        str(root / "wine_measurements.parquet"))
    for t in ("stored_models", "tree_nodes"):
        shutil.copy(f"{src}/{t}.parquet", root / f"{t}.parquet")
    return str(root)


def test_empty_inputs_give_zero_counts_and_null_figures(spark, empty_root):
    s = sj.prediction_summary(spark, empty_root).first()
    assert (s["count"], s.prediction_sum, s.prediction_sum_text) == (0, None, None)
    h = sj.holdout_metrics(spark, empty_root).first()
    assert (h.rows, h.skipped, h.rmse, h.r2, h.mae) == (0, 0, None, None, None)
    assert sj.top_predictions(spark, empty_root).count() == 0
    assert sj.sorted_predictions(spark, empty_root).count() == 0


def test_fitting_without_rows_is_refused(spark, empty_root):
    with pytest.raises(TrainingError):
        tj.fit_tree(spark, empty_root).collect()
