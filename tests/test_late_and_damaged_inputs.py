"""Rows that come late, go missing or arrive damaged: nothing may be lost or counted twice.  All rows are made up for the tests."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from cellarml.operators.profiling import population_stability
from cellarml.operators.run_store import RunStore
from cellarml.operators.tree_checks import tree_problems
from cellarml.operators.upsert import CuratedTable
from cellarml.plans import csv_jobs as cj
from cellarml.plans import model_jobs as mj
from cellarml.plans import run_jobs as rj
from cellarml.schema import FEATURES
from cellarml.sources.lab_csv import checked_lines, split_fields
from tests.conftest import data_dir
from tests.test_edge_cases import T0, run_root
from tests.test_small_inputs import GOOD, HEADER, MODEL

__all__ = ["run_root"]


def test_a_day_delivered_in_two_parts_is_merged_whole(spark, tmp_path):
    day = dt.datetime(2026, 1, 5)
    rows = [(1, day, "old"), (2, day, "only"), (1, day + dt.timedelta(hours=9), "new"), (3, day + dt.timedelta(hours=9), "late")]
    rows = spark.createDataFrame(rows, "sample_id long, received_at timestamp, v string").withColumn("day", F.to_date("received_at"))
    table = CuratedTable(spark, str(tmp_path / "t"))
    assert table.merge(rows.where(F.hour("received_at") == 0)) == 1
    assert table.merge(rows) == 1 and table.merge(rows) == 0
    assert sorted((r.sample_id, r.v) for r in table.read().collect()) == [(1, "new"), (2, "only"), (3, "late")]


def test_every_data_line_is_accepted_or_quarantined(spark):
    lines = {"no header.csv": {2: GOOD + ",6", 3: GOOD + ",5"},
             "odd.csv": {1: HEADER, 2: GOOD + ',6"', 3: GOOD + ",99999999999", 4: GOOD + ",2147483647", 5: ""}}
    rows = [(f, n, line) for f, own in lines.items() for n, line in own.items()]
    found = checked_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()
    assert {(r.file_name, r.line_no): r.reason for r in found} == {
        ("no header.csv", 2): "file_header", ("no header.csv", 3): "file_header",
        ("odd.csv", 2): None, ("odd.csv", 3): "value", ("odd.csv", 4): None}
    assert {r.quality for r in found if r.reason is None} == {6, 2147483647}


def test_fields_split_at_commas_outside_quotes(spark):
    lines = {"a,b": ["a", "b"], ",": ["", ""], 'a,"b,c",d': ["a", "b,c", "d"], 'a,b"': ["a", "b"], 'a,"b,c': ["a", "b,c"],
             ' a , "b" ,': ["a", "b", ""], "x": ["x"], "1," * 5000 + "2": ["1"] * 5000 + ["2"]}
    got = spark.createDataFrame([(k,) for k in lines], "line string").select("line", split_fields(F.col("line")).alias("f")).collect()
    assert {r.line: r.f for r in got} == lines


def test_an_empty_field_fails_whatever_its_type(spark):
    valid = spark.createDataFrame([("",), ("x",)], "v string").select("v", cj._valid_for("string", F.col("v")).alias("ok")).collect()
    assert {r.v: r.ok for r in valid} == {"": False, "x": True}


def test_stability_of_an_empty_period_is_null(spark):
    samples = spark.createDataFrame([(float(i),) * len(FEATURES) for i in range(20)], ", ".join(f"{f} double" for f in FEATURES))
    for baseline, current in ((True, False), (False, True)):
        out = population_stability(samples, F.lit(baseline), F.lit(current)).collect()
        assert len(out) == len(FEATURES) and all(r.psi is None for r in out)


def test_a_purge_holds_whatever_its_date(spark, run_root, tmp_path):
    root, store = tmp_path / "runs", str(tmp_path / "store")
    shutil.copytree(run_root, root)
    spark.createDataFrame([("r1", T0 + dt.timedelta(days=400), None, None, "active")],
                          "run_id string, updated_at timestamp, status string, end_time timestamp, lifecycle_stage string") \
        .write.mode("append").parquet(str(root / "run_updates.parquet"))
    purged = rj.run_purge(spark, str(root), "a", T0 + dt.timedelta(days=9), store).collect()
    assert {r.run_id for r in purged} == {"r1", "r2", "r3", "r4"}
    assert {r.deleted_at.replace(tzinfo=None) for r in purged} == {T0 + dt.timedelta(days=9)}
    assert rj.run_purge(spark, str(root), "a", T0 + dt.timedelta(days=9), store).count() == 0
    assert rj.run_list(spark, str(root), "a", store).count() == 0 and rj.run_list(spark, str(root), "a").count() == 4


def test_a_metric_without_value_is_left_out(spark, tmp_path):
    store = RunStore(spark, str(tmp_path / "store"))
    store.log_metrics("r", {"rmse": 0.5, "r2": None})
    assert [(r.key, r.value) for r in store.table("run_metrics").collect()] == [("rmse", 0.5)]


@pytest.mark.parametrize("levels", [3, 45])
def test_depth_of_trees_has_no_bound(spark, levels):
    split, none = (0, [1.0], -1), (-1, [], -1)
    nodes = [row for i in range(levels) for row in ((2 * i, 2 * i + 1, 2 * i + 2, split), (2 * i + 1, -1, -1, none))]
    nodes = spark.createDataFrame([("m", *n) for n in [*nodes, (2 * levels, -1, -1, none)]],
                                  "model_id string, node_id int, left_child int, right_child int, "
                                  "split struct<feature_index:int,left_categories_or_threshold:array<double>,num_categories:int>")
    row = tree_problems(nodes).first()
    assert not row.broken and row.depth == levels


def test_missing_predictions_are_mismatches(spark, monkeypatch):
    """A scorer that answers nothing must not pass the bundle's check."""
    def silent(bundle, features):
        def run(batches):
            for batch in batches:
                yield batch[["expected"]].assign(prediction=float("nan"))
        return run

    monkeypatch.setattr(mj, "score_batches", silent)
    row = mj.export_portable_bundle(spark, data_dir("sf0.001"), MODEL).first()
    assert row.rows_checked > 0 and row.mismatches > 0.9 * row.rows_checked
