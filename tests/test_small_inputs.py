"""Jobs without a SQL statement of their result, checked on small tables built
here (with odd rows) against hand-worked answers and a brute-force scorer."""

import datetime as dt
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarml.functions.portable import PortableTree
from cellarml.operators.models import load_model
from cellarml.operators.split import train_test_split
from cellarml.plans import csv_jobs as cj
from cellarml.plans import measurement_jobs as mj
from cellarml.plans import scoring_jobs as sj
from cellarml.schema import FEATURES
from tests.conftest import data_dir

MODEL = "mdl-003-c9ad48fe12"
HEADER = ",".join(FEATURES + ["quality"])
GOOD = "7.0,0.27,0.36,20.7,0.045,45,170,1.001,3.0,0.45,8.8"

# Made-up deliveries for the test: one file per kind of dirt.
FILES = {
    "a.csv": [HEADER, GOOD + ",6", "n/a" + GOOD[3:] + ",6", GOOD, "", GOOD.replace("3.0,", "NaN,") + ",5",
              GOOD + ",6.5", GOOD + ",6"],
    "b.csv": ["﻿" + ",".join(f'"{c.upper()}"' for c in FEATURES + ["quality"]) + "\r", GOOD + ",7\r"],
    "c.csv": [",".join(c for c in FEATURES + ["quality"] if c != "ph"), GOOD + ",6"],
    "d.csv": [HEADER.replace("sulphates,alcohol", "alcohol,sulphates"), GOOD + ",5"],
    "e.csv": [",".join(FEATURES), GOOD],
    "f.csv": [HEADER + ",batch note", GOOD + ",6, Fass 3 "],
}


@pytest.fixture(scope="module")
def small_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("small")
    rows = [(name, i + 1, line, dt.datetime(2026, 1, 1, 0, i)) for name, lines in FILES.items()
            for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string, delivered_at timestamp") \
        .write.parquet(str(root / "lab_csv_lines.parquet"))
    for t in ("stored_models", "tree_nodes"):
        shutil.copy(f"{data_dir()}/{t}.parquet", root / f"{t}.parquet")
    return str(root)


def test_ingest_and_quarantine(spark, small_root, tmp_path):
    acc = {(r.file_name, r.line_no): r for r in cj.ingest_lab_csv(spark, small_root, str(tmp_path / "i")).collect()}
    err = {(r.file_name, r.line_no): r.reason for r in cj.csv_line_errors(spark, small_root).collect()}
    assert err == {("a.csv", 3): "value", ("a.csv", 4): "field_count", ("a.csv", 7): "value",
                   ("c.csv", 2): "file_header"}
    assert set(acc) == {("a.csv", 2), ("a.csv", 6), ("a.csv", 8), ("b.csv", 2), ("d.csv", 2), ("e.csv", 2),
                        ("f.csv", 2)}
    assert np.isnan(acc[("a.csv", 6)].ph) and acc[("a.csv", 6)].quality == 5
    assert acc[("b.csv", 2)].quality == 7 and acc[("e.csv", 2)].quality is None
    # d.csv names alcohol before sulphates: values follow the header
    assert acc[("d.csv", 2)].alcohol == 0.45 and acc[("d.csv", 2)].sulphates == 8.8


def test_header_drift_and_inference(spark, small_root):
    kinds = {r.file_name: (r.kind, r.has_bom, r.quoted, r.data_lines)
             for r in cj.csv_header_drift(spark, small_root).collect()}
    assert kinds == {"a.csv": ("standard", False, False, 6), "b.csv": ("case", True, True, 1),
                     "c.csv": ("other", False, False, 1), "d.csv": ("reordered", False, False, 1),
                     "e.csv": ("unlabelled", False, False, 1), "f.csv": ("extra_column", False, False, 1)}
    types = {(r.file_name, r.column_name): r.inferred_type for r in cj.infer_csv_schema(spark, small_root).collect()}
    assert types[("a.csv", "free_sulfur_dioxide")] == "int"
    assert types[("a.csv", "fixed_acidity")] == "string"       # 'n/a' on a full-width line
    assert types[("a.csv", "ph")] == "double"                  # NaN counts as a decimal
    assert types[("f.csv", "batch note")] == "string"
    assert types[("b.csv", "QUALITY")] == "int"


def test_strict_validation_against_model_schema(spark, small_root):
    v = {r.file_name: (r.passed, r.first_bad_line, r.reason)
         for r in cj.validate_csv_against_schema(spark, small_root, MODEL).collect()}
    assert v["a.csv"] == (False, 3, "value")
    assert v["b.csv"] == (False, 1, "header")
    assert v["e.csv"] == (False, 1, "header")
    out = {r.file_name: r for r in cj.score_csv_with_stored_schema(spark, small_root, MODEL).collect()}
    assert all(not r.passed and r.rows is None for r in out.values())


def _brute(spark, root, model_id, rows):
    t = sj.tables(spark, root)
    m = load_model(t.stored_models, t.tree_nodes, model_id)
    doc = {"model_id": m.model_id, "feature_cols": m.feature_cols, "nodes": [
        {"node_id": k, "prediction": v[0], "left_child": v[1], "right_child": v[2],
         "feature_index": v[3] if v[3] is not None else -1, "threshold": v[4], "num_categories": v[5]}
        for k, v in m.nodes.items()]}
    return PortableTree(doc).predict(np.array(rows, dtype=float))


def test_score_by_model_feature_names(spark, small_root):
    out = {r.file_name: r for r in cj.score_csv_with_model_schema(spark, small_root, MODEL).collect()}
    good = [float(x) for x in GOOD.split(",")]
    p = _brute(spark, small_root, MODEL, [good])[0]
    assert out["c.csv"].accepted is False and out["c.csv"].rows is None
    a = out["a.csv"]
    # lines 2, 6, 7, 8 have good feature fields (quality is not read); 6 holds NaN
    assert (a.rows, a.bad_lines, a.scored) == (4, 2, 3)
    assert a.prediction_sum == pytest.approx(3 * p)
    for name in ("b.csv", "e.csv", "f.csv"):
        assert out[name].scored == 1 and out[name].prediction_sum == pytest.approx(p)
    swapped = list(good)
    swapped[9], swapped[10] = swapped[10], swapped[9]
    assert out["d.csv"].prediction_sum == pytest.approx(_brute(spark, small_root, MODEL, [swapped])[0])


def test_report_rows_number_the_good_lines_of_each_file(spark, small_root):
    rows = cj.csv_file_report_rows(spark, small_root, MODEL).collect()
    assert [(r.line_no, r.position) for r in sorted(rows, key=lambda r: r.line_no) if r.file_name == "a.csv"] == [
        (2, 1), (6, 2), (7, 3), (8, 4)]
    assert all(r.prediction_text == (None if r.prediction is None else f"{r.prediction:.3f}") for r in rows)
    for file in cj.score_csv_with_model_schema(spark, small_root, MODEL).where("accepted").collect():
        own = [r.prediction for r in rows if r.file_name == file.file_name]
        assert len(own) == file.rows and sum(p or 0 for p in own) == pytest.approx(file.prediction_sum or 0)


def test_split_is_stable_under_repartitioning(spark, sf):
    m = spark.read.parquet(f"{sf}/wine_measurements.parquet")
    a = train_test_split(m)
    b = train_test_split(m.repartition(7, "estate_id"))
    assert a.exceptAll(b).count() == 0 and a.count() == m.select("sample_id").distinct().count()
    share = a.where(F.col("side") == "train").count() / a.count()
    assert 0.67 < share < 0.73


def _rank_ok(values, probability, estimate, tol=0.001):
    values = np.sort(values)
    n = len(values)
    target = int(np.ceil(probability * n))
    lo = np.searchsorted(values, estimate, "left") + 1
    hi = np.searchsorted(values, estimate, "right")
    return hi >= lo and (abs(lo - target) <= tol * n or abs(hi - target) <= tol * n or lo <= target <= hi)


def test_approximate_quantiles_within_rank_error(spark, sf):
    cur = mj.curate_measurements(spark, sf).toPandas()
    for r in mj.approx_feature_quantiles(spark, sf).collect():
        vals = cur[r.feature].dropna().to_numpy()
        vals = vals[~np.isnan(vals)]
        assert _rank_ok(vals, r.probability, r.value), (r.feature, r.probability)
    preds = sj.score_measurements(spark, sf).toPandas()["prediction"].dropna().to_numpy()
    leaves = set(preds)
    for r in sj.approx_prediction_quantiles(spark, sf).collect():
        assert r.value in leaves and _rank_ok(preds, r.probability, r.value)


def test_distinct_samples_per_estate_within_five_percent(spark, sf):
    m = spark.read.parquet(f"{sf}/wine_measurements.parquet")
    exact = {r.estate_id: r.n for r in m.groupBy("estate_id").agg(F.count_distinct("sample_id").alias("n")).collect()}
    est = {r.estate_id: r.distinct_samples for r in mj.approx_distinct_samples_per_estate(spark, sf).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] and est[k] >= 1 for k in exact)


def test_broken_tree_is_rejected_not_fatal(spark, tmp_path):
    """A node table with one node missing: validation names it, summaries skip it."""
    from cellarml.plans import model_jobs

    root = tmp_path / "broken"
    root.mkdir()
    src = data_dir()
    shutil.copy(f"{src}/stored_models.parquet", root / "stored_models.parquet")
    spark.read.parquet(f"{src}/wine_measurements.parquet").limit(500).write.parquet(
        str(root / "wine_measurements.parquet"))
    broken = "mdl-017-3927082151"
    nodes = spark.read.parquet(f"{src}/tree_nodes.parquet")
    leaf = nodes.where((F.col("model_id") == broken) & (F.col("left_child") == -1)).agg(F.max("node_id")).first()[0]
    nodes.where(~((F.col("model_id") == broken) & (F.col("node_id") == leaf))).write.parquet(
        str(root / "tree_nodes.parquet"))
    reasons = {r.model_id: r.reason for r in model_jobs.validate_stored_models(spark, str(root)).collect()}
    assert reasons[broken] == "broken_tree"
    summary = {r.model_id: r for r in sj.model_prediction_summary(spark, str(root)).collect()}
    assert summary[broken].rejected and summary[broken].scored is None
    ok = [r for r in summary.values() if not r.rejected]
    assert ok and all(r.scored + r.null_predictions == 500 for r in ok)


def test_stored_schema_reports(spark, small_root, tmp_path):
    """A file in the model's exact layout passes and gets frequency and first-row reports."""
    from pyspark.sql import Row

    lines = spark.read.parquet(f"{small_root}/lab_csv_lines.parquet")
    extra = spark.createDataFrame([Row(file_name="g.csv", line_no=i + 1, line=line,
                                       delivered_at=dt.datetime(2026, 1, 2))
                                   for i, line in enumerate([HEADER, GOOD + ",6", GOOD + ",5"])], lines.schema)
    root = tmp_path / "g"
    root.mkdir()
    lines.unionByName(extra).write.parquet(str(root / "lab_csv_lines.parquet"))
    for t in ("stored_models", "tree_nodes"):
        shutil.copy(f"{small_root}/{t}.parquet", root / f"{t}.parquet")
    rep = str(tmp_path / "rep")
    out = {r.file_name: r for r in cj.score_csv_with_stored_schema(spark, str(root), MODEL, rep, 1).collect()}
    assert out["g.csv"].passed and out["g.csv"].rows == 2 and out["g.csv"].scored == 2
    freq = spark.read.parquet(f"{rep}/frequency").collect()
    assert [(r.file_name, r["count"]) for r in freq] == [("g.csv", 2)]
    first = spark.read.parquet(f"{rep}/first_rows").collect()
    assert [(r.file_name, r.line_no) for r in first] == [("g.csv", 2)]
