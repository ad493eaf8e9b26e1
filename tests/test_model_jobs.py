import os

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import functions as F

from cellarml.operators import model_store as MS
from cellarml.plans import model_jobs as mj
from cellarml.plans import scoring_jobs as sj
from cellarml.schema import FEATURES
from tests.compare import assert_same


def test_validate_matches_reference_sql(spark, sf):
    assert_same(mj.validate_stored_models(spark, sf), sf, mj.VALIDATE_STORED_MODELS_SQL)


def test_validate_names_expected_problems(spark, sf):
    reasons = {r.model_id: r.reason for r in mj.validate_stored_models(spark, sf).collect()}
    assert len(reasons) == 24
    assert "categorical_split" in reasons.values()


@pytest.mark.parametrize("layout", ["dir", "zip"])
def test_save_load_round_trip(spark, sf, tmp_path, layout):
    mid = "mdl-009-9f87a2c13f"
    path = str(tmp_path / "m" / ("model.zip" if layout == "zip" else "model"))
    if layout == "zip":
        path = "jar:file:" + path
    saved = mj.save_model(spark, sf, mid, path, layout).first()
    assert saved.nodes == 1281 and saved.layout == layout
    with pytest.raises(MS.StoreError):
        mj.save_model(spark, sf, mid, path, layout)
    mj.save_model(spark, sf, mid, path, layout, overwrite=True)
    shape = mj.load_model(spark, sf, mid, path).first()
    assert shape.nodes == 1281 and shape.nodes == 2 * shape.leaves - 1
    assert shape.schema_fields == 12 and shape.label_in_schema


def test_rejects_unknown_scheme(spark, sf):
    with pytest.raises(MS.StoreError):
        mj.save_model(spark, sf, "mdl-009-9f87a2c13f", "s3://bucket/model")


def test_spark_ml_reload_predicts_like_stored_model(spark, sf, tmp_path):
    """Spark ML's own reader restores the saved tree; its transform must agree row for row."""
    mid = "mdl-009-9f87a2c13f"
    path = str(tmp_path / "model")
    mj.save_model(spark, sf, mid, path, "dir")
    ml = DecisionTreeRegressionModel.load(f"file://{path}/sparkml")
    rows = spark.read.parquet(f"{sf}/wine_measurements.parquet").withColumn("rid", F.monotonically_increasing_id())
    present = rows.dropna(subset=FEATURES)
    for c in FEATURES:
        present = present.where(~F.isnan(c))
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(present)
    spark_ml = ml.transform(vec).select("rid", F.col("prediction").alias("ml"))
    ours = sj.scored_rows_with_id(spark, sf, mid, present)
    diff = spark_ml.join(ours, "rid").where(F.col("ml") != F.col("prediction")).count()
    assert spark_ml.count() == present.count() and diff == 0


def test_portable_bundle_matches_spark_scoring(spark, sf, tmp_path):
    out = mj.export_portable_bundle(spark, sf, "mdl-009-9f87a2c13f", str(tmp_path / "b" / "bundle.zip")).first()
    assert out.mismatches == 0 and out.rows_checked == 20000
    assert os.path.exists(str(tmp_path / "b" / "bundle.zip"))


def test_feature_importance_matches_reference_sql(spark, sf):
    out = mj.model_feature_importance(spark, sf)
    assert_same(out, sf, mj.MODEL_FEATURE_IMPORTANCE_SQL)
    sums = out.groupBy("model_id").agg(F.sum("importance").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums if r.s is not None)
