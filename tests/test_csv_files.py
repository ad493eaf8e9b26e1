import json

import pytest
from pyspark.sql import functions as F

from cellarml.operators.curate import curate_measurements
from cellarml.schema import FEATURES
from cellarml.sources import csv_files as CF

# Spaced names as in the labs' own exports, to exercise quoting.
SPACED = [f.replace("_", " ") for f in FEATURES]


@pytest.fixture(scope="module")
def view(spark, sf):
    cur = curate_measurements(spark.read.parquet(f"{sf}/wine_measurements.parquet"))
    rows = cur.dropna(subset=FEATURES + ["quality"])
    for f in FEATURES:
        rows = rows.where(~F.isnan(f))
    return rows.select(*[F.col(f).alias(s) for f, s in zip(FEATURES, SPACED)], "quality").persist()


def _write(df, path):
    df.coalesce(2).write.option("header", True).csv(path)
    return path


def _schema(df):
    return df.schema.json()


def test_inferred_round_trip(spark, view, tmp_path):
    path = _write(view, str(tmp_path / "a"))
    back = CF.as_features(CF.read_inferred(spark, path), SPACED)
    assert back.columns == view.columns
    assert back.exceptAll(view).count() == 0 and view.exceptAll(back).count() == 0


def test_strict_round_trip_and_failures(spark, view, tmp_path):
    path = _write(view, str(tmp_path / "b"))
    back = CF.read_with_schema(spark, path, _schema(view))
    assert back.exceptAll(view).count() == 0 and back.count() == view.count()
    # a header in another order is refused
    swapped = view.select(SPACED[1], SPACED[0], *SPACED[2:], "quality")
    p2 = _write(swapped, str(tmp_path / "c"))
    with pytest.raises(Exception):
        CF.read_with_schema(spark, p2, _schema(view)).collect()
    # an empty feature field reads as null and is reported
    holed = view.limit(5).withColumn(SPACED[3], F.lit(None).cast("double"))
    p3 = _write(holed, str(tmp_path / "d"))
    with pytest.raises(ValueError):
        CF.check_no_missing(CF.read_with_schema(spark, p3, _schema(view)), SPACED)


def test_model_schema_read_tolerates_reorder_and_missing_label(spark, view, tmp_path):
    reordered = view.select(*reversed(SPACED))  # label dropped, columns reversed
    path = _write(reordered, str(tmp_path / "e"))
    back = CF.read_for_model(spark, path, SPACED)
    assert back.columns == SPACED
    assert back.exceptAll(view.select(*SPACED)).count() == 0
    with pytest.raises(ValueError):
        CF.read_for_model(spark, path, SPACED + ["not there"])
    assert json.loads(_schema(view))["fields"][-1]["name"] == "quality"
