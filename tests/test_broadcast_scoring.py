"""Trees above the expression size limit are scored through a broadcast
variable and a pandas UDF; with the limit lowered, mid-size stored trees take
that path and must give the same answers."""

import pytest

from cellarml.operators import models as M
from cellarml.plans.common import default_model_id, tables
from cellarml.plans import scoring_jobs as sj
from tests.compare import assert_same


def test_side_by_side_jobs_load_group_by_group_past_the_driver_bound(spark, sf, monkeypatch):
    """With the driver bound below the total node count, models are loaded one group at a time."""
    monkeypatch.setattr(M, "MAX_FOREST_NODES", 2000)
    assert_same(sj.model_prediction_summary(spark, sf), sf, sj.MODEL_PREDICTION_SUMMARY_SQL)
    assert_same(sj.model_holdout_leaderboard(spark, sf), sf, sj.MODEL_HOLDOUT_LEADERBOARD_SQL)


def test_single_trees_too_large_for_a_case_are_broadcast(spark, sf, monkeypatch):
    t = tables(spark, sf)
    model = M.load_model(t.stored_models, t.tree_nodes, default_model_id(t))
    rows = spark.sql("""select * from values (1, array(7.0D, 0.3D, 0.3D, 6.0D, 0.05D, 30.0D, 120.0D, 0.99D, 3.2D, 0.5D, 10.0D)),
        (2, null), (3, array(7.0D)), (4, array_repeat(cast(null as double), 11)), (5, array_repeat(double('NaN'), 11)) as t(i, x)""")
    walked = M.flatten([model]).predict(rows.x)
    monkeypatch.setattr(M, "CASE_MAX_NODES", len(model.nodes) - 1)
    tree = M.flatten([model])
    assert type(tree).__name__ == "BroadcastTree"
    found = rows.select("i", walked.alias("walked"), tree.predict(rows.x).alias("p")).orderBy("i").collect()
    assert found[0].p == found[0].walked and [r.p for r in found[1:]] == [None] * 4
