import pytest
from pyspark.sql import functions as F

from cellarml.plans import scoring_jobs as sj
from cellarml.schema import FEATURES
from tests.compare import assert_same

CASES = [
    (sj.score_measurements, sj.SCORE_MEASUREMENTS_SQL),
    (sj.prediction_frequency, sj.PREDICTION_FREQUENCY_SQL),
    (sj.prediction_summary, sj.PREDICTION_SUMMARY_SQL),
    (sj.top_predictions, sj.TOP_PREDICTIONS_SQL),
    (sj.format_predictions, sj.FORMAT_PREDICTIONS_SQL),
    (sj.sorted_predictions, sj.SORTED_PREDICTIONS_SQL),
    (sj.preview_predictions, sj.PREVIEW_PREDICTIONS_SQL),
    (sj.holdout_metrics, sj.HOLDOUT_METRICS_SQL),
    (sj.holdout_metrics_by_colour, sj.HOLDOUT_METRICS_BY_COLOUR_SQL),
    (sj.residuals_by_quality, sj.RESIDUALS_BY_QUALITY_SQL),
    (sj.leaf_assignment, sj.LEAF_ASSIGNMENT_SQL),
    (sj.estate_prediction_summary, sj.ESTATE_PREDICTION_SUMMARY_SQL),
    (sj.rounded_prediction_confusion, sj.ROUNDED_PREDICTION_CONFUSION_SQL),
    (sj.prediction_drift_monthly, sj.PREDICTION_DRIFT_MONTHLY_SQL),
    (sj.model_prediction_summary, sj.MODEL_PREDICTION_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


def test_leaderboard_matches_reference_sql(spark, sf):
    assert_same(sj.model_holdout_leaderboard(spark, sf), sf, sj.MODEL_HOLDOUT_LEADERBOARD_SQL)


def test_leaderboard_agrees_with_single_model_metrics(spark, sf):
    board = {r.model_id: r for r in sj.model_holdout_leaderboard(spark, sf).collect()}
    one = sj.holdout_metrics(spark, sf, "mdl-009-9f87a2c13f").first()
    assert abs(board["mdl-009-9f87a2c13f"].rmse - one.rmse) < 1e-12


def test_case_and_array_walk_agree_on_every_model(spark, sf):
    from pyspark.sql import functions as F

    from cellarml.operators.models import flatten, load_models
    from cellarml.operators.scoring import feature_array
    from cellarml.schema import FEATURES

    t = sj.tables(spark, sf)
    models = [m for m in load_models(t.stored_models, t.tree_nodes).values() if not m.categorical]
    rows = t.wine_measurements
    cols = []
    for i, m in enumerate(models):
        forest = flatten([m])
        assert forest.case_sql(FEATURES) is not None
        cols += [F.expr(forest.case_sql(FEATURES)).alias(f"c{i}"), forest.predict(feature_array()).alias(f"w{i}")]
    scored = rows.dropna(subset=FEATURES).select(*cols)
    bad = scored.agg(*[F.count_if(~F.col(f"c{i}").eqNullSafe(F.col(f"w{i}"))).alias(f"b{i}")
                       for i in range(len(models))]).first()
    assert all(v == 0 for v in bad)


def test_drift_by_estate_matches_reference_sql(spark, sf):
    assert_same(sj.model_drift_by_estate(spark, sf), sf, sj.MODEL_DRIFT_BY_ESTATE_SQL)


def test_explanations_add_up_to_the_prediction(spark, sf):
    rows = sj.explain_predictions(spark, sf)
    plain = sj.leaf_assignment(spark, sf).select("sample_id", F.col("prediction").alias("wanted"))
    total = F.col("base") + sum(F.col(f) for f in FEATURES)
    bad = rows.join(plain, "sample_id").where(
        ~F.col("prediction").eqNullSafe(F.col("wanted")) | (F.abs(total - F.col("prediction")) > 1e-5)
        | (F.col("prediction").isNull() != F.col("alcohol").isNull()) | F.col("base").isNull())
    assert bad.count() == 0 and rows.count() == plain.count()
