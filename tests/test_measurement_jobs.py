import pytest

from cellarml.plans import measurement_jobs as mj
from tests.compare import assert_same

CASES = [
    (mj.curate_measurements, mj.CURATE_MEASUREMENTS_SQL),
    (mj.train_test_split, mj.TRAIN_TEST_SPLIT_SQL),
    (mj.assemble_features, mj.ASSEMBLE_FEATURES_SQL),
    (mj.label_distribution, mj.LABEL_DISTRIBUTION_SQL),
    (mj.feature_summary_stats, mj.FEATURE_SUMMARY_STATS_SQL),
    (mj.feature_label_correlation, mj.FEATURE_LABEL_CORRELATION_SQL),
    (mj.feature_drift_psi, mj.FEATURE_DRIFT_PSI_SQL),
    (mj.approx_distinct_samples_per_estate, mj.APPROX_DISTINCT_SAMPLES_PER_ESTATE_SQL),
    (mj.heavy_estates, mj.HEAVY_ESTATES_SQL),
    (mj.lot_quality_summary, mj.LOT_QUALITY_SUMMARY_SQL),
    (mj.duplicate_delivery_report, mj.DUPLICATE_DELIVERY_REPORT_SQL),
    (mj.late_measurement_counts, mj.LATE_MEASUREMENT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)
