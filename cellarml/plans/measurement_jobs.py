"""Jobs over delivered measurements: curation, split, features and data profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.functions.values import all_present
from cellarml.operators import profiling
from cellarml.operators.curate import curate_measurements as _curate
from cellarml.operators.curate import current_samples
from cellarml.operators.models import load_model
from cellarml.operators.scoring import feature_array
from cellarml.operators.split import train_test_split as _split
from cellarml.plans.common import tables
from cellarml.plans.sql_parts import CURRENT_SAMPLES_CTE, TRAIN_SIDE_SQL, all_present as sql_all_present
from cellarml.plans.sql_parts import long_union, present
from cellarml.schema import FEATURES

QUANTILE_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]
DRIFT_BASELINE_END = "2025-07-01 00:00:00"
DRIFT_CURRENT_START = "2026-04-01 00:00:00"


def curate_measurements(spark: SparkSession, root: str) -> DataFrame:
    """One current row per sample: the latest received version, unchanged."""
    return _curate(tables(spark, root).wine_measurements)


CURATE_MEASUREMENTS_SQL = f"WITH {CURRENT_SAMPLES_CTE} SELECT * FROM cur"


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sample on the 'train' or 'test' side of the keyed 70/30 split."""
    return _split(tables(spark, root).wine_measurements)


TRAIN_TEST_SPLIT_SQL = (f"SELECT sample_id, {TRAIN_SIDE_SQL.format(key='sample_id')} AS side "
                        "FROM (SELECT DISTINCT sample_id FROM wine_measurements)")


def assemble_features(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Feature vector (model order, or table order without a model) and label per
    current sample whose features are all present."""
    t = tables(spark, root)
    feats = FEATURES if model_id is None else load_model(t.stored_models, t.tree_nodes, model_id).feature_cols
    cur = current_samples(t.wine_measurements, list(dict.fromkeys(feats + ["quality"])))
    return cur.where(all_present(feats)).select("sample_id", feature_array(feats).alias("features"), "quality")


ASSEMBLE_FEATURES_SQL = (f"WITH {CURRENT_SAMPLES_CTE} SELECT sample_id, [{', '.join(FEATURES)}] AS features, quality "
                         f"FROM cur WHERE {sql_all_present()}")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Current samples per quality grade (null grade included) and each grade's share, to see
    the label balance before training."""
    cur = current_samples(tables(spark, root).wine_measurements, ["quality"])
    return profiling.label_distribution(cur)


LABEL_DISTRIBUTION_SQL = (f"WITH {CURRENT_SAMPLES_CTE} SELECT quality, count(*) AS rows, "
                          "count(*) / (SELECT count(*) FROM cur)::DOUBLE AS share FROM cur GROUP BY quality")


def feature_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per feature over current samples: values, nulls, NaN, mean, sample standard deviation,
    minimum and maximum, in one pass."""
    cur = current_samples(tables(spark, root).wine_measurements, FEATURES)
    return profiling.feature_summary(cur)


FEATURE_SUMMARY_STATS_SQL = f"WITH {CURRENT_SAMPLES_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS feature, count(*) FILTER (WHERE {present(f)}) AS count, "
    f"count(*) FILTER (WHERE {f} IS NULL) AS nulls, count(*) FILTER (WHERE isnan({f})) AS nans, "
    f"avg({f}) FILTER (WHERE {present(f)}) AS mean, stddev_samp({f}) FILTER (WHERE {present(f)}) AS stddev, "
    f"min({f}) FILTER (WHERE {present(f)}) AS min, max({f}) FILTER (WHERE {present(f)}) AS max FROM cur"
    for f in FEATURES)


def feature_label_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each feature with quality over labelled current samples
    (null when either side is constant), to guide feature choice."""
    cur = current_samples(tables(spark, root).wine_measurements, FEATURES + ["quality"])
    return profiling.feature_label_correlation(cur.where(F.col("quality").isNotNull()))


FEATURE_LABEL_CORRELATION_SQL = f"WITH {CURRENT_SAMPLES_CTE}, lab AS (SELECT * FROM cur WHERE quality IS NOT NULL)\n" + \
    "\nUNION ALL ".join(
        f"SELECT '{f}' AS feature, count(*) FILTER (WHERE {present(f)}) AS rows, "
        f"CASE WHEN count(*) FILTER (WHERE {present(f)}) >= 2 AND var_pop({f}) FILTER (WHERE {present(f)}) > 0 "
        f"AND var_pop(quality) FILTER (WHERE {present(f)}) > 0 "
        f"THEN greatest(-1.0, least(1.0, corr({f}, quality) FILTER (WHERE {present(f)}))) END AS correlation FROM lab"
        for f in FEATURES)


def feature_drift_psi(spark: SparkSession, root: str, baseline_end: str = DRIFT_BASELINE_END,
                      current_start: str = DRIFT_CURRENT_START) -> DataFrame:
    """Population stability index per feature: early baseline vs the latest quarter."""
    cur = current_samples(tables(spark, root).wine_measurements, FEATURES + ["measured_at"])
    baseline = F.col("measured_at") < F.to_timestamp(F.lit(baseline_end))
    current = F.col("measured_at") >= F.to_timestamp(F.lit(current_start))
    return profiling.population_stability(cur, baseline, current)


FEATURE_DRIFT_PSI_SQL = f"""WITH {CURRENT_SAMPLES_CTE},
tagged AS (SELECT *, CASE WHEN measured_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'b'
                          WHEN measured_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'c' END AS side FROM cur),
lng AS ({long_union('tagged', 'side')}),
vals AS (SELECT * FROM lng WHERE side IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
b AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS r,
             count(*) OVER (PARTITION BY feature) AS n FROM vals WHERE side = 'b'),
edges AS (SELECT b.feature, b.value AS edge FROM b JOIN range(1, 10) k(k) ON b.r = CAST(ceil(k.k * b.n / 10.0) AS BIGINT)),
binned AS (SELECT v.feature, v.side,
                  1 + (SELECT count(*) FROM edges e WHERE e.feature = v.feature AND e.edge < v.value) AS bin FROM vals v),
names AS (SELECT unnest([{', '.join(repr(f) for f in FEATURES)}]) AS feature),
tot AS (SELECT names.feature, count(*) FILTER (WHERE side = 'b') AS baseline_rows,
               count(*) FILTER (WHERE side = 'c') AS current_rows
        FROM names LEFT JOIN binned ON names.feature = binned.feature GROUP BY names.feature),
grid AS (SELECT tot.*, r.bin FROM tot, (SELECT range AS bin FROM range(1, 11)) r),
cnt AS (SELECT feature, bin, count(*) FILTER (WHERE side = 'b') AS nb, count(*) FILTER (WHERE side = 'c') AS nc
        FROM binned GROUP BY feature, bin),
terms AS (SELECT g.feature, g.baseline_rows, g.current_rows,
                 greatest(coalesce(nb, 0) / nullif(g.baseline_rows, 0)::DOUBLE, 0.0001) AS p,
                 greatest(coalesce(nc, 0) / nullif(g.current_rows, 0)::DOUBLE, 0.0001) AS q
          FROM grid g LEFT JOIN cnt c ON g.feature = c.feature AND g.bin = c.bin)
SELECT feature, baseline_rows, current_rows,
       CASE WHEN baseline_rows > 0 AND current_rows > 0 THEN sum((q - p) * ln(q / p)) END AS psi
FROM terms GROUP BY feature, baseline_rows, current_rows"""


def approx_feature_quantiles(spark: SparkSession, root: str, probabilities: list[float] | None = None
                             ) -> DataFrame:
    """Percentiles of every feature over current samples, rank error <= n / 10000."""
    cur = current_samples(tables(spark, root).wine_measurements, FEATURES)
    return profiling.approx_quantiles(cur, probabilities or QUANTILE_PROBABILITIES)


def approx_distinct_samples_per_estate(spark: SparkSession, root: str) -> DataFrame:
    """Distinct samples per estate, counted exactly (see profiling.distinct_per_group)."""
    return profiling.distinct_per_group(tables(spark, root).wine_measurements.select("estate_id", "sample_id"),
                                        "estate_id", "sample_id")


APPROX_DISTINCT_SAMPLES_PER_ESTATE_SQL = """SELECT estate_id, CAST(count(DISTINCT sample_id) AS DOUBLE) AS distinct_samples
FROM wine_measurements GROUP BY estate_id"""


def heavy_estates(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Estates with at least ``share`` of all measurement rows (exact shares)."""
    return profiling.heavy_hitters(tables(spark, root).wine_measurements.select("estate_id"), "estate_id", share)


HEAVY_ESTATES_SQL = ("SELECT estate_id, count(*) / (SELECT count(*) FROM wine_measurements)::DOUBLE AS share "
                     "FROM wine_measurements GROUP BY estate_id "
                     "HAVING count(*) / (SELECT count(*) FROM wine_measurements)::DOUBLE >= 0.01")


def lot_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per production lot (code trimmed and upper-cased): samples, labelled samples, mean
    quality and mean alcohol over current samples."""
    cur = current_samples(tables(spark, root).wine_measurements, ["lot_code", "quality", "alcohol"])
    return profiling.lot_summary(cur)


LOT_QUALITY_SUMMARY_SQL = f"""WITH {CURRENT_SAMPLES_CTE}
SELECT upper(regexp_replace(lot_code, '^\\s+|\\s+$', '', 'g')) AS lot, count(*) AS samples,
       count(quality) AS labelled, avg(quality) AS mean_quality,
       avg(alcohol) FILTER (WHERE {present('alcohol')}) AS mean_alcohol
FROM cur GROUP BY 1"""


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery file: rows, distinct samples, exact re-deliveries and samples corrected
    anywhere in the table, to follow up with labs that resend data."""
    return profiling.duplicate_deliveries(tables(spark, root).wine_measurements)


DUPLICATE_DELIVERY_REPORT_SQL = """WITH per_file AS (
  SELECT source_file, count(*) AS rows, count(DISTINCT sample_id) AS distinct_samples
  FROM wine_measurements GROUP BY source_file),
dr AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM wine_measurements) GROUP BY source_file),
corrected AS (SELECT sample_id FROM wine_measurements GROUP BY sample_id HAVING count(DISTINCT received_at) > 1),
cf AS (SELECT source_file, count(DISTINCT sample_id) AS corrected_samples FROM wine_measurements
       WHERE sample_id IN (SELECT sample_id FROM corrected) GROUP BY source_file)
SELECT p.source_file, p.rows, p.distinct_samples, p.rows - d.distinct_rows AS repeated_rows,
       coalesce(cf.corrected_samples, 0) AS corrected_samples
FROM per_file p JOIN dr d ON p.source_file = d.source_file LEFT JOIN cf ON p.source_file = cf.source_file"""


def late_measurement_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC arrival day: rows, rows that arrived more than 48 hours after measurement, and the
    longest delay in hours."""
    return profiling.late_arrivals(tables(spark, root).wine_measurements.select("measured_at", "received_at"))


LATE_MEASUREMENT_COUNTS_SQL = """SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(measured_at) > 48 * 3600000000) AS late_rows,
  max((epoch_us(received_at) - epoch_us(measured_at)) / 3.6e9) AS max_delay_hours
FROM wine_measurements GROUP BY 1"""


def upsert_measurements(spark: SparkSession, root: str, target: str | None = None,
                        days_per_merge: int | None = None) -> DataFrame:
    """Merge deliveries day by day (UTC day of received_at, in day order) into a
    curated table keyed by sample_id; days already merged are skipped, so a
    rerun changes nothing.  ``days_per_merge`` bounds how many pending days one
    merge takes (all at once by default).  Returns the curated table."""
    from cellarml.operators.upsert import CuratedTable
    from cellarml.session import scratch_path

    t = tables(spark, root)
    table = CuratedTable(spark, target or scratch_path(spark, "curated-measurements"))
    rows = t.wine_measurements.withColumn("day", F.to_date("received_at"))
    if days_per_merge:
        days = sorted(r[0] for r in rows.select("day").distinct().collect())
        for i in range(0, len(days), days_per_merge):
            table.merge(rows.where(F.col("day").isin(days[i:i + days_per_merge])))
    else:
        table.merge(rows)
    return table.read()


UPSERT_MEASUREMENTS_SQL = CURATE_MEASUREMENTS_SQL
