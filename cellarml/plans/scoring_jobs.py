"""Jobs that score measurements with a stored model and report on the predictions.

``model_id`` defaults to the most recently saved scorable model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.functions.values import all_present
from cellarml.operators import reports
from cellarml.operators.curate import current_samples
from cellarml.operators.evaluation import metric_columns
from cellarml.operators.lookup import bounded_broadcast
from cellarml.operators.models import ModelRejected, flatten, load_models, scorable
from cellarml.operators.scoring import feature_array, model_forest, pack_by_size, predict_column, side_by_side
from cellarml.operators.split import is_train
from cellarml.plans.common import model_sizes, resolve_model_id, tables
from cellarml.plans.sql_parts import CURRENT_SAMPLES_CTE, TRAIN_SIDE_SQL, descent_ctes
from cellarml.schema import FEATURES
from cellarml.session import shared_root


def _scored_all_rows(spark: SparkSession, root: str, model_id: str | None, keep=("sample_id", "received_at", "quality"),
                     with_features: bool = False) -> DataFrame:
    t = tables(spark, root)
    mid = resolve_model_id(t, model_id)
    model, forest = model_forest(t.stored_models, t.tree_nodes, mid)
    cols = [*keep, predict_column(forest).alias("prediction")]
    if with_features:
        cols.append(feature_array(model.feature_cols).alias("features"))
    return t.wine_measurements.select(*cols)


def score_measurements(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Every delivered row with its prediction (repeats and corrections included)."""
    return _scored_all_rows(spark, root, model_id)


def prediction_frequency(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Rows per exact prediction over every delivered row; null predictions form one group."""
    return reports.prediction_frequency(_scored_all_rows(spark, root, model_id, keep=()))


def prediction_summary(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Row count, prediction sum and the sum as text with three decimals."""
    return reports.prediction_summary(_scored_all_rows(spark, root, model_id, keep=()))


def top_predictions(spark: SparkSession, root: str, model_id: str | None = None, k: int = 10) -> DataFrame:
    """The k most frequent non-null predictions, ranked by count then value."""
    return reports.top_predictions(_scored_all_rows(spark, root, model_id, keep=()), k)


def format_predictions(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Each distinct non-null prediction with its count and three-decimal text."""
    return reports.format_predictions(_scored_all_rows(spark, root, model_id, keep=()))


def sorted_predictions(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Every delivered row as (position, prediction, quality, features) in ascending order."""
    scored = _scored_all_rows(spark, root, model_id, keep=("quality",), with_features=True)
    return reports.sorted_predictions(scored)


def preview_predictions(spark: SparkSession, root: str, model_id: str | None = None, n: int = 10) -> DataFrame:
    """The first n rows by (sample_id, received_at), scored after the top-n is
    taken, so only n rows are scored."""
    t = tables(spark, root)
    _, forest = model_forest(t.stored_models, t.tree_nodes, resolve_model_id(t, model_id))
    first = reports.preview_predictions(t.wine_measurements.select("sample_id", "received_at", "quality", *FEATURES), n)
    return first.select("sample_id", "received_at", "quality", predict_column(forest).alias("prediction"))


def _scored_current(spark: SparkSession, root: str, model_id: str | None, keep: list[str]) -> DataFrame:
    """Current samples (latest version of each) with a prediction."""
    t = tables(spark, root)
    mid = resolve_model_id(t, model_id)
    _, forest = model_forest(t.stored_models, t.tree_nodes, mid)
    cur = current_samples(t.wine_measurements, keep + FEATURES)
    return cur.select(*keep, predict_column(forest).alias("prediction"))


def _holdout(spark: SparkSession, root: str, model_id: str | None, extra: list[str] = ()) -> tuple[str, DataFrame]:
    """Labelled current samples on the 'test' side, with a prediction (null when skipped)."""
    t = tables(spark, root)
    mid = resolve_model_id(t, model_id)
    _, forest = model_forest(t.stored_models, t.tree_nodes, mid)
    cur = current_samples(t.wine_measurements, ["quality", *extra] + FEATURES)
    hold = cur.where(F.col("quality").isNotNull() & ~is_train(F.col("sample_id")))
    return mid, hold.select(*extra, "quality", predict_column(forest).alias("prediction"))


def holdout_metrics(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """rmse, r2 and mae on the keyed holdout; rows with a missing feature are counted as skipped."""
    mid, hold = _holdout(spark, root, model_id)
    out = hold.agg(*metric_columns(), F.count_if(F.col("prediction").isNull()).alias("skipped"))
    return out.select(F.lit(mid).alias("model_id"), "rows", "skipped", "rmse", "r2", "mae")


def holdout_metrics_by_colour(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Holdout rmse, r2 and mae per wine colour (trimmed, lower-cased; null is a group)."""
    _, hold = _holdout(spark, root, model_id, ["wine_colour"])
    colour = F.lower(F.regexp_replace(F.col("wine_colour"), r"^\s+|\s+$", ""))
    out = hold.groupBy(colour.alias("colour")).agg(*metric_columns(),
                                                   F.count_if(F.col("prediction").isNull()).alias("skipped"))
    return out.select("colour", "rows", "skipped", "rmse", "r2", "mae")


def residuals_by_quality(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Per true quality over scorable labelled current samples: rows, mean prediction, mean
    error and rmse."""
    scored = _scored_current(spark, root, model_id, ["quality"])
    scored = scored.where(F.col("quality").isNotNull() & F.col("prediction").isNotNull())
    e = F.col("quality") - F.col("prediction")
    return scored.groupBy("quality").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("prediction").alias("mean_prediction"),
        F.avg(e).alias("mean_error"), F.sqrt(F.avg(e * e)).alias("rmse"))


def leaf_assignment(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Leaf reached by each current sample, its depth and prediction."""
    t = tables(spark, root)
    mid = resolve_model_id(t, model_id)
    model, forest = model_forest(t.stored_models, t.tree_nodes, mid)
    cur = current_samples(t.wine_measurements, FEATURES)
    leaf = F.when(all_present(FEATURES), forest.leaf(feature_array(FEATURES)))
    with_leaf = cur.select("sample_id", leaf.alias("_leaf"))
    return with_leaf.select("sample_id", forest.leaf_node_id(F.col("_leaf")).alias("leaf_id"),
                            forest.leaf_depth(F.col("_leaf")).alias("leaf_depth"),
                            forest.leaf_prediction(F.col("_leaf")).alias("prediction"))


def explain_predictions(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """How far each feature moved each current sample's prediction from the model's starting value.

    Every split on the way to a leaf moves the prediction from the value stored at the split to that of the node it
    leads to.  These moves are summed per feature for each leaf once, and samples look up the leaf they reach."""
    t = tables(spark, root)
    model, forest = model_forest(t.stored_models, t.tree_nodes, resolve_model_id(t, model_id))
    rows, stack = [], [(0, dict.fromkeys(FEATURES, 0.0))]
    while stack:
        node, moved = stack.pop()
        value, left, right, feature, _, _ = model.nodes[node]
        if left < 0:
            rows.append((node, value, *[round(moved[f], 6) for f in FEATURES]))
            continue
        name = model.feature_cols[feature]
        stack += [(child, {**moved, name: moved[name] + model.nodes[child][0] - value}) for child in (left, right)]
    leaves = spark.createDataFrame(rows, "leaf int, prediction double, " + ", ".join(f"{f} double" for f in FEATURES))
    leaf = F.when(all_present(FEATURES), forest.leaf_node_id(forest.leaf(feature_array(FEATURES)))).cast("int")
    samples = current_samples(t.wine_measurements, FEATURES).select("sample_id", leaf.alias("leaf"))
    return samples.join(bounded_broadcast(leaves), "leaf", "left").select(
        "sample_id", "prediction", F.lit(model.nodes[0][0]).alias("base"), *FEATURES)


def estate_prediction_summary(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Per estate over current samples.  Grouping aggregates partially inside
    each task first, so the estate holding a tenth of the rows sends one
    partial row per task, not its rows."""
    scored = _scored_current(spark, root, model_id, ["estate_id", "quality"])
    e = F.col("quality") - F.col("prediction")
    return scored.groupBy("estate_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("prediction").alias("scored"),
        F.avg("prediction").alias("mean_prediction"), F.avg("quality").alias("mean_quality"),
        F.sqrt(F.avg(e * e)).alias("rmse"))


def rounded_prediction_confusion(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Counts of (true quality, prediction rounded half away from zero) over scorable
    labelled current samples."""
    scored = _scored_current(spark, root, model_id, ["quality"])
    scored = scored.where(F.col("quality").isNotNull() & F.col("prediction").isNotNull())
    return scored.groupBy("quality", F.round("prediction", 0).cast("int").alias("predicted_quality")).agg(
        F.count(F.lit(1)).alias("count"))


def prediction_drift_monthly(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Per UTC month of measurement over current samples: rows, scored, mean prediction,
    labelled and mean quality."""
    scored = _scored_current(spark, root, model_id, ["measured_at", "quality"])
    return scored.groupBy(F.trunc(F.to_date("measured_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("prediction").alias("scored"),
        F.avg("prediction").alias("mean_prediction"), F.count("quality").alias("labelled"),
        F.avg("quality").alias("mean_quality"))


APPROX_PREDICTION_PROBABILITIES = [0.01, 0.1, 0.5, 0.9, 0.99]


def approx_prediction_quantiles(spark: SparkSession, root: str, model_id: str | None = None,
                                probabilities: list[float] | None = None, accuracy: int = 10000) -> DataFrame:
    """Percentiles of the non-null predictions over every row (GK sketch, rank error <= n / accuracy)."""
    probs = probabilities or APPROX_PREDICTION_PROBABILITIES
    scored = _scored_all_rows(spark, root, model_id, keep=())
    wide = scored.agg(F.percentile_approx("prediction", probs, accuracy).alias("q"))
    rows = [F.struct(F.lit(p).alias("probability"), F.get(F.col("q"), i).alias("value")) for i, p in enumerate(probs)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _groups_loaded(t) -> tuple[list, list[str]]:
    """([(ids, loaded models)] per size-packed group, ids of categorical models).

    All stored models come back in one bounded fetch when they fit the driver
    bound; otherwise node counts are computed in Spark and each group's models
    are loaded on their own, so the number of models is not bounded."""
    try:
        everything = load_models(t.stored_models, t.tree_nodes)
    except ModelRejected:
        sizes, categorical = model_sizes(t.stored_models, t.tree_nodes)
        return [(ids, None) for ids in pack_by_size(sizes)], categorical
    categorical = sorted(mid for mid, m in everything.items() if m.categorical)
    sizes = {mid: len(m.nodes) for mid, m in everything.items() if not m.categorical}
    return [(ids, everything) for ids in pack_by_size(sizes)], categorical


def _load_group(t, ids: list[str], loaded):
    return loaded if loaded is not None else load_models(t.stored_models, t.tree_nodes, ids)


def model_prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every stored model's prediction statistics over every measurement row.

    Models are packed into groups whose trees fit one compiled stage; each
    group reads the feature columns once, scores all its models side by side
    and summarises them in one aggregation.  Models with a categorical split
    or a broken tree are listed as rejected with null statistics."""
    t = tables(spark, root)
    groups, rejected = _groups_loaded(t)
    parts = []
    for ids, loaded in groups:
        loaded = _load_group(t, ids, loaded)
        group = [loaded[i] for i in ids if i in loaded and scorable(loaded[i])]
        rejected += [i for i in ids if i not in loaded or not scorable(loaded[i])]
        if not group:
            continue
        cols = [c.alias(f"p{i}") for i, c in enumerate(side_by_side(group))]
        aggs = []
        for i in range(len(group)):
            p = F.col(f"p{i}")
            aggs += [F.count(p).alias(f"s{i}"), F.count_if(p.isNull()).alias(f"n{i}"), F.sum(p).alias(f"sum{i}"),
                     F.min(p).alias(f"min{i}"), F.max(p).alias(f"max{i}"), F.avg(p).alias(f"avg{i}")]
        structs = [F.struct(F.lit(m.model_id).alias("model_id"), F.lit(False).alias("rejected"),
                            F.col(f"s{i}").alias("scored"), F.col(f"n{i}").alias("null_predictions"),
                            F.col(f"sum{i}").alias("prediction_sum"), F.col(f"min{i}").alias("prediction_min"),
                            F.col(f"max{i}").alias("prediction_max"), F.col(f"avg{i}").alias("prediction_mean"))
                   for i, m in enumerate(group)]
        parts.append(t.wine_measurements.select(*cols).agg(*aggs)
                     .select(F.explode(F.array(*structs)).alias("r")).select("r.*"))
    rejected = sorted(rejected)
    schema = ("model_id string, rejected boolean, scored bigint, null_predictions bigint, prediction_sum double, "
              "prediction_min double, prediction_max double, prediction_mean double")
    out = spark.createDataFrame([(mid, True, None, None, None, None, None, None) for mid in rejected], schema)
    for part in parts:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB) for the default model.
_ALL_ROWS = "WITH " + descent_ctes("wine_measurements", ["sample_id", "received_at", "quality"])
_ALL_ROWS_FEATURES = "WITH " + descent_ctes("(SELECT *, [" + ", ".join(FEATURES) + "] AS features_ FROM wine_measurements)",
                                            ["quality", "features_"])
_CURRENT = "WITH " + CURRENT_SAMPLES_CTE + ", " + descent_ctes(
    "cur", ["sample_id", "estate_id", "wine_colour", "quality", "measured_at"])

SCORE_MEASUREMENTS_SQL = _ALL_ROWS + " SELECT sample_id, received_at, quality, prediction FROM scored"
PREDICTION_FREQUENCY_SQL = _ALL_ROWS + " SELECT prediction, count(*) AS count FROM scored GROUP BY prediction"
PREDICTION_SUMMARY_SQL = _ALL_ROWS + """, t AS (SELECT count(*) AS count, sum(prediction) AS s FROM scored)
SELECT count, s AS prediction_sum, CASE WHEN s IS NOT NULL THEN printf('%.3f', round(s, 3)) END AS prediction_sum_text FROM t"""
TOP_PREDICTIONS_SQL = _ALL_ROWS + """, f AS (SELECT prediction, count(*) AS count FROM scored
  WHERE prediction IS NOT NULL GROUP BY prediction),
r AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, prediction ASC) AS INTEGER) AS rank, prediction, count FROM f)
SELECT * FROM r WHERE rank <= 10"""
FORMAT_PREDICTIONS_SQL = _ALL_ROWS + """ SELECT prediction, count(*) AS count, printf('%.3f', round(prediction, 3)) AS prediction_text
FROM scored WHERE prediction IS NOT NULL GROUP BY prediction"""
SORTED_PREDICTIONS_SQL = _ALL_ROWS_FEATURES + """ SELECT row_number() OVER (ORDER BY prediction ASC NULLS FIRST,
  quality ASC NULLS FIRST,
  list_transform(features_, lambda x: {'k': CASE WHEN x IS NULL THEN 0 WHEN isnan(x) THEN 2 ELSE 1 END,
                                  'v': CASE WHEN x IS NULL OR isnan(x) THEN 0 ELSE x END}) ASC NULLS FIRST) AS position,
  prediction, quality, features_ AS features FROM scored"""
PREVIEW_PREDICTIONS_SQL = _ALL_ROWS + """ SELECT sample_id, received_at, quality, prediction FROM scored
ORDER BY sample_id, received_at LIMIT 10"""
_METRICS = """count(prediction) AS rows, count(*) FILTER (WHERE prediction IS NULL) AS skipped,
  sqrt(avg((quality - prediction) ^ 2)) AS rmse,
  CASE WHEN count(prediction) > 0 AND var_pop(quality) FILTER (WHERE prediction IS NOT NULL) <> 0 THEN
    1 - sum((quality - prediction) ^ 2) / (var_pop(quality) FILTER (WHERE prediction IS NOT NULL) * count(prediction)) END AS r2,
  avg(abs(quality - prediction)) AS mae"""
_HOLDOUT = f"scored WHERE quality IS NOT NULL AND {TRAIN_SIDE_SQL.format(key='sample_id')} = 'test'"
HOLDOUT_METRICS_SQL = _CURRENT + f" SELECT any_value(model_id) AS model_id, {_METRICS} FROM {_HOLDOUT}"
HOLDOUT_METRICS_BY_COLOUR_SQL = _CURRENT + f""" SELECT lower(regexp_replace(wine_colour, '^\\s+|\\s+$', '', 'g')) AS colour,
  {_METRICS} FROM {_HOLDOUT} GROUP BY 1"""
RESIDUALS_BY_QUALITY_SQL = _CURRENT + """ SELECT quality, count(*) AS rows, avg(prediction) AS mean_prediction,
  avg(quality - prediction) AS mean_error, sqrt(avg((quality - prediction) ^ 2)) AS rmse
FROM scored WHERE quality IS NOT NULL AND prediction IS NOT NULL GROUP BY quality"""
LEAF_ASSIGNMENT_SQL = _CURRENT + " SELECT sample_id, leaf_id, leaf_depth, prediction FROM scored"
ESTATE_PREDICTION_SUMMARY_SQL = _CURRENT + """ SELECT estate_id, count(*) AS rows, count(prediction) AS scored,
  avg(prediction) AS mean_prediction, avg(quality) AS mean_quality, sqrt(avg((quality - prediction) ^ 2)) AS rmse
FROM scored GROUP BY estate_id"""
ROUNDED_PREDICTION_CONFUSION_SQL = _CURRENT + """ SELECT quality, CAST(round(prediction) AS INTEGER) AS predicted_quality,
  count(*) AS count FROM scored WHERE quality IS NOT NULL AND prediction IS NOT NULL GROUP BY 1, 2"""
PREDICTION_DRIFT_MONTHLY_SQL = _CURRENT + """ SELECT CAST(date_trunc('month', timezone('UTC', measured_at)) AS DATE) AS month,
  count(*) AS rows, count(prediction) AS scored, avg(prediction) AS mean_prediction, count(quality) AS labelled,
  avg(quality) AS mean_quality FROM scored GROUP BY 1"""
MODEL_PREDICTION_SUMMARY_SQL = "WITH " + descent_ctes(
    "wine_measurements", [],
    "SELECT model_id FROM stored_models WHERE model_id NOT IN "
    "(SELECT model_id FROM tree_nodes WHERE split.num_categories <> -1)") + """
SELECT model_id, false AS rejected, count(prediction) AS scored, count(*) FILTER (WHERE prediction IS NULL) AS null_predictions,
  sum(prediction) AS prediction_sum, min(prediction) AS prediction_min, max(prediction) AS prediction_max,
  avg(prediction) AS prediction_mean FROM scored GROUP BY model_id
UNION ALL
SELECT model_id, true, NULL, NULL, NULL, NULL, NULL, NULL FROM stored_models
WHERE model_id IN (SELECT model_id FROM tree_nodes WHERE split.num_categories <> -1)"""


def scored_rows_with_id(spark: SparkSession, root: str, model_id: str, rows: DataFrame) -> DataFrame:
    """Predictions for an arbitrary frame holding the feature columns and a ``rid`` key."""
    t = tables(spark, root)
    _, forest = model_forest(t.stored_models, t.tree_nodes, model_id)
    return rows.select("rid", predict_column(forest).alias("prediction"))


def model_holdout_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Holdout rmse, r2 and mae of every scorable stored model side by side, to
    choose a model.  The holdout samples (label and features only) are
    checkpointed once; models are then scored in groups that fit one compiled
    stage, each group in one pass over that table."""
    t = tables(spark, root)
    groups, _ = _groups_loaded(t)
    cur = current_samples(t.wine_measurements, ["quality"] + FEATURES)
    shared_root(spark)
    hold = cur.where(F.col("quality").isNotNull() & ~is_train(F.col("sample_id"))).select(
        "quality", *FEATURES).checkpoint(eager=True)
    parts = []
    for ids, loaded in groups:
        loaded = _load_group(t, ids, loaded)
        group = [loaded[i] for i in ids if i in loaded and scorable(loaded[i])]
        if not group:
            continue
        scored = hold.select("quality", *[c.alias(f"p{i}") for i, c in enumerate(side_by_side(group))])
        aggs = []
        for i in range(len(group)):
            aggs += metric_columns("quality", f"p{i}", suffix=str(i))
            aggs.append(F.count_if(F.col(f"p{i}").isNull()).alias(f"skipped{i}"))
        rows = [F.struct(F.lit(m.model_id).alias("model_id"), F.col(f"rows{i}").alias("rows"),
                         F.col(f"skipped{i}").alias("skipped"), F.col(f"rmse{i}").alias("rmse"),
                         F.col(f"r2{i}").alias("r2"), F.col(f"mae{i}").alias("mae"))
                for i, m in enumerate(group)]
        parts.append(scored.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    if not parts:
        return spark.createDataFrame([], "model_id string, rows bigint, skipped bigint, rmse double, r2 double, "
                                         "mae double")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


MODEL_HOLDOUT_LEADERBOARD_SQL = "WITH " + CURRENT_SAMPLES_CTE + ", " + descent_ctes(
    "cur", ["sample_id", "quality"],
    "SELECT model_id FROM stored_models WHERE model_id NOT IN "
    "(SELECT model_id FROM tree_nodes WHERE split.num_categories <> -1)") + f"""
SELECT model_id, {_METRICS} FROM {_HOLDOUT} GROUP BY model_id"""


def model_drift_by_estate(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Per estate and calendar month of measurement, over current samples: rows,
    scored rows, mean prediction, mean true quality and mean error (quality -
    prediction over rows with both), to find estates the model no longer fits.
    Grouping combines inside each task first, so the estate with a tenth of
    the rows sends one partial row per task and month."""
    scored = _scored_current(spark, root, model_id, ["estate_id", "measured_at", "quality"])
    month = F.trunc(F.to_date("measured_at"), "month")
    return scored.groupBy("estate_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("prediction").alias("scored"),
        F.avg("prediction").alias("mean_prediction"), F.avg("quality").alias("mean_quality"),
        F.avg(F.col("quality") - F.col("prediction")).alias("mean_error"))


MODEL_DRIFT_BY_ESTATE_SQL = _CURRENT + """ SELECT estate_id,
  CAST(date_trunc('month', timezone('UTC', measured_at)) AS DATE) AS month, count(*) AS rows,
  count(prediction) AS scored, avg(prediction) AS mean_prediction, avg(quality) AS mean_quality,
  avg(quality - prediction) AS mean_error FROM scored GROUP BY 1, 2"""
