"""Profiles of the measurement table: distributions, summaries, drift and data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarml.functions.values import is_missing
from cellarml.operators.ranks import cumulative_weights
from cellarml.session import shared_root
from cellarml.schema import FEATURES


def _present(name: str) -> Column:
    return F.when(~is_missing(F.col(name)), F.col(name))


def _unpivot(row_df: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn one wide row of ``<feature>__<field>`` columns into one row per feature."""
    structs = [F.struct(F.lit(n).alias("feature"), *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names]
    return row_df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def label_distribution(samples: DataFrame, label: str = "quality") -> DataFrame:
    """Rows and share per label value.  The total is summed over the grouped
    rows (one per grade), so the samples are read once."""
    counts = samples.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select(label, "rows", (F.col("rows") / F.sum("rows").over(everything)).alias("share"))


def feature_summary(samples: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """count / nulls / nans / mean / stddev / min / max per feature in one pass."""
    aggs = []
    for f in features:
        v = _present(f)
        aggs += [
            F.count(v).alias(f"{f}__count"),
            F.count_if(F.col(f).isNull()).alias(f"{f}__nulls"),
            F.count_if(F.isnan(F.col(f))).alias(f"{f}__nans"),
            F.avg(v).alias(f"{f}__mean"),
            F.stddev_samp(v).alias(f"{f}__stddev"),
            F.min(v).alias(f"{f}__min"),
            F.max(v).alias(f"{f}__max"),
        ]
    wide = samples.agg(*aggs)
    return _unpivot(wide, features, ["count", "nulls", "nans", "mean", "stddev", "min", "max"])


def feature_label_correlation(labelled: DataFrame, features: list[str] = FEATURES, label: str = "quality") -> DataFrame:
    """Pearson correlation per feature over rows where the feature is present."""
    y = F.col(label).cast("double")
    aggs = []
    for f in features:
        ok = ~is_missing(F.col(f))
        x = F.when(ok, F.col(f))
        yy = F.when(ok, y)
        aggs += [F.count(x).alias(f"{f}__rows"), F.corr(x, yy).alias(f"{f}__corr"),
                 F.var_pop(x).alias(f"{f}__vx"), F.var_pop(yy).alias(f"{f}__vy")]
    wide = labelled.agg(*aggs)
    long = _unpivot(wide, features, ["rows", "corr", "vx", "vy"])
    valid = (F.col("rows") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("corr")))
    return long.select("feature", "rows", F.when(valid, corr).alias("correlation"))


def long_values(samples: DataFrame, features: list[str] = FEATURES, extra: list[str] = ()) -> DataFrame:
    """(feature, value) pairs for present values, one row per sample and feature."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features]))
    out = samples.select(*extra, pairs.alias("p")).select(*extra, "p.feature", "p.value")
    return out.where(~is_missing(F.col("value")))


def exact_deciles(values: DataFrame) -> DataFrame:
    """Per feature, edge k (k = 1..9) = the value at rank ceil(k * n / 10).

    Values are first counted per (feature, value), then ranked by a running
    sum in a distributed sort; each distinct value emits the edges whose rank
    falls inside its run of copies.  No feature's values meet in one task.
    """
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = values.groupBy("feature").agg(F.count(F.lit(1)).alias("total"))
    cum = cumulative_weights(counts, [F.col("feature"), F.col("value")], "n", "cum")
    # running sums run across features: subtract the rows of earlier features
    # (totals has one row per feature, so this window and broadcast are tiny)
    earlier = Window.orderBy("feature").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("feature", "total", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    cum = cum.join(F.broadcast(starts), "feature")
    last = F.col("cum") - F.col("before")
    first = last - F.col("n")
    ks = F.filter(F.sequence(F.lit(1), F.lit(9)),
                  lambda k: (F.ceil(k * F.col("total") / 10) > first) & (F.ceil(k * F.col("total") / 10) <= last))
    return cum.select("feature", "value", F.explode(ks).alias("k"))


def population_stability(samples: DataFrame, baseline: Column, current: Column,
                         features: list[str] = FEATURES, floor: float = 0.0001) -> DataFrame:
    """PSI per feature over 10 bins cut at the baseline's exact deciles.

    The two periods' feature values are checkpointed once (narrow rows), so
    the deciles and the binning read them without recomputing the samples."""
    tagged = samples.select(*features, F.when(baseline, F.lit("b")).when(current, F.lit("c")).alias("side")).where(
        F.col("side").isNotNull())
    shared_root(samples.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    vals = long_values(tagged, features, ["side"])
    edges = exact_deciles(vals.where(F.col("side") == "b")).groupBy("feature").agg(
        F.array_sort(F.collect_list(F.struct("k", "value"))).alias("edges"))
    edges = edges.select("feature", F.transform("edges", lambda e: e["value"]).alias("edges"))
    # at most 11 rows of 9 edges: broadcast
    binned = vals.join(F.broadcast(edges), "feature", "left").select(
        "feature", "side",
        (F.lit(1) + F.coalesce(F.size(F.filter("edges", lambda e: e < F.col("value"))), F.lit(0))).alias("bin"))
    counts = binned.groupBy("feature").agg(
        F.count_if(F.col("side") == "b").alias("baseline_rows"),
        F.count_if(F.col("side") == "c").alias("current_rows"))
    per_bin = binned.groupBy("feature", "bin").agg(
        F.count_if(F.col("side") == "b").alias("nb"), F.count_if(F.col("side") == "c").alias("nc"))
    names = samples.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    full = names.join(counts, "feature", "left").select(
        "feature", F.coalesce("baseline_rows", F.lit(0)).alias("baseline_rows"),
        F.coalesce("current_rows", F.lit(0)).alias("current_rows"))
    grid = full.select("*", F.explode(F.sequence(F.lit(1), F.lit(10))).alias("bin"))
    grid = grid.join(per_bin, ["feature", "bin"], "left")
    p = F.greatest(F.try_divide(F.coalesce("nb", F.lit(0)), "baseline_rows"), F.lit(floor))
    q = F.greatest(F.try_divide(F.coalesce("nc", F.lit(0)), "current_rows"), F.lit(floor))
    term = (q - p) * F.log(q / p)
    out = grid.groupBy("feature", "baseline_rows", "current_rows").agg(F.sum(term).alias("psi"))
    return out.select("feature", "baseline_rows", "current_rows",
                      F.when((F.col("baseline_rows") > 0) & (F.col("current_rows") > 0), F.col("psi")).alias("psi"))


def approx_quantiles(samples: DataFrame, probabilities: list[float], features: list[str] = FEATURES,
                     accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna sketches (rank error n / accuracy), merged across tasks, one pass."""
    wide = samples.agg(*[F.percentile_approx(_present(f), probabilities, accuracy).alias(f) for f in features])
    rows = [F.struct(F.lit(f).alias("feature"), F.lit(p).alias("probability"), F.get(F.col(f), i).alias("value"))
            for f in features for i, p in enumerate(probabilities)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def distinct_per_group(df: DataFrame, group: str, item: str) -> DataFrame:
    """Exact distinct items per group.  Spark plans this as two aggregations:
    distinct (group, item) pairs shuffled on both columns, so a group holding
    a third of the rows is spread over every task, then a per-group count
    combined inside each task.  (Spark's HyperLogLog++ keeps no sparse form, so
    register collisions put small groups several percent off; exact counting
    costs one shuffle of narrow pairs.)"""
    return df.groupBy(group).agg(F.count_distinct(item).cast("double").alias("distinct_samples"))


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their exact share.
    Counting is a partial-then-final hash aggregate, so a key with a third of
    the rows is combined inside each task before the shuffle."""
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(key, (F.col("n") / total).alias("share")).where(F.col("share") >= share)


def lot_summary(samples: DataFrame) -> DataFrame:
    lot = F.upper(F.regexp_replace(F.col("lot_code"), r"^\s+|\s+$", ""))
    return samples.groupBy(lot.alias("lot")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("quality").alias("labelled"),
        F.avg("quality").alias("mean_quality"),
        F.avg(_present("alcohol")).alias("mean_alcohol"))


def duplicate_deliveries(measurements: DataFrame) -> DataFrame:
    """Per delivery file: rows, distinct samples, exact repeats, samples corrected anywhere."""
    per_file = measurements.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("sample_id").alias("distinct_samples"))
    distinct_rows = measurements.distinct().groupBy("source_file").agg(F.count(F.lit(1)).alias("distinct_rows"))
    corrected = (measurements.groupBy("sample_id").agg(F.count_distinct("received_at").alias("versions"))
                 .where(F.col("versions") > 1).select("sample_id"))
    file_samples = measurements.select("source_file", "sample_id").distinct()
    corrected_per_file = file_samples.join(corrected, "sample_id", "left_semi").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("corrected_samples"))
    out = per_file.join(distinct_rows, "source_file").join(corrected_per_file, "source_file", "left")
    return out.select("source_file", "rows", "distinct_samples",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                      F.coalesce("corrected_samples", F.lit(0)).cast("bigint").alias("corrected_samples"))


def late_arrivals(measurements: DataFrame, late_hours: int = 48) -> DataFrame:
    delay_us = F.unix_micros("received_at") - F.unix_micros("measured_at")
    return measurements.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > late_hours * 3_600_000_000).alias("late_rows"),
        F.max(delay_us / 3.6e9).alias("max_delay_hours"))


__all__ = ["label_distribution", "feature_summary", "feature_label_correlation", "population_stability",
           "approx_quantiles", "distinct_per_group", "heavy_hitters", "lot_summary",
           "duplicate_deliveries", "late_arrivals", "exact_deciles", "long_values"]
