"""Where a tree may cut each feature, taken from all training rows.

A feature with fewer distinct values than bins may be cut midway between any two neighbouring values, however few
rows have them.  One with more values is cut at its quantiles, which come from mergeable sketches."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# One task joins the sketches of all partitions, 10,000 values or more for each feature, which takes it far longer than
# reading the rows.  Tables of more rows than this are brought into as many partitions as there are cores first.
ROWS_OF_MANY_SKETCHES = 1_000_000


def midway(values: list[float]) -> list[float]:
    """Cuts between neighbouring values; each lies at or above the lower and below the higher of its two."""
    pairs = [(a, b) for a, b in zip(values, values[1:]) if a < b]
    return [m if (m := a / 2 + b / 2) < b and m >= a else a for a, b in pairs]


def cut_points(rows: DataFrame, features: list[str], bins: int) -> tuple[int, list[list[float]]]:
    """(number of rows, ascending cuts per feature, at most ``bins`` - 1 each)."""
    rows = rows.select(*[F.col(f).cast("double").alias(f) for f in features])
    # each task keeps thousands of registers to tell how many values there are, so few tasks do this
    together = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    found = together.agg(F.count(F.lit(1)).alias("n"), *[F.struct(
        F.approx_count_distinct(f, 0.02).alias("values"), F.max(f).alias("most")).alias(f"f{i}")
        for i, f in enumerate(features)]).first()
    if not found["n"]:
        return 0, [[] for _ in features]
    few = [i for i in range(len(features)) if found[f"f{i}"]["values"] <= 2 * bins]  # sets of bounded size
    sets = together.agg(*[F.collect_set(features[i]).alias(f"f{i}") for i in few]).first() if few else {}
    many = [i for i in range(len(features)) if i not in few or len(sets[f"f{i}"]) > bins]
    shares = F.array(*[F.lit(i / bins) for i in range(1, bins)]) if bins > 1 else F.array(F.lit(1.0))
    sketched = together if found["n"] > ROWS_OF_MANY_SKETCHES else rows
    quantiles = sketched.agg(*[F.percentile_approx(features[i], shares, 10_000).alias(f"f{i}") for i in many]).first() if many else {}
    cuts = [sorted({q for q in quantiles[f"f{i}"] if q < found[f"f{i}"]["most"]}) if i in many
            else midway(sorted(sets[f"f{i}"])) for i in range(len(features))]
    return found["n"], cuts


def binned(rows: DataFrame, features: list[str], cuts: list[list[float]]) -> DataFrame:
    """``rows`` with each feature replaced by the number of its cuts that lie below the value."""
    some = [f for f, c in zip(features, cuts) if c]
    splits = [[-math.inf, *[math.nextafter(x, math.inf) for x in c], math.inf] for c in cuts if c]
    others = [c for c in rows.columns if c not in features]
    if some:
        rows = Bucketizer(splitsArray=splits, inputCols=some, outputCols=[f"_bin_{f}" for f in some]).transform(rows)
    # Bucketizer marks its columns as categories; adding 0 gives plain numbers
    return rows.select(*[(F.col(f"_bin_{f}") + 0 if f in some else F.lit(0.0)).alias(f) for f in features], *others)
