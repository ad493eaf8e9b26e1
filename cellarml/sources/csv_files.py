"""Reading comma-separated files with a header from a path.

Four ways, for four situations:

* :func:`read_inferred` names columns from the header and infers types (an
  extra pass over the data); features holding only whole numbers come back as
  integers, so :func:`as_features` casts them to double.
* :func:`read_with_schema` reads under a stored input schema and is strict: a
  header that differs from the schema, a bad number or a line with too many or
  too few fields fails the read; an empty feature field is reported by
  :func:`check_no_missing`.
* :func:`read_for_model` needs only the model's feature names: columns are
  bound by header name ignoring case, other columns (the label included) may
  be absent, extra or reordered.
* :func:`delivered_lines` reads many files as lines, for the lab CSV parser,
  which binds each file's lines to its own header and quarantines bad ones.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarml.functions.values import is_missing
from cellarml.session import scratch_path


# Fields lose surrounding spaces before they are typed, as in the lab line parser.
TRIM = {"ignoreLeadingWhiteSpace": True, "ignoreTrailingWhiteSpace": True}


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**TRIM).csv(path, header=True, inferSchema=True)


def as_features(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").cast("double").alias(c) if c in features else F.col(f"`{c}`")
                       for c in df.columns])


def read_with_schema(spark: SparkSession, path: str, schema_json: str) -> DataFrame:
    """Strict read under a stored schema.  Spark checks each file's header when
    it parses columns, so the check runs with the first action that reads
    values (a bare row count reads none)."""
    schema = T.StructType.fromJson(json.loads(schema_json))
    return (spark.read.schema(schema).options(**TRIM).option("header", True).option("mode", "FAILFAST")
            .option("enforceSchema", False).csv(path))


def check_no_missing(df: DataFrame, features: list[str]) -> None:
    """Raise when any feature holds an empty field (read as null) or NaN."""
    if not features:
        return
    cond = is_missing(F.col(f"`{features[0]}`"))
    for c in features[1:]:
        cond = cond | is_missing(F.col(f"`{c}`"))
    first = df.where(cond).limit(1).collect()
    if first:
        raise ValueError(f"missing feature value in row {first[0].asDict()}")


def read_for_model(spark: SparkSession, path: str, features: list[str]) -> DataFrame:
    raw = spark.read.options(**TRIM).option("header", True).option("inferSchema", False).csv(path)
    by_lower = {c.strip().lower(): c for c in raw.columns}
    missing = [f for f in features if f.lower() not in by_lower]
    if missing:
        raise ValueError(f"the file has no column for {missing}")
    return raw.select(*[F.col(f"`{by_lower[f.lower()]}`").try_cast("double").alias(f) for f in features])


def delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) of the files at ``path`` and in its subfolders, in the layout of delivered lines.

    Large files are read in parts, where a line cannot tell its number: a file's first line comes once as line 1, its
    header, and every line, the first included, comes as line 2.  Names are no numbers, so a header never passes for
    data.  Files without a line are not seen.  First lines are looked up once, here, and kept in a folder."""
    lines = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("at"))
    first = lines.where("start = 0").groupBy("file_name").agg(F.min_by("line", "at").alias("line"))
    path = scratch_path(spark, "first-lines")
    first.write.parquet(path)
    return spark.read.schema(first.schema).parquet(path).select("file_name", F.lit(1).cast("long").alias("line_no"), "line").union(
        lines.select("file_name", F.lit(2).cast("long"), "line"))
