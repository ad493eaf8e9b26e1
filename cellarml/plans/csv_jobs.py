"""Jobs over delivered lab CSV lines: ingest, quarantine, header checks, inference and scoring."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarml.functions.values import fixed_decimals, is_missing
from cellarml.operators.lookup import bounded_broadcast
from cellarml.operators.models import ModelRejected, TreeModel, flatten, load_model
from cellarml.operators.ranks import cumulative_weights
from cellarml.plans.common import resolve_model_id, tables
from cellarml.session import scratch_path
from cellarml.sources import lab_csv as C
from cellarml.sources.tables import Tables


def ingest_lab_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Parse delivered files into typed rows and quarantine bad lines.

    Writes ``<target>/accepted`` and ``<target>/quarantine``; a line already
    present in either (by file_name and line_no) is not written again, so a
    rerun on the same files adds nothing.  Returns the accepted table."""
    t = tables(spark, root)
    target = (target or scratch_path(spark, "lab-ingest")).rstrip("/")
    checked = C.checked_lines(t.lab_csv_lines)
    done = _written_keys(spark, target)
    if done is not None:
        checked = checked.join(done, ["file_name", "line_no"], "left_anti")
    checked = checked.persist()
    try:
        checked.where(F.col("reason").isNull()).select("file_name", "line_no", *C.FEATURES, C.LABEL) \
            .write.mode("append").parquet(f"{target}/accepted")
        checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason") \
            .write.mode("append").parquet(f"{target}/quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{target}/accepted")


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _written_keys(spark: SparkSession, target: str) -> DataFrame | None:
    parts = [spark.read.parquet(f"{target}/{name}").select("file_name", "line_no")
             for name in ("accepted", "quarantine") if _exists(spark, f"{target}/{name}")]
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def csv_line_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty data line the ingest job quarantines, with its reason."""
    return C.quarantined_lines(tables(spark, root).lab_csv_lines)


def csv_header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Classify each delivered file's header (standard, case, reordered, unlabelled, extra_column,
    other), with byte-order mark and quoting flags and its data line count, to find labs whose
    export changed."""
    return C.header_drift(tables(spark, root).lab_csv_lines)


def infer_csv_schema(spark: SparkSession, root: str) -> DataFrame:
    """Per file and header position, the column name and the type an inferring reader would
    give it (int, bigint, double or string), from the non-empty fields of full-width lines."""
    return C.infer_schema(tables(spark, root).lab_csv_lines)


def _schema_fields(schema_json: str) -> list[tuple[str, str]]:
    obj = json.loads(schema_json)
    return [(f["name"], f["type"] if isinstance(f["type"], str) else "complex") for f in obj.get("fields", [])]


def _valid_for(kind: str, v: Column) -> Column:
    if kind in ("double", "float"):
        return C.is_decimal(v)
    if kind in ("integer", "long", "short", "byte"):
        return C.is_whole(v)
    if kind == "string":
        return v != ""
    return F.lit(False)


def _strict_check(t: Tables, fields: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """(per-file verdict, passing files' data lines) for a strict schema check."""
    lines = t.lab_csv_lines
    names = F.array(*[F.lit(n) for n, _ in fields])
    hdr = C.headers(lines).select("file_name", (F.col("header") == names).alias("header_ok"))
    data = C.data_lines(lines).select("file_name", "line_no", "fields")
    ok_values = F.lit(True)
    for i, (_, kind) in enumerate(fields):
        ok_values = ok_values & _valid_for(kind, F.get(F.col("fields"), i))
    line_reason = F.when(F.size("fields") != len(fields), "field_count").when(~ok_values, "value")
    judged = data.select("file_name", "line_no", "fields", line_reason.alias("reason"))
    per_file = judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_bad"),
        F.min_by(F.col("reason"), F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_reason"))
    verdict = hdr.join(per_file, "file_name", "left").select(
        "file_name",
        (F.col("header_ok") & F.col("first_bad").isNull()).alias("passed"),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.when(~F.col("header_ok"), F.lit(1).cast("bigint")).otherwise(F.col("first_bad")).alias("first_bad_line"),
        F.when(~F.col("header_ok"), "header").otherwise(F.col("first_reason")).alias("reason"))
    return verdict, judged


def validate_csv_against_schema(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Strict check of each file against a stored model's input schema: header
    names in order (case included), field counts and value types; reports the
    first failing line."""
    t = tables(spark, root)
    mid = resolve_model_id(t, model_id)
    schema = t.stored_models.where(F.col("model_id") == mid).select("input_schema_json").first()
    if schema is None:
        raise ModelRejected(f"unknown model {mid}")
    verdict, _ = _strict_check(t, _schema_fields(schema[0]))
    return verdict


def score_csv_with_stored_schema(spark: SparkSession, root: str, model_id: str | None = None,
                                 report_dir: str | None = None, first_rows: int = 10) -> DataFrame:
    """Score the files that pass the strict schema check; one summary row per
    file.  Under ``report_dir`` (a fresh folder under the shared root by
    default) it also writes each file's prediction frequencies (``frequency``)
    and its first ``first_rows`` scored lines in line order (``first_rows``)."""
    t = tables(spark, root)
    mid = resolve_model_id(t, model_id)
    model = load_model(t.stored_models, t.tree_nodes, mid)
    fields = _schema_fields(model.input_schema_json)
    kinds = dict(fields)
    for f in model.feature_cols:
        if kinds.get(f) == "string":
            raise ModelRejected(f"model {mid} types feature {f!r} as string")
    forest = flatten([model], model.feature_cols)
    verdict, judged = _strict_check(t, fields)
    order = [n for n, _ in fields]
    vals = [C.to_double(F.get(F.col("fields"), order.index(f))) if f in order else F.lit(None).cast("double")
            for f in model.feature_cols]
    feats = F.array(*vals)
    present = F.forall(feats, lambda x: ~is_missing(x))
    scored = judged.join(verdict.where("passed").select("file_name"), "file_name", "left_semi").select(
        "file_name", "line_no", F.when(present, forest.predict(feats)).alias("prediction"))
    report_dir = report_dir or scratch_path(spark, "csv-score-reports")
    if report_dir:
        scored = scored.persist()
        scored.groupBy("file_name", "prediction").agg(F.count(F.lit(1)).alias("count")) \
            .write.mode("overwrite").parquet(f"{report_dir.rstrip('/')}/frequency")
        # row_number <= n plans a per-task top-n before the shuffle by file
        w = Window.partitionBy("file_name").orderBy("line_no")
        scored.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= first_rows).drop("_n") \
            .write.mode("overwrite").parquet(f"{report_dir.rstrip('/')}/first_rows")
    sums = scored.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), F.count("prediction").alias("scored"),
                                          F.sum("prediction").alias("prediction_sum"))
    out = verdict.select("file_name", "passed").join(sums, "file_name", "left")
    return out.select("file_name", "passed",
                      F.when(F.col("passed"), F.coalesce("rows", F.lit(0))).cast("bigint").alias("rows"),
                      F.when(F.col("passed"), F.coalesce("scored", F.lit(0))).cast("bigint").alias("scored"),
                      "prediction_sum")


def _scored_by_name(spark: SparkSession, root: str, model_id: str | None) -> tuple[DataFrame, DataFrame]:
    """Delivered lines scored with a stored model."""
    t = tables(spark, root)
    return scored_lines(t.lab_csv_lines, load_model(t.stored_models, t.tree_nodes, resolve_model_id(t, model_id)))


def scored_lines(lines: DataFrame, model: TreeModel) -> tuple[DataFrame, DataFrame]:
    """(files with their verdict, data lines of accepted files with verdict, features, label and prediction)."""
    forest = flatten([model], model.feature_cols)
    h = C.headers(lines)
    lower = F.transform("header", F.lower)
    pos = F.array(*[(F.array_position(lower, f.lower()) - 1).cast("int") for f in model.feature_cols])
    h = h.select("file_name", "width", pos.alias("fpos"),
                 (F.array_position(lower, model.label_col.lower()) - 1).cast("int").alias("label_at"))
    h = h.select("*", (F.array_min("fpos") >= 0).alias("accepted"))
    d = C.data_lines(lines).join(bounded_broadcast(h), "file_name")
    raw = [F.get(F.col("fields"), F.col("fpos")[i]) for i in range(len(model.feature_cols))]
    good_values = F.lit(True)
    for v in raw:
        good_values = good_values & ((v == "") | C.is_decimal(v))
    good = (F.size("fields") == F.col("width")) & good_values
    feats = F.array(*[C.to_double(v) for v in raw])
    label = F.when(F.col("label_at") >= 0, F.get("fields", F.col("label_at")).try_cast("double"))
    judged = d.where("accepted").select("file_name", "line_no", good.alias("good"), feats.alias("features"), label.alias("label"))
    # the tree reads parsed values: written into its expression, the parsing would be repeated at every node
    present = F.forall("features", lambda x: ~is_missing(x))
    return h, judged.withColumn("prediction", F.when(F.col("good") & present, forest.predict(F.col("features"))))


def score_csv_with_model_schema(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Score files by header name using only the model's feature list (case
    ignored); label and extra columns may be missing, reordered or present."""
    h, judged = _scored_by_name(spark, root, model_id)
    sums = judged.groupBy("file_name").agg(F.count_if("good").alias("rows"), F.count_if(~F.col("good")).alias("bad"),
                                          F.count("prediction").alias("scored"),
                                          F.sum("prediction").alias("prediction_sum"))
    out = h.select("file_name", "accepted").join(sums, "file_name", "left")
    fig = [F.when(F.col("accepted"), F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(a)
           for c, a in (("rows", "rows"), ("bad", "bad_lines"), ("scored", "scored"))]
    return out.select("file_name", "accepted", *fig, "prediction_sum")


def csv_file_report_rows(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Every scored line of each file that the model can read, numbered in line order, with its
    prediction as a number and as text of three decimals.

    Lines are numbered by one distributed sort, so a file of any size is no single task."""
    _, judged = _scored_by_name(spark, root, model_id)
    rows = judged.where("good").select("file_name", "line_no", "prediction", F.lit(1).alias("one"))
    rows = cumulative_weights(rows, [F.col("file_name"), F.col("line_no")], "one", "place")
    first = rows.groupBy("file_name").agg(F.min("place").alias("first"))
    return rows.join(bounded_broadcast(first), "file_name").select(
        "file_name", "line_no", (F.col("place") - F.col("first") + 1).cast("bigint").alias("position"), "prediction",
        fixed_decimals(F.col("prediction")).alias("prediction_text"))


# Reference SQL (DuckDB).  Fields are split at every comma: the delivered files
# quote only header names, none of which holds a comma.
_CLEAN = """prep AS (
  SELECT file_name, line_no, line, text,
         list_transform(string_split(text, ','), lambda f: regexp_replace(f, '^[\\s"]+|[\\s"]+$', '', 'g')) AS fields
  FROM (SELECT *, regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS text FROM lab_csv_lines)),
hdr AS (SELECT file_name, fields AS header, len(fields) AS width,
               list_transform(fields, lambda h: lower(h)) AS lh FROM prep WHERE line_no = 1),
dat AS (SELECT * FROM prep WHERE line_no > 1 AND text <> '')"""
_DEC = "'^([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)|NaN)$'"
_POS = ", ".join(f"coalesce(list_position(h.lh, '{n}'), 0) AS p_{n}" for n in C.EXPECTED)
_FEATURES_OK = " AND ".join(f"(d.fields[h.p_{n}] = '' OR regexp_matches(d.fields[h.p_{n}], {_DEC}))" for n in C.FEATURES)
_CHECKED = f"""{_CLEAN},
hp AS (SELECT h.*, {_POS} FROM hdr h),
chk AS (
  SELECT d.file_name, d.line_no, d.line,
    CASE WHEN least({', '.join(f'h.p_{n}' for n in C.FEATURES)}) = 0 THEN 'file_header'
         WHEN len(d.fields) <> h.width THEN 'field_count'
         WHEN NOT ({_FEATURES_OK} AND (h.p_quality = 0 OR d.fields[h.p_quality] = ''
                                       OR regexp_matches(d.fields[h.p_quality], '^[+-]?[0-9]+$'))) THEN 'value' END AS reason,
    {', '.join(f"CASE WHEN d.fields[h.p_{n}] <> '' THEN TRY_CAST(d.fields[h.p_{n}] AS DOUBLE) END AS {n}" for n in C.FEATURES)},
    CASE WHEN h.p_quality > 0 AND d.fields[h.p_quality] <> '' THEN TRY_CAST(d.fields[h.p_quality] AS INTEGER) END AS quality
  FROM dat d JOIN hp h ON d.file_name = h.file_name)"""

INGEST_LAB_CSV_SQL = (f"WITH {_CHECKED} SELECT file_name, line_no, {', '.join(C.FEATURES)}, quality FROM chk "
                      "WHERE reason IS NULL")
CSV_LINE_ERRORS_SQL = f"WITH {_CHECKED} SELECT file_name, line_no, line, reason FROM chk WHERE reason IS NOT NULL"

_EXPECTED_LIST = "[" + ", ".join(f"'{n}'" for n in C.EXPECTED) + "]"
_FEATURE_LIST = "[" + ", ".join(f"'{n}'" for n in C.FEATURES) + "]"
CSV_HEADER_DRIFT_SQL = f"""WITH {_CLEAN},
h AS (SELECT file_name, starts_with(line, '{C.BOM}') AS has_bom, contains(line, '"') AS quoted, fields AS names
      FROM prep WHERE line_no = 1),
n AS (SELECT file_name, count(*) AS data_lines FROM dat GROUP BY file_name)
SELECT h.file_name,
  CASE WHEN names = {_EXPECTED_LIST} THEN 'standard'
       WHEN list_transform(names, lambda x: lower(x)) = {_EXPECTED_LIST} THEN 'case'
       WHEN list_sort(names) = list_sort({_EXPECTED_LIST}) THEN 'reordered'
       WHEN names = {_FEATURE_LIST} THEN 'unlabelled'
       WHEN len(names) > 12 AND names[1:12] = {_EXPECTED_LIST} THEN 'extra_column'
       ELSE 'other' END AS kind,
  has_bom, quoted, coalesce(n.data_lines, 0) AS data_lines
FROM h LEFT JOIN n ON h.file_name = n.file_name"""

INFER_CSV_SCHEMA_SQL = f"""WITH {_CLEAN},
cells AS (SELECT d.file_name, u.i - 1 AS position, d.fields[u.i] AS v
          FROM dat d JOIN hdr h ON d.file_name = h.file_name AND len(d.fields) = h.width,
          LATERAL (SELECT unnest(range(1, len(d.fields) + 1)) AS i) u),
typed AS (SELECT file_name, position, count(*) AS n,
            bool_and(regexp_matches(v, '^[+-]?[0-9]+$') AND TRY_CAST(v AS BIGINT) BETWEEN -2147483648 AND 2147483647) AS i32,
            bool_and(regexp_matches(v, '^[+-]?[0-9]+$') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS i64,
            bool_and(regexp_matches(v, {_DEC})) AS dec
          FROM cells WHERE v <> '' GROUP BY file_name, position),
slots AS (SELECT file_name, u.i - 1 AS position, header[u.i] AS column_name
          FROM hdr, LATERAL (SELECT unnest(range(1, len(header) + 1)) AS i) u)
SELECT s.file_name, CAST(s.position AS INTEGER) AS position, s.column_name,
  CASE WHEN t.n IS NULL THEN 'string' WHEN t.i32 THEN 'int' WHEN t.i64 THEN 'bigint' WHEN t.dec THEN 'double'
       ELSE 'string' END AS inferred_type
FROM slots s LEFT JOIN typed t ON s.file_name = t.file_name AND s.position = t.position"""


def csv_file_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: its header kind, data lines, lines accepted by the
    ingest job and lines quarantined, split by reason, for returning to labs."""
    lines = tables(spark, root).lab_csv_lines
    checked = C.checked_lines(lines).groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason") == "file_header").alias("file_header_errors"),
        F.count_if(F.col("reason") == "field_count").alias("field_count_errors"),
        F.count_if(F.col("reason") == "value").alias("value_errors"))
    drift = C.header_drift(lines).select("file_name", "kind", "data_lines")
    out = drift.join(checked, "file_name", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("file_name", "kind", "data_lines",
                      *[F.coalesce(F.col(c), zero).alias(c) for c in
                        ("accepted", "file_header_errors", "field_count_errors", "value_errors")])


CSV_FILE_QUALITY_SUMMARY_SQL = f"""WITH {_CHECKED},
hd AS ({CSV_HEADER_DRIFT_SQL}),
c AS (SELECT file_name, count(*) FILTER (WHERE reason IS NULL) AS accepted,
             count(*) FILTER (WHERE reason = 'file_header') AS file_header_errors,
             count(*) FILTER (WHERE reason = 'field_count') AS field_count_errors,
             count(*) FILTER (WHERE reason = 'value') AS value_errors FROM chk GROUP BY file_name)
SELECT hd.file_name, hd.kind, hd.data_lines, coalesce(c.accepted, 0) AS accepted,
       coalesce(c.file_header_errors, 0) AS file_header_errors, coalesce(c.field_count_errors, 0) AS field_count_errors,
       coalesce(c.value_errors, 0) AS value_errors
FROM hd LEFT JOIN c ON hd.file_name = c.file_name"""
