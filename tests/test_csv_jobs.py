import pytest

from cellarml.plans import csv_jobs as cj
from tests.compare import assert_same

CASES = [
    (cj.csv_line_errors, cj.CSV_LINE_ERRORS_SQL),
    (cj.csv_header_drift, cj.CSV_HEADER_DRIFT_SQL),
    (cj.infer_csv_schema, cj.INFER_CSV_SCHEMA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


def test_ingest_writes_once(spark, sf, tmp_path):
    target = str(tmp_path / "ingest")
    first = cj.ingest_lab_csv(spark, sf, target)
    assert_same(first, sf, cj.INGEST_LAB_CSV_SQL)
    n_quarantine = spark.read.parquet(f"{target}/quarantine").count()
    again = cj.ingest_lab_csv(spark, sf, target)
    assert again.count() == first.count()
    assert spark.read.parquet(f"{target}/quarantine").count() == n_quarantine
    errors = cj.csv_line_errors(spark, sf).count()
    assert errors == n_quarantine


def test_accepted_plus_errors_are_the_data_lines(spark, sf):
    from cellarml.sources import lab_csv as C
    lines = spark.read.parquet(f"{sf}/lab_csv_lines.parquet")
    assert C.accepted_rows(lines).count() + C.quarantined_lines(lines).count() == C.data_lines(lines).count()


def test_validate_and_score_with_stored_schema(spark, sf):
    v = cj.validate_csv_against_schema(spark, sf).collect()
    s = {r.file_name: r for r in cj.score_csv_with_stored_schema(spark, sf).collect()}
    assert {r.file_name for r in v} == set(s)
    for r in v:
        assert s[r.file_name].passed == r.passed
        if r.passed:
            assert r.reason is None and r.first_bad_line is None
            assert s[r.file_name].rows == r.data_lines
        else:
            assert r.reason in ("header", "field_count", "value")
            assert s[r.file_name].rows is None


def test_score_with_model_schema_counts(spark, sf):
    out = cj.score_csv_with_model_schema(spark, sf).collect()
    drift = {r.file_name: r.kind for r in cj.csv_header_drift(spark, sf).collect()}
    for r in out:
        if drift[r.file_name] in ("standard", "case", "reordered", "unlabelled", "extra_column"):
            assert r.accepted
        if r.accepted:
            assert r.scored <= r.rows


def test_file_quality_summary_matches_reference_sql(spark, sf):
    out = cj.csv_file_quality_summary(spark, sf)
    assert_same(out, sf, cj.CSV_FILE_QUALITY_SUMMARY_SQL)
    for r in out.collect():
        assert r.accepted + r.file_header_errors + r.field_count_errors + r.value_errors == r.data_lines


def test_inference_agrees_with_spark_csv_reader(spark, sf, tmp_path):
    """Files written back as CSV and read with Spark's inferring reader get the same types."""
    from pyspark.sql import functions as F

    from cellarml.sources import csv_files as CF
    from cellarml.sources import lab_csv as C

    lines = spark.read.parquet(f"{sf}/lab_csv_lines.parquet")
    drift = {r.file_name: r for r in cj.csv_header_drift(spark, sf).collect()}
    widths = C.data_lines(lines).join(C.headers(lines).select("file_name", "width"), "file_name") \
        .groupBy("file_name").agg(F.bool_and(F.size("fields") == F.col("width")).alias("uniform")).collect()
    clean = [r.file_name for r in widths if r.uniform and not drift[r.file_name].has_bom
             and not drift[r.file_name].quoted][:4]
    assert clean
    ours = {(r.file_name, r.column_name): r.inferred_type for r in cj.infer_csv_schema(spark, sf).collect()}
    names = {"IntegerType()": "int", "LongType()": "bigint", "DoubleType()": "double", "StringType()": "string"}
    for i, name in enumerate(clean):
        rows = lines.where((F.col("file_name") == name)).orderBy("line_no").collect()
        text = "\n".join(r.line.rstrip("\r") for r in rows if r.line.strip() != "")
        path = tmp_path / f"f{i}.csv"
        path.write_text(text + "\n")
        df = CF.read_inferred(spark, f"file://{path}")
        for field in df.schema.fields:
            assert ours[(name, field.name)] == names[repr(field.dataType)], (name, field.name)
