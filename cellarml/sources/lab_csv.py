"""Parsing delivered lab CSV files that arrive as one table row per physical line.

All work is column expressions plus one join of data lines to their file's
header.  The header table holds one row per file and is broadcast after a
size check, so lines are never shuffled by file and a file holding a third
of all lines costs no more than any other.

Cleaning: a leading byte-order mark and a trailing carriage return are
removed; fields are split at commas outside double quotes and lose
surrounding spaces and quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarml.operators.lookup import bounded_broadcast
from cellarml.schema import FEATURES, LABEL

BOM = "\ufeff"
# A comma and the field after it, up to the next comma outside double quotes (a quote left open runs to the end).
FIELD = r',((?:[^",]+|"[^"]*(?:"|$))*+)'
# A decimal number as labs write it, or the text NaN.
DECIMAL = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN)$"
WHOLE = r"^[+-]?[0-9]+$"

EXPECTED = FEATURES + [LABEL]


def clean_text(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(line, "^" + BOM, ""), "\r$", "")


def clean_field(field: Column) -> Column:
    return F.btrim(field, F.lit(' \t\n\x0b\f\r"'))


def split_fields(text: Column) -> Column:
    quoted = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD))
    return F.transform(F.when(text.contains('"'), quoted).otherwise(F.split(text, ",")), clean_field)


def is_decimal(field: Column) -> Column:
    return field.rlike(DECIMAL)


def is_whole(field: Column) -> Column:
    return field.rlike(WHOLE)


def to_double(field: Column) -> Column:
    return F.when(field != "", field.try_cast("double"))


def prepared(lines: DataFrame) -> DataFrame:
    """file_name, line_no, raw line, cleaned text and fields."""
    text = clean_text(F.col("line"))
    return lines.select("file_name", "line_no", "line", text.alias("text"), split_fields(text).alias("fields"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its cleaned header names and where each expected column sits
    (0-based, -1 when absent), matching names ignoring case."""
    h = prepared(lines.where(F.col("line_no") == 1)).select("file_name", F.col("fields").alias("header"),
                                                            F.col("line").alias("header_line"))
    lower = F.transform("header", F.lower)
    pos = F.array(*[(F.array_position(lower, name) - 1).cast("int") for name in EXPECTED])
    return h.select("*", pos.alias("pos"), F.size("header").alias("width"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header."""
    return prepared(lines.where(F.col("line_no") > 1)).where(F.col("text") != "")


def checked_lines(lines: DataFrame, known_headers: DataFrame | None = None) -> DataFrame:
    """Every non-empty data line with its file's header binding and a verdict.

    ``known_headers`` (the output of :func:`headers`) binds lines whose header
    arrived earlier, as in a stream; by default headers come from ``lines``.

    reason: 'file_header' when the file has no header line or its header lacks a feature, else 'field_count'
    when the field count differs from the header's, else 'value' when a
    feature field is neither empty nor a decimal or the quality field is
    neither empty nor a whole number of 32 bits; null when accepted."""
    h = headers(lines) if known_headers is None else known_headers
    d = data_lines(lines).join(bounded_broadcast(h.select("file_name", "pos", "width")), "file_name", "left")
    # the header's expected columns as this line has them, looked up once for all checks and values
    d = d.withColumn("found", F.transform("pos", lambda p: F.get("fields", p)))
    header_ok = F.coalesce(F.array_min(F.slice("pos", 1, len(FEATURES))) >= 0, F.lit(False))
    count_ok = F.size("fields") == F.col("width")
    feats_ok = F.forall(F.slice("found", 1, len(FEATURES)), lambda v: (v == "") | is_decimal(v))
    q_pos, q = F.col("pos")[len(FEATURES)], F.get("found", F.lit(len(FEATURES)))
    quality_ok = (q_pos < 0) | (q == "") | (is_whole(q) & q.try_cast("int").isNotNull())
    reason = (F.when(~header_ok, "file_header").when(~count_ok, "field_count")
              .when(~(feats_ok & quality_ok), "value"))
    values = [to_double(F.get("found", F.lit(i))).alias(name) for i, name in enumerate(FEATURES)]
    quality = F.when((q_pos >= 0) & (q != ""), q.try_cast("int")).alias(LABEL)
    return d.select("file_name", "line_no", "line", reason.alias("reason"), *values, quality)


def accepted_rows(lines: DataFrame) -> DataFrame:
    return checked_lines(lines).where(F.col("reason").isNull()).select("file_name", "line_no", *FEATURES, LABEL)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    return checked_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def header_drift(lines: DataFrame) -> DataFrame:
    """Classify each file's header against the expected layout."""
    first = lines.where(F.col("line_no") == 1)
    names = F.transform(F.split(clean_text(F.col("line")), ","), clean_field)
    h = first.select("file_name", F.col("line").startswith(BOM).alias("has_bom"),
                     F.col("line").contains('"').alias("quoted"), names.alias("names"))
    expected = F.array(*[F.lit(n) for n in EXPECTED])
    features = F.array(*[F.lit(n) for n in FEATURES])
    lower = F.transform("names", F.lower)
    kind = (F.when(F.col("names") == expected, "standard")
            .when(lower == expected, "case")
            .when(F.array_sort("names") == F.array_sort(expected), "reordered")
            .when(F.col("names") == features, "unlabelled")
            .when((F.size("names") > len(EXPECTED)) & (F.slice("names", 1, len(EXPECTED)) == expected), "extra_column")
            .otherwise("other"))
    counts = data_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    out = h.select("file_name", kind.alias("kind"), "has_bom", "quoted").join(counts, "file_name", "left")
    return out.select("file_name", "kind", "has_bom", "quoted",
                      F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"))


def infer_schema(lines: DataFrame) -> DataFrame:
    """Per file and header position: the column name and a type inferred from
    the non-empty fields of lines as wide as the header."""
    h = headers(lines).select("file_name", "header", "width")
    d = data_lines(lines).join(bounded_broadcast(h.select("file_name", "width")), "file_name").where(
        F.size("fields") == F.col("width"))
    cells = d.select("file_name", F.posexplode("fields").alias("position", "v")).where(F.col("v") != "")
    as_long = F.col("v").try_cast("bigint")
    typed = cells.groupBy("file_name", "position").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(is_whole(F.col("v")) & as_long.isNotNull() & as_long.between(-(2 ** 31), 2 ** 31 - 1)).alias("i32"),
        F.bool_and(is_whole(F.col("v")) & as_long.isNotNull()).alias("i64"),
        F.bool_and(is_decimal(F.col("v"))).alias("dec"))
    slots = h.select("file_name", F.posexplode("header").alias("position", "column_name"))
    out = slots.join(typed, ["file_name", "position"], "left")
    kind = (F.when(F.col("n").isNull(), "string").when(F.col("i32"), "int").when(F.col("i64"), "bigint")
            .when(F.col("dec"), "double").otherwise("string"))
    return out.select("file_name", F.col("position").cast("int"), "column_name", kind.alias("inferred_type"))
