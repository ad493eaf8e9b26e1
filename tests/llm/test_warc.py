import base64
import hashlib

import pytest

from cellarml.llm.warc import archived_pages, payload_digest, read_archives, write_archives
from cellarml.session import scratch_path

# An invented payload that looks like records of its own.
NESTED = ("text\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello"
          "\r\n\r\nWARC/1.0\r\nContent-Length: 0\r\n\r\n")


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture
def pages(spark, tmp_path):
    rows = [(1, "http://a/", "one"), (2, "http://b b/", "one"), (3, None, None), (4, "http://c/", ""), (5, "u", NESTED), (6, "u", NESTED),
            (7, "u", "WARC/1.0\r\n"), (8, "u", "\r\n\r\nWARC/1.0\r\n\r\n\r\n"), (9, "u", "long ß\r\n" * 60_000), (10, "u", NESTED * 2000),
            (11, "u", "end\r\n\r\n"), (12, "u", "\r\n"), (-1, "u", "minus")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as key", "'x' as body", "'x' as digest")
    table.coalesce(2).write.parquet(f"{tmp_path}/pages.parquet")
    return spark.read.parquet(f"{tmp_path}/pages.parquet")


@pytest.mark.parametrize("split", ["128m", "30k", "1k"])
def test_round_trip_at_any_split_size(spark, pages, tmp_path, split):
    if split == "1k":
        pages.where("page_id not in (9, 10)").write.parquet(f"{tmp_path}/small/pages.parquet")
        folder = f"{tmp_path}/small"
    else:
        folder = str(tmp_path)
    rows = spark.read.parquet(f"{folder}/pages.parquet").collect()
    first = {}
    for row in sorted(rows, key=lambda r: r.page_id):
        first.setdefault(row.html or "", row.page_id)
    want = {(r.page_id, len((r.html or "").encode()), digest(r.html),
             *(("response", None) if first[r.html or ""] == r.page_id else ("revisit", first[r.html or ""]))) for r in rows}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = archived_pages(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_small_payloads_stay_responses_and_missing_keys_are_kept(spark):
    table = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd"), (None, "u", "abcd")],
                                  "page_id long, url string, html string")
    path = scratch_path(spark, "warc-test")
    write_archives(table, path, revisit_from=3)
    assert sorted(r["type"] for r in read_archives(spark, path).collect()) == ["response"] * 4 + ["revisit"]


def test_repeated_rows_and_long_headers(spark, tmp_path):
    address = "http://long/" + "a" * 6000
    rows = [(1, "u", "same"), (1, "u", "same"), (1, "v", "other"), (2, address, NESTED), (3, "u", "same")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted((r.page_id, r.payload_digest, r.record_type, r.refers_to or 0) for r in archived_pages(spark, str(tmp_path)).collect())
    assert found == sorted([(1, digest("same"), "response", 0), (1, digest("same"), "revisit", 1), (1, digest("other"), "response", 0),
                            (2, digest(NESTED), "response", 0), (3, digest("same"), "revisit", 1)])


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0


def test_digests(spark):
    table = spark.createDataFrame([("",), ("a",), ("wine" * 99,)], "t string")
    from pyspark.sql import functions as F

    assert all(d == digest(t) for t, d in table.select("t", payload_digest(F.col("t").cast("binary"))).collect())
