"""WARC archives: written with duplicates as revisits, read back by verified record boundaries.

Archives go through Spark's text writer and reader, so any file system Spark knows will do and files are read
in splits.  A split's task sees every place where a record might begin and where that record says the next one
begins.  Text that looks like a record inside a payload gives such places too; only those reached from the
start of the file are records.  A task follows the chains within its split, and pointer jumping links splits.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from math import ceil, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarml.llm.common import read, settled
from cellarml.session import scratch_path

MAGIC = b"WARC/1.0\r\n"
BLANK = b"\r\n\r\n"
MARKS = 1 << 20
FIELDS = {b"warc-type": "type", b"warc-record-id": "record_id", b"warc-target-uri": "uri", b"warc-refers-to": "refers_to",
          b"warc-payload-digest": "declared_digest", b"warc-payload-length": "declared_bytes"}
PLACES = pa.schema([("file", pa.string()), ("split", pa.int64()), ("extent", pa.int64()), ("start", pa.int64()),
                    ("leaves_at", pa.int64()), ("rank", pa.int64()), ("reached_by", pa.int64()), ("whole", pa.bool_()),
                    ("length", pa.int64()), ("ends", pa.int64()), *((name, pa.string()) for name in FIELDS.values()), ("digest", pa.string())])
PLACES_DDL = ("file string, split long, extent long, start long, leaves_at long, rank long, reached_by long, "
              "whole boolean, length long, ends long, type string, record_id string, uri string, refers_to string, "
              "declared_digest string, declared_bytes string, digest string")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def payload_digest(payload: Column) -> Column:
    """The bare base32 SHA-1 of a binary column: each five hex digits are four base32 digits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", payload: str = "html",
                   date: str = "1970-01-01T00:00:00Z", revisit_from: int = 0) -> None:
    """Writes one record per row to uncompressed WARC files under ``path``, which must not exist.

    Of rows with equal payloads of at least ``revisit_from`` bytes, one with the smallest key is a response; the
    others, repeated rows included, are revisits that refer to it.  A null payload is empty, a null address is left
    out, and rows without a key are responses.

    Keys and digests are shuffled to find repeats.  Repeats are marked in a filter of at most ``MARKS`` places, and only
    pages whose place is marked are joined with them; the others go straight from the scan to the archive."""
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.regexp_replace(uri, r"[\x00-\x20]", "%20").alias("uri"),
                        body.alias("body"), payload_digest(body.cast("binary")).alias("digest"),
                        F.octet_length(body).cast("long").alias("bytes"))
    large = rows.where((F.col("bytes") >= revisit_from) & F.col("key").isNotNull()).select("key", "digest")
    first = large.groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("all")).where("all > 1")
    repeats = settled(large.groupBy("key", "digest").count().join(first, "digest").where("key > first or count > 1")
                      .select("key", "digest", "first"), "warc-repeats")
    mark = F.pmod(F.xxhash64("key", "digest"), F.lit(MARKS)).alias("mark")
    marks, rows = F.broadcast(repeats.select(mark).distinct()), rows.select("*", mark)
    copy = F.row_number().over(Window.partitionBy("key", "digest").orderBy("uri"))
    near = rows.join(marks, "mark", "left_semi").join(repeats, ["key", "digest"], "left").withColumn("copy", copy)
    near = near.withColumn("first", F.when((F.col("key") > F.col("first")) | (F.col("copy") > 1), F.col("first"))).drop("copy")
    far = rows.join(marks, "mark", "left_anti").withColumn("first", F.lit(None).cast(pages.schema[key].dataType))
    again = F.col("first").isNotNull()
    identity = F.coalesce(F.concat(F.lit("page:"), F.col("key").cast("string")), F.concat(F.lit("sha1:"), "digest"))
    record = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:"), identity, F.lit(">")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), "uri"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(again, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\n"
                                     "WARC-Refers-To: <urn:page:"), F.col("first").cast("string"),
                               F.lit(">\r\nWARC-Payload-Length: "), F.col("bytes").cast("string"))),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(again, F.lit("0")).otherwise(F.col("bytes").cast("string")),
                 F.lit("\r\n\r\n"), F.when(again, "").otherwise(F.col("body"))))
    near.unionByName(far).select(record).write.option("lineSep", "\r\n\r\n").text(path)


def _split_places(file: str, split: int, extent: int, places: list[dict]) -> pa.RecordBatch:
    """The places of one split.  ``leaves_at`` is where the chain from a place leaves the split.

    Chains only run forward and join, so they form trees; ``rank`` and ``reached_by`` number them such that the
    chain from place b passes place a if a.rank <= b.rank < a.reached_by."""
    at = {p["start"]: i for i, p in enumerate(places)}
    following = [at.get(p["leaves_at"], -1) for p in places]
    size = [1] * len(places)
    for i, after in enumerate(following):
        if after >= 0:
            size[after] += size[i]
    free, used = 0, [0] * len(places)
    for i in range(len(places) - 1, -1, -1):
        after, place = following[i], places[i]
        if after < 0:
            place["rank"], free = free, free + size[i]
        else:
            place["rank"] = used[after]
            used[after] += size[i]
            place["leaves_at"] = places[after]["leaves_at"]
        used[i] = place["rank"] + 1
        place["reached_by"] = place["rank"] + size[i]
    for place in places:
        place |= {"file": file, "split": split, "extent": extent}
    return pa.RecordBatch.from_pylist(places or [{"file": file, "split": split, "extent": extent}], PLACES)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """(file, split, offset from the split's first line, bytes after the magic) of each line."""
    before, offset = None, 0
    for batch in batches:
        for file, split, line in zip(*(column.to_pylist() for column in batch.columns)):
            if (file, split) != before:
                before, offset = (file, split), 0
            for part in line.split(BLANK + MAGIC):  # at the edge of a split the reader may miss a separator
                opens = offset == split == 0 and part.startswith(MAGIC)
                yield (file, split, len(MAGIC), part[len(MAGIC):]) if opens else (file, split, offset, part)
                offset += len(part) + len(BLANK) + len(MAGIC)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, places, extent = None, [], 0
    for file, split, offset, line in _lines(batches):
        if (file, split) != now:
            if now:
                yield _split_places(*now, extent, places)
            now, places = (file, split), []
        extent = offset + len(line) + len(BLANK) + len(MAGIC)
        head, blank, body = line.partition(BLANK)
        if not blank:  # the payload begins like a record, so the line was cut within the blank line or just before it
            head = (line + BLANK).partition(BLANK)[0]
        fields = {name.strip().lower(): value.strip().decode(errors="replace")
                  for name, _, value in (field.partition(b":") for field in head.split(b"\r\n"))}
        if (length := fields.get(b"content-length", "")).isascii() and length.isdigit() and len(length) < 19:
            start, size = offset - len(MAGIC), int(length)
            ends = offset + len(head) + 2 * len(BLANK) + size
            places.append({
                "start": start, "leaves_at": ends, "ends": ends, "whole": bool(blank) and len(body) >= size,
                "length": size, "digest": base32_sha1(body[:size]), **{FIELDS[k]: v for k, v in fields.items() if k in FIELDS}})
    if now:
        yield _split_places(*now, extent, places)


def _raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, split, offset, line in _lines(batches):
        yield pa.RecordBatch.from_pylist([{"file": file, "split": split, "at": offset, "line": line}])


def _joined(payloads: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in payloads:
        out = []
        for record in batch.to_pylist():
            text = (BLANK + MAGIC).join(part["line"] for part in sorted(record["parts"], key=lambda part: part["at"]))
            out.append(base32_sha1(text.partition(BLANK)[2][:record["length"]]))
        yield pa.array(out, pa.string())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: file, start, length, type, record_id, uri, refers_to, the declared payload digest and
    length, and the digest of the payload read.

    Records are those reached from a file's start by declared lengths.  A payload that itself holds record
    beginnings is put together from its parts.  Reading ends where a file is cut off or damaged."""
    lines = (spark.read.option("lineSep", (BLANK + MAGIC).decode()).text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                     F.col("value").cast("binary").alias("line")))
    found = settled(lines.mapInArrow(_places, PLACES_DDL), "warc-places")
    in_order = Window.partitionBy("file").orderBy("split")
    splits = (found.groupBy("file", "split").agg(F.max("extent").alias("extent"))
              .withColumn("base", F.sum("extent").over(in_order) - F.col("extent")).drop("extent"))
    places = (found.where("start is not null").join(splits, ["file", "split"])
              .withColumns({"start": F.col("start") + F.col("base"), "leaves_at": F.col("leaves_at") + F.col("base"),
                           "ends": F.col("ends") + F.col("base")}))
    most = splits.groupBy("file").count().agg(F.max("count")).first()[0] or 1
    reached = places.where("start = 0").select("file", "start")
    jumps = places.select("file", "start", "leaves_at")
    for _ in range(ceil(log2(most))):  # each round doubles the number of splits that are linked
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("leaves_at").alias("start"))
        reached = settled(reached.union(further).distinct(), "warc-reached")
        ahead = jumps.select("file", F.col("start").alias("leaves_at"), F.col("leaves_at").alias("then"))
        jumps = settled(jumps.join(ahead, ["file", "leaves_at"]).select("file", "start", F.col("then").alias("leaves_at")),
                        "warc-jumps")
    entries = (places.join(reached, ["file", "start"])
               .select("file", "split", F.col("rank").alias("entry")))
    records = (places.join(entries, ["file", "split"]).where("rank <= entry and entry < reached_by")
               .drop("entry", "rank", "reached_by", "leaves_at", "extent", "base", "split"))
    broken = settled(records.where("not whole").select("file", "start", "length", "ends"), "warc-broken")
    if broken.isEmpty():
        return records.drop("whole", "ends")
    part = (F.col("at") - len(MAGIC) >= F.col("start")) & (F.col("at") - len(MAGIC) < F.col("ends"))
    raw = (lines.join(broken.select("file").distinct(), "file", "left_semi").mapInArrow(
        _raw, "file string, split long, at long, line binary").join(splits, ["file", "split"])
        .select("file", (F.col("at") + F.col("base")).alias("at"), "line"))
    text = F.arrow_udf(_joined, "string")
    mended = (raw.join(broken, "file").where(part).groupBy("file", "start", "length")
              .agg(F.collect_list(F.struct("at", "line")).alias("parts"))
              .select("file", "start", text(F.struct("parts", "length")).alias("mended")))
    return (records.join(mended, ["file", "start"], "left")
            .withColumn("digest", F.coalesce("mended", "digest")).drop("whole", "ends", "mended"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives all pages and lists them as read back: size and digest of the payload, and what it repeats."""
    path = scratch_path(spark, "warc")
    write_archives(read(spark, sf_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"urn:page:(-?\d+)>", 1).try_cast("long")
    revisit = F.col("type") == "revisit"
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("declared_bytes").cast("long")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("declared_digest", "^sha1:", "")).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"), F.when(revisit, page("refers_to")).alias("refers_to"))
