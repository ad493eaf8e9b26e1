"""Merging deliveries into a keyed table, idempotently, at the cost of the delivery.

The table is a compacted *base* plus *deltas*: each merge appends the
incoming rows as one delta folder and logs it; readers reduce base and
deltas to one row per key (the row with the greatest ordering column, or a
custom fold).  Every ``compact_every`` deltas the reduced table is written as
a new base.  A merge therefore writes only its own rows, and whole-table
rewrites happen once per ``compact_every`` merges.

The log (``applied/``) names each merged tag (a stream batch, or a delivery
day with the rows it had) with its version, folder and kind; it is written after the data, so
a merge stopped part-way leaves an unlogged folder that is never read, and
rerunning it redoes the merge.  Because the newest version of a key wins
whatever order rows arrive in, merging several pending days in one pass
gives the same table as merging them one at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.operators.curate import latest_per_key

LOG_SCHEMA = "day string, version int, path string, kind string"


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class CuratedTable:
    def __init__(self, spark: SparkSession, folder: str, key: str | list[str] = "sample_id",
                 order: str = "received_at", compact_every: int = 16):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.key = key
        self.order = order
        self.compact_every = compact_every

    # --- reduction: one row per key -------------------------------------------------
    def reduce(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, self.order).select(*rows.columns)

    # --- log --------------------------------------------------------------------
    @property
    def log_path(self) -> str:
        return f"{self.folder}/applied"

    def log(self) -> DataFrame | None:
        return self.spark.read.parquet(self.log_path) if _exists(self.spark, self.log_path) else None

    def _parts(self) -> tuple[int, list[tuple[int, str, str]]]:
        """(latest version, [(version, path, kind)] of the base and the deltas after it).
        The log holds one row per merged tag, so it is small."""
        log = self.log()
        if log is None:
            return 0, []
        entries = sorted({(r["version"], r["path"], r["kind"]) for r in
                          log.select("version", "path", "kind").distinct().collect()})
        if not entries:
            return 0, []
        bases = [e for e in entries if e[2] == "base"]
        start = bases[-1][0] if bases else 0
        live = [e for e in entries if (e[2] == "base" and e[0] == start) or (e[2] == "delta" and e[0] > start)]
        return entries[-1][0], live

    def applied_days(self) -> DataFrame | None:
        log = self.log()
        return None if log is None else log.select("day").distinct()

    def is_applied(self, tag: str) -> bool:
        done = self.applied_days()
        return done is not None and not done.where(F.col("day") == tag).isEmpty()

    # --- read and write ------------------------------------------------------------
    def read(self) -> DataFrame | None:
        _, live = self._parts()
        if not live:
            return None
        frames = [self.spark.read.parquet(path) for _, path, _ in live]
        if len(frames) == 1 and live[0][2] == "base":
            return frames[0]
        rows = frames[0]
        for f in frames[1:]:
            rows = rows.unionByName(f)
        return self.reduce(rows)

    def _append_log(self, tags: list[str], version: int, path: str, kind: str) -> None:
        self.spark.createDataFrame([(t, version, path, kind) for t in tags], LOG_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(self.log_path)

    def merge_tagged(self, incoming: DataFrame, tags: list[str]) -> None:
        """Append ``incoming`` as a delta logged under ``tags``; compact when due."""
        version, live = self._parts()
        path = f"{self.folder}/parts/{version + 1}-{uuid.uuid4().hex}"
        self.prepare(incoming).write.parquet(path)
        self._append_log(tags, version + 1, path, "delta")
        if sum(1 for e in live if e[2] == "delta") + 1 >= self.compact_every:
            self.compact()

    def prepare(self, incoming: DataFrame) -> DataFrame:
        """Rows as stored in a delta (reduced within the batch)."""
        return self.reduce(incoming)

    def compact(self) -> None:
        version, _ = self._parts()
        current = self.read()
        if current is None:
            return
        path = f"{self.folder}/parts/{version + 1}-{uuid.uuid4().hex}-base"
        current.write.parquet(path)
        self._append_log([f"compaction-{version + 1}"], version + 1, path, "base")

    def merge(self, batch: DataFrame, day_col: str = "day") -> int:
        """Merge every day in ``batch`` that has rows not merged before; returns the days merged.

        A day is logged with a digest of its rows' keys and order, so a day that has grown since is
        merged again; by key and order that changes nothing but what is new."""
        batch = batch.withColumn(day_col, F.col(day_col).cast("string"))
        key = [self.key] if isinstance(self.key, str) else self.key
        seen = F.sum(F.xxhash64(*key, self.order).cast("decimal(38,0)"))
        days = batch.groupBy(day_col).agg(F.concat_ws("/", F.first(day_col), F.count(F.lit(1)), seen).alias("day_state"))
        log = self.log()
        if log is not None:
            days = days.join(log.select(F.col("day").alias("day_state")), "day_state", "left_anti")
        days = {r[day_col]: r["day_state"] for r in days.collect()}  # one row per calendar day
        if not days:
            return 0
        self.merge_tagged(batch.where(F.col(day_col).isin(list(days))).drop(day_col), list(days.values()))
        return len(days)
