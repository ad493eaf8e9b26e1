"""Near-duplicate groups by SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints at most three bits apart agree on one of their four 16-bit quarters, and one half of the other
48 bits then holds at most one error.  The binary Golay code maps 23 bits to the index of the codeword within
distance 3; taking the indices of a half and of all halves one bit away gives one to six keys, and two halves
with at most one error between them (even two) share one.  Fingerprints meet on quarter and index, and their
bit distance is then checked.  Within a shared key only links that join two parts are passed on, so a large
group of near copies gives a chain of links, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.llm.common import free_name, per_text, read, settled
from cellarml.llm.components import connected_components

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, of the binary Golay code
MAX_DISTANCE = 3
HOT_KEY = 20_000


def fingerprint_bits(shingle: int):
    import xxhash

    digest = xxhash.xxh64_intdigest

    def fingerprint(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        spans = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
        hashes = np.fromiter(map(digest, map(b" ".join, spans), repeat(42)), np.uint64)
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), 1 << 14):
            part = hashes[start:start + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
            votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
        return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])

    def run(texts: list) -> pa.Array:
        return pa.array([fingerprint(t) for t in texts], pa.int64())

    return run


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    Words are runs of non-blank characters with A-Z lower-cased; shingles count as often as they occur.
    A text of fewer words is one shingle; a null text or one without words has fingerprint 0."""
    return per_text(lambda: fingerprint_bits(shingle), "long")(text)


class GolayKeys:
    """Keys under which fingerprints at most three bits apart meet."""

    def __init__(self):
        value = np.arange(1 << 23, dtype=np.uint32)
        for bit in range(22, 10, -1):  # remainders of all 23-bit words modulo the generator
            value ^= np.where(value >> bit & 1, np.uint32(GENERATOR << bit - 11), np.uint32(0))
        self.remainder = value.astype(np.uint16)
        flips = [0] + [1 << i for i in range(23)]
        errors = {a ^ b ^ c for a in flips for b in flips for c in flips}
        self.error = np.zeros(1 << 11, np.uint32)
        for e in errors:
            self.error[self.remainder[e]] = e

    def codeword(self, words: np.ndarray) -> np.ndarray:
        """The 12-bit index of the one codeword within distance 3 of each 23-bit word."""
        return (words ^ self.error[self.remainder[words]]) >> 11

    def __call__(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, key) of every fingerprint's keys."""
        prints = prints.view(np.uint64)
        near = np.array([0] + [1 << i for i in range(23)], np.uint32)
        rows, keys = [], []
        for quarter in range(4):
            shift = np.uint64(16 * quarter)
            exact = (prints >> shift & np.uint64(0xFFFF)).astype(np.int64)
            low = prints & (np.uint64(1) << shift) - np.uint64(1)
            high = np.uint64(0) if quarter == 3 else prints >> shift + np.uint64(16) << shift
            rest = low | high
            for half in range(2):
                words = (rest >> np.uint64(24 * half) & np.uint64(0x7FFFFF)).astype(np.uint32)
                index = np.sort(self.codeword(words[:, None] ^ near), axis=1).astype(np.int64)
                first = np.ones(index.shape, bool)
                first[:, 1:] = index[:, 1:] != index[:, :-1]
                row, column = np.nonzero(first)
                rows.append(row)
                keys.append((2 * quarter + half) << 28 | exact[row] << 12 | index[row, column])
        return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    golay = GolayKeys()
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        rows, keys = golay(prints)
        yield pa.record_batch([pa.array(keys), pa.array(prints[rows])], ["key", "fp"])


def joining_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Links within runs of equal keys that connect all fingerprints linked there, without redundant ones."""
    parent = np.arange(len(keys))
    left, right = [], []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    at, step = np.arange(len(keys) - 1), 1
    while len(at):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        close = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        for i in close[parent[close] != parent[close + step]].tolist():
            a, b = root(i), root(i + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
        if step & step - 1 == 0:  # now and then, so that most later pairs are seen to be joined already
            while (parent != parent[parent]).any():
                parent = parent[parent]
        step += 1
    return left, right


def _linked(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, np.int64)

        def links(to: int) -> pa.RecordBatch:
            a, b = joining_links(keys[:to], prints[:to].view(np.uint64), distance)
            return pa.record_batch([pa.array(prints[a], pa.int64()), pa.array(prints[b], pa.int64())], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            if len(keys):
                done = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
                yield links(done)
                keys, prints = keys[done:], prints[done:]
        yield links(len(keys))

    return run


def linked_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE, hot_key: int = HOT_KEY) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints ``fp`` at most ``distance`` (up to 3) bits apart.

    A key shared by over ``hot_key`` fingerprints is split: of the 64 bits' eight bytes five at least are
    without error, so its fingerprints go to eight smaller keys, one for each exact byte."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")
    keyed = prints.select("fp").mapInArrow(_keyed, "key long, fp long")
    hot = keyed.groupBy("key").count().where(F.col("count") > hot_key).select("key", F.lit(True).alias("hot"))
    parts = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: (
        F.col("key") * 8 + i) * 256 + F.call_function("shiftrightunsigned", F.col("fp"), i * 8)
        .bitwiseAND(F.lit(255)))
    keyed = (keyed.join(hot, "key", "left")
             .select(F.explode(F.when(F.col("hot"), parts).otherwise(F.array(F.col("key") * 2048))).alias("key"), "fp"))
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_linked(distance), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = MAX_DISTANCE,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fp, component_id): each row's fingerprint and the smallest key reachable over linked fingerprints.

    One row per input row.  Rows with equal fingerprints are one node, however many they are.  Null keys get
    their group's smallest key, or null in a group without keys.  An empty table gives an empty table."""
    prints = settled(docs.select(F.col(key), fingerprint(F.col(text), shingle).alias("fp")), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min(key).alias("first"))
    roots = connected_components(linked_fingerprints(nodes, distance))
    rooted = nodes.join(roots, nodes.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("fp", "component_id"), "fp").select(key, "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = MAX_DISTANCE,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest key.

    Of rows that share a key, one stays for each different fingerprint that is the first of its group.  Rows without a
    key are kept.  Texts are only joined with the keys to drop and, for repeated keys, the fingerprints to keep."""
    groups = settled(near_duplicate_groups(docs, shingle, distance, key, text).where(F.col(key).isNotNull())
                     .withColumn("first", F.col(key) == F.col("component_id")).drop("component_id"), "groups")
    several = groups.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.bool_or("first").alias("first"))
    single = docs.join(several.where("n > 1 or not first").select(key), key, "left_anti")
    single = single.select(*[f"`{c}`" for c in docs.columns])
    some = several.where("n > 1 and first").select(key)
    if some.isEmpty():
        return single
    name = free_name(docs, "fingerprint")
    repeated = settled(docs.join(some, key, "left_semi"), "repeated").withColumn(name, fingerprint(F.col(text), shingle))
    repeated = repeated.join(groups.where("first").select(key, F.col("fp").alias(name)), [key, name], "left_semi")
    return single.unionByName(repeated.dropDuplicates([key, name]).drop(name))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: fingerprint of three-word shingles, and its near-duplicate group."""
    return near_duplicate_groups(read(spark, sf_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
