"""Drawing documents that resemble a target collection, by importance weights over hashed word n-grams.

All runs of one or two words fall into a fixed number of buckets.  A bucket's gain is the logarithm of how much
commoner it is in the target than in the documents, and a document's weight is the mean gain of its features.
Adding Gumbel noise to the weights and keeping the highest sums draws documents without replacement, each with a
chance in proportion to the exponential of its weight.

The texts of a batch are joined with a separator that no word holds, so one regular expression finds all their
words; word positions tell the documents apart, and n-grams that cross from one text to the next are masked out
before they are counted."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.llm.common import per_text, read, settled, text_slices
from cellarml.operators.ranks import cumulative_weights

BUCKETS, LONGEST = 10_000, 2
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # in UTF-8: letters and digits of ASCII, and all other characters
SEPARATOR = b"\n"
BLOCK = 1 << 16  # words held at a time, so that a very long text needs no more memory than others


def features(texts: list, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number of each word, text number of each n-gram, bucket of each n-gram), one block of words at a time."""
    raw = [(t or "").encode() for t in texts]
    ends = np.cumsum([len(r) + len(SEPARATOR) for r in raw])
    found = WORD.finditer(SEPARATOR.join(raw).lower())
    words, owner = [], np.zeros(0, np.int64)
    while block := list(islice(found, BLOCK)):
        carried = len(words)
        words += [m[0] for m in block]
        starts = np.fromiter(map(re.Match.start, block), np.int64, len(block))
        owner = np.concatenate([owner, np.searchsorted(ends, starts, side="right")])
        owners, codes = [], []
        for n in range(1, LONGEST + 1):
            first = max(carried - n + 1, 0)  # n-grams that end among the new words
            grams = map(b" ".join, zip(*(words[first + i:] for i in range(n))))
            code = np.fromiter(map(crc32, grams), np.int64)
            start = owner[first:first + len(code)]
            whole = start == owner[first + n - 1:first + n - 1 + len(code)]
            owners.append(start[whole])
            codes.append(code[whole] % buckets)
        yield owner[carried:], np.concatenate(owners), np.concatenate(codes)
        words, owner = words[-(LONGEST - 1):], owner[-(LONGEST - 1):]


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.  Each task adds up its own counts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                for _, _, codes in features(part.to_pylist(), buckets):
                    total += np.bincount(codes, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    rows = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in rows.collect():  # at most one row per bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, one added to each count."""
    own, wanted, size = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (own + size) / ((s + 1) * (wanted + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def importance(text: Column | str, gains: np.ndarray) -> Column:
    """struct(n_words, n_features, weight) of a text; the weight is the floored mean gain, 0 without features."""

    def make():
        def run(texts: list) -> pa.Array:
            size = len(texts)
            n_words, n_features, total = np.zeros((3, size), np.int64)
            for words, owners, codes in features(texts, len(gains)):
                n_words += np.bincount(words, minlength=size)
                n_features += np.bincount(owners, minlength=size)
                total += np.bincount(owners, gains[codes], size).astype(np.int64)
            weight = total // np.maximum(n_features, 1)
            return pa.StructArray.from_arrays(list(map(pa.array, (n_words, n_features, weight))),
                                              ["n_words", "n_features", "weight"])

        return run

    return per_text(make, "struct<n_words:bigint,n_features:bigint,weight:bigint>")(text)


def gumbel_noise(key: str, seed: int) -> Column:
    """Thousandths of a standard Gumbel number that depends on seed and key alone (null keys count as '')."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0 ** 32)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
              key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_features, weight, score, rank): ``percent`` of the documents of ``min_words`` words or more, drawn
    towards ``target`` and ranked from 1; the others have no rank.

    One row per input row; ties go to the smaller key, null first.  A null text has no words.  Empty tables count as
    tables without features, and give no rows or weights from the other table alone."""
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    rows = docs.select(F.col(key).alias("key"), importance(F.col(text), gains).alias("f")).select("key", "f.*")
    rows = settled(rows.withColumn("score", F.col("weight") + gumbel_noise("key", seed)), "importance")
    eligible = rows.where(F.col("n_words") >= min_words)
    drawn = percent * eligible.count() // 100
    ranked = cumulative_weights(eligible.withColumn("one", F.lit(1).cast("long")),
                                [F.col("score").desc(), F.col("key").asc()], "one", "rank").drop("one")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = rows.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("key").alias(key), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its weight towards the benchmark's texts, and its rank among those drawn."""
    return resampled(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
