"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.session import scratch_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """A public tokenizer's file, read on the driver and sent to the tasks (at most a few MB).

    ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def split_remainder(key: str, parts: int) -> Column:
    """crc32 of the key as text, modulo ``parts``: a fixed, order-free split of rows (null keys count as '')."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


def free_name(df: DataFrame, name: str) -> str:
    """A column name derived from ``name`` that ``df`` does not have."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def per_text(make: Callable[[], Callable[[list], pa.Array]], return_type: str) -> Callable[[Column], Column]:
    """A column function over texts.  ``make`` runs once per task and returns a function from a list of
    texts (nulls as None) to an Arrow array of ``return_type``; batches are cut to bound memory."""

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = make()
        for batch in batches:
            pieces = [run(part.to_pylist()) for part in text_slices(batch)]
            yield pa.concat_arrays(pieces) if pieces else run([])

    return apply


def text_slices(texts: pa.Array, max_rows: int = 2000, max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Cuts an Arrow text array into slices of bounded size (one text may exceed ``max_bytes`` alone)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start = size = 0
    for i, n in enumerate(sizes):
        if i > start and (size + n > max_bytes or i - start >= max_rows):
            yield texts.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield texts.slice(start)


class DistinctTable(defaultdict):
    """Numbers distinct words in order of appearance, so that each is worked on once per task.

    ``take_fresh`` gives the words met since it was last called.  ``reset_if_over`` empties the table between
    batches once it has ``limit`` words; words met again are then simply worked on again."""

    def __init__(self, limit: int = 400_000):
        super().__init__(count().__next__)
        self.limit, self.taken = limit, 0

    def numbers(self, words: Iterable) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64)

    def take_fresh(self) -> list:
        fresh = list(islice(reversed(self), len(self) - self.taken))[::-1]
        self.taken = len(self)
        return fresh

    def reset_if_over(self) -> bool:
        if len(self) <= self.limit:
            return False
        self.clear()
        self.default_factory, self.taken = count().__next__, 0
        return True

    def trim_if_over(self, kept: int) -> bool:
        """Once there are over ``limit`` words, forgets all but the first ``kept``: frequent words appear early."""
        if len(self) <= self.limit:
            return False
        for word in list(islice(reversed(self), len(self) - kept)):
            del self[word]
        self.default_factory, self.taken = count(kept).__next__, kept
        return True


class GrowingRows:
    """Arrays of unequal length stored end to end, addressed by row number."""

    def __init__(self, dtype):
        self.dtype = dtype
        self.clear()

    def clear(self) -> None:
        self.flat = np.zeros(0, self.dtype)
        self.starts = np.zeros(1, np.int64)

    def trim(self, kept: int) -> None:
        self.flat, self.starts = self.flat[:self.starts[kept]], self.starts[:kept + 1]

    def extend(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        self.flat = np.concatenate([self.flat, flat.astype(self.dtype, copy=False)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows' values end to end, and each row's length."""
        lengths = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(self.starts[rows] - (ends - lengths), lengths)
        return self.flat[at], lengths


def settled(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to the shared folder and read back: work done once, with no lineage to repeat."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
