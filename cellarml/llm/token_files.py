"""Token-id shards as wavelet matrices: one file answers access, counting and occurrence lookup.

A shard holds the ids of consecutive documents as one bit-plane per id bit, most significant first; after each
plane the ids are stably parted into those with a 0 and those with a 1 there.  A small directory of ones per
block makes a rank a look-up and a bit count.  Shards are written by Spark's text writer, which commits each
file once whatever is lost or run twice, and read with its binary reader, so any shared file system will do.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarml.llm.common import DistinctTable, GrowingRows, read, text_slices, tokenizer_bytes
from cellarml.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
BLOCK = 64  # bytes of a plane per entry of its directory
SHARD_TOKENS = 4_000_000
WORDS_AT_ONCE, TEXTS_AT_ONCE = 100, 50
HEADER = np.dtype([("magic", "S4"), ("partition", "<i4"), ("part", "<i4"), ("planes", "<i4"), ("tokens", "<i8"), ("docs", "<i8")])


class WaveletMatrix:
    """Ids of one shard as bit-planes with rank directories."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        self.ones = []
        for plane in planes:
            counts = np.bitwise_count(np.pad(plane, (0, -len(plane) % BLOCK))).reshape(-1, BLOCK).sum(axis=1, dtype=np.int64)
            self.ones.append(np.concatenate([[0], np.cumsum(counts)]))
        self.zeros = [size - int(ones[-1]) for ones in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes = []
        ids = ids.astype(np.min_scalar_type(ids.max(initial=0)))  # less to move for each plane
        for bit in range(int(ids.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (ids >> bit & 1).astype(bool)
            planes.append(np.packbits(ones))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def _rank(self, level: int, at: int) -> int:
        """Ones before a position of a plane."""
        block, plane = at // (8 * BLOCK), self.planes[level]
        part = plane[block * BLOCK:at // 8]
        rest = int(plane[at // 8]) >> 8 - at % 8 if at % 8 else 0
        return int(self.ones[level][block]) + int(np.bitwise_count(part).sum()) + rest.bit_count()

    def _move(self, level: int, bit: int, at: int) -> int:
        ones = self._rank(level, at)
        return self.zeros[level] + ones if bit else at - ones

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> 7 - at % 8 & 1
            value, at = value << 1 | bit, self._move(level, bit, at)
        return value

    def _bits(self, value: int) -> list[int]:
        return [value >> bit & 1 for bit in range(len(self.planes) - 1, -1, -1)]

    def count(self, value: int, start: int, end: int) -> int:
        """How often an id occurs from ``start`` to before ``end``."""
        if value >> len(self.planes):
            return 0
        for level, bit in enumerate(self._bits(value)):
            start, end = self._move(level, bit, start), self._move(level, bit, end)
        return end - start

    def find(self, value: int, nth: int) -> int:
        """The position of an id's nth occurrence (from 0), or -1."""
        if nth < 0 or nth >= self.count(value, 0, self.size):
            return -1
        at, bits = 0, self._bits(value)
        for level, bit in enumerate(bits):
            at = self._move(level, bit, at)
        at += nth
        for level in range(len(bits) - 1, -1, -1):
            bit = bits[level]
            target, low, high = at - self.zeros[level] * bit, 0, self.size
            while low < high:  # the position whose rank among such bits is the target
                middle = (low + high) // 2
                ones = self._rank(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > target:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def ids(self) -> np.ndarray:
        """All ids in order."""
        kind = np.min_scalar_type((1 << len(self.planes)) - 1).type
        values = np.zeros(self.size, kind)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.size).view(bool)
            before = np.empty_like(values)
            before[~ones] = values[:self.zeros[level]]
            before[ones] = values[self.zeros[level]:] | kind(1 << len(self.planes) - 1 - level)
            values = before
        return values


def to_bytes(keys: list, lengths: list[int], ids: np.ndarray, partition: int, part: int) -> bytes:
    matrix = WaveletMatrix.build(ids)
    header = np.array((b"WVM1", partition, part, len(matrix.planes), len(ids), len(keys)), HEADER)
    known = np.array([key is not None for key in keys], np.uint8)
    return b"".join([header.tobytes(), np.array([key or 0 for key in keys], "<i8").tobytes(), known.tobytes(),
                     np.array(lengths, "<i8").tobytes(), *(plane.tobytes() for plane in matrix.planes)])


def from_bytes(data: bytes) -> tuple[np.void, list, np.ndarray, WaveletMatrix]:
    """(header, document keys, ids per document, matrix) of a shard file."""
    header = np.frombuffer(data, HEADER, 1)[0]
    docs, tokens, at = int(header["docs"]), int(header["tokens"]), HEADER.itemsize
    keys = np.frombuffer(data, "<i8", docs, at).tolist()
    known = np.frombuffer(data, np.uint8, docs, at + 8 * docs)
    lengths = np.frombuffer(data, "<i8", docs, at + 9 * docs)
    at, width = at + 17 * docs, (tokens + 7) // 8
    planes = [np.frombuffer(data, np.uint8, width, at + i * width) for i in range(int(header["planes"]))]
    return header, [key if ok else None for key, ok in zip(keys, known)], lengths, WaveletMatrix(tokens, planes)


class Encoder:
    """Token ids of texts, with each distinct word encoded once.

    The tokenizer never joins a character to a following blank or line break, so a text may be cut before those that
    follow a character.  A word is what lies between such cuts, without the blank it begins with; one that begins with a
    line break keeps it.  New words are encoded many at a time and told apart by their tokens' byte lengths."""

    def __init__(self, tokenizer_json: bytes, table_limit: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self.words, self.ids = DistinctTable(table_limit), GrowingRows(np.uint32)
        self.kept = table_limit * 3 // 4
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.width[number] = len(token)  # one character for each byte

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.uint32) for i in range(0, len(texts), TEXTS_AT_ONCE)  # results take far more memory than ids
                for found in self.tokenizer.encode_batch_fast(texts[i:i + TEXTS_AT_ONCE], add_special_tokens=False)]

    def _learn(self) -> None:
        fresh = [word if word[:1] == "\n" else " " + word for word in self.words.take_fresh()]
        if not fresh:
            return
        closing = (i for i, word in enumerate(fresh, 1) if word[-1].isspace())  # a blank after these would join them
        cuts = sorted({*range(0, len(fresh), WORDS_AT_ONCE), *closing, len(fresh)})
        ids = np.concatenate(self._encode(["".join(fresh[a:b]) for a, b in zip(cuts, cuts[1:])]))
        ends = np.cumsum(pc.binary_length(pa.array(fresh, pa.large_string())).to_numpy())
        self.ids.extend(ids, np.diff(np.searchsorted(np.cumsum(self.width[ids]), ends) + 1, prepend=0))

    @staticmethod
    def _cut(text: str) -> list[str]:
        if re.search(r"\s\s", text):
            return re.split(r"(?<=\S) (?!\n)|(?<=\S)(?=\n)", text)
        return text.replace("\n", " \n").split(" ")

    def __call__(self, texts: list) -> list[np.ndarray]:
        if self.words.trim_if_over(self.kept):
            self.ids.trim(self.kept)
        cut = [self._cut(t or "") for t in texts]
        numbers = [self.words.numbers(words[1:]) for words in cut]
        self._learn()
        return [np.concatenate([head, self.ids.gather(row)[0]])
                for head, row in zip(self._encode([words[0] for words in cut]), numbers)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: bytes) -> Encoder:
    """Kept from task to task by a Python worker, with the words it knows."""
    return Encoder(tokenizer_json)


def _shards(tokenizer_json: bytes, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, partition, part = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0

        def shard() -> pa.RecordBatch:
            data = to_bytes(keys, [len(i) for i in ids], np.concatenate(ids), partition, part)
            return pa.record_batch([pa.array([data], pa.binary())], ["shard"])

        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                keys += batch.column(0).slice(at, len(texts)).to_pylist()
                at += len(texts)
                new = [np.append(i, np.uint32(end_id)) for i in encode(texts.to_pylist())]
                ids += new
                size += sum(map(len, new))
                if size >= SHARD_TOKENS:
                    yield shard()
                    keys, ids, size, part = [], [], 0, part + 1
        if keys:
            yield shard()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_json: bytes, end_id: int = 0,
                      key: str = "doc_id", text: str = "text") -> None:
    """Writes the documents' ids in ascending order of ``key``, each followed by ``end_id``, as shards under ``path``.

    Null keys come first; rows with one key follow in the order of their texts; a null text is empty."""
    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    (ordered.mapInArrow(_shards(tokenizer_json, end_id), "shard binary").select(F.col("shard").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.frombuffer(data, HEADER, 1)[0] for data in batch.column(0).to_pylist() if data]
        yield pa.RecordBatch.from_pylist([{name: int(row[name]) for name in ("partition", "part", "tokens")} for row in rows],
                                         pa.schema([(name, pa.int64()) for name in ("partition", "part", "tokens")]))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in filter(None, (value.as_py() for value in batch.column(0))):
            header, keys, lengths, matrix = from_bytes(data)
            ends = np.cumsum(lengths)
            n = len(keys)
            flat = pa.py_buffer(matrix.ids().astype("<u4"))
            edges = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
            yield pa.record_batch(
                [pa.array([int(header["partition"])] * n), pa.array([int(header["part"])] * n), pa.array(keys, pa.int64()),
                 pa.array(ends - lengths), pa.Array.from_buffers(pa.binary(), n, [None, edges, flat])],
                ["partition", "part", "key", "offset", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, ids) per document: ``start`` counts the ids of all documents before it, and ``ids`` are
    little-endian unsigned 32-bit integers."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    heads = files.select(F.substring("content", 1, HEADER.itemsize))
    shards = heads.mapInArrow(_headers, "partition long, part long, tokens long")
    before = F.sum("tokens").over(Window.orderBy("partition", "part")) - F.col("tokens")  # one row per shard
    return (files.mapInArrow(_documents, "partition long, part long, key long, offset long, ids binary")
            .join(F.broadcast(shards.select("partition", "part", before.alias("before"))), ["partition", "part"])
            .select("key", (F.col("before") + F.col("offset")).alias("start"), "ids"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents' token ids and lists, as read back, where each begins, its length and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(read(spark, sf_dir, "documents"), path, tokenizer_bytes(TOKENIZER_FILE))
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
