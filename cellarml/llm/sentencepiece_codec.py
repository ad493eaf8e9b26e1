"""SentencePiece encoding and decoding through a table of distinct marked words.

The vocabulary's pieces never cross from a character to a following whitespace marker, so the library's
segmentation of a text is the segmentation of its marked words (the markers before a word, and the word)
one after the other.  Each task segments and decodes a distinct marked word once with the library and joins
ids and text back by position.  Nothing is shuffled and memory is bounded by the table's limit.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.llm.common import DistinctTable, GrowingRows, free_name, per_text, read, tokenizer_bytes

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
ENCODED = "struct<ids:array<int>,decoded:string>"


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker (which the library adds by itself)."""
    text = text.replace(MARK, " ")
    if not text:
        return []
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [word[1:] for word in re.findall(r" +[^ ]*", " " + text)]


def crossing_pieces(model) -> list[str]:
    """Pieces that would join a character to a following marker; the table needs that there are none."""
    return [p for p in map(model.id_to_piece, range(model.get_piece_size())) if re.search(f"[^{MARK}]{MARK}", p)]


class Codec:
    """Encodes and decodes batches of texts; one per task."""

    def __init__(self, model_proto: bytes, table_limit: int = 400_000):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.words = DistinctTable(table_limit)
        self.ids = GrowingRows(np.int32)
        self.texts: list[str] = []

    def _learn(self) -> None:
        fresh = self.words.take_fresh()
        if fresh:
            ids = self.model.encode(fresh, num_threads=1)
            if "" in fresh:  # a lone marker at the end of a text, which the library drops from an empty text
                ids[fresh.index("")] = [self.model.piece_to_id(MARK)]
            self.texts += self.model.decode(ids, num_threads=1)
            self.ids.extend(np.fromiter((i for row in ids for i in row), np.int32),
                            np.fromiter(map(len, ids), np.int64, len(ids)))

    def __call__(self, texts: list) -> pa.Array:
        if self.words.reset_if_over():
            self.ids.clear()
            self.texts = []
        rows = [self.words.numbers(marked_words(text or "")) for text in texts]
        self._learn()
        end = self.model.eos_id()
        ids, lengths = self.ids.gather(np.concatenate([*rows, np.zeros(0, np.int64)]))
        word_ends = np.concatenate([[0], np.cumsum(lengths)])
        text_ends = word_ends[np.cumsum([0, *map(len, rows)])]
        flat = np.insert(ids, text_ends[1:], end)
        offsets = (text_ends + np.arange(len(text_ends))).astype(np.int32)
        decoded = [" ".join(map(self.texts.__getitem__, row)) for row in rows]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int32))), pa.array(decoded, pa.string())],
            ["ids", "decoded"])


def encoded(text: Column | str, model_proto: bytes) -> Column:
    """struct(ids, decoded) of a text column: the library's ids and one end id, and those ids decoded.

    A null text counts as empty: only the end id, decoded to an empty text."""
    return per_text(lambda: Codec(model_proto), ENCODED)(text)


def encode_documents(docs: DataFrame, model_proto: bytes, text: str = "text") -> DataFrame:
    """``docs`` without its text column, plus ``ids`` and ``decoded``, which replace columns of those names.

    One row per input row, repeated rows and null keys included; an empty table gives an empty table."""
    both = free_name(docs, "encoded")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {text.lower(), "ids", "decoded"}]
    return (docs.withColumn(both, encoded(F.col(text), model_proto))
            .select(*kept, F.col(f"{both}.ids").alias("ids"), F.col(f"{both}.decoded").alias("decoded")))


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the text they decode to."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, tokenizer_bytes(MODEL_FILE)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
