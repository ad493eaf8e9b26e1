"""From raw documents to training token ids, stage by stage.

Each stage takes what the one before kept, and is written before the next begins, so a lost executor costs at
most part of one stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.llm.common import free_name, read, settled, tokenizer_bytes
from cellarml.llm.decontamination import without_leaks
from cellarml.llm.language import UNDETERMINED, identified, learned_languages
from cellarml.llm.quality import ACCEPTED, learned_quality, quality_score
from cellarml.llm.sentencepiece_codec import MODEL_FILE, encode_documents
from cellarml.llm.simhash import drop_near_duplicates


def _where(docs: DataFrame, value, test) -> DataFrame:
    """The rows whose ``value`` passes ``test``, with their own columns only."""
    name = free_name(docs, "judged")
    return docs.withColumn(name, value).where(test(F.col(name))).select(*[f"`{c}`" for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told: no text, or no letter in it.  Without a document whose language
    is known there is nothing to learn from, and all stay."""
    model = learned_languages(docs)
    return _where(docs, identified("text", model), lambda found: found["lang"] != UNDETERMINED) if model.languages else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects.  Without labels that tell documents apart, all stay."""
    model = learned_quality(docs, read(spark, sf_dir, "labels"))
    if not any(table.any() for table in model.tables):
        return docs
    return _where(docs, quality_score("text", model), lambda score: score >= ACCEPTED)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without_leaks(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces texts by their SentencePiece ids and the text that these decode to."""
    return encode_documents(docs, tokenizer_bytes(MODEL_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
