"""Keyed, repeatable train/holdout split.

``randomSplit`` depends on partitioning; the keyed form hashes the key with
the seed, so a sample lands on the same side on every run and layout.  The
bucket is the first 8 hex digits of md5('<seed>:<key>') modulo 10000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarml.schema import SPLIT_SEED, TRAIN_FRACTION


def split_bucket(key: Column, seed: int = SPLIT_SEED) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 10000


def is_train(key: Column, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION) -> Column:
    return split_bucket(key, seed) < F.lit(int(round(fraction * 10000)))


def split_side(key: Column, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION) -> Column:
    return F.when(is_train(key, seed, fraction), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(samples: DataFrame, key: str = "sample_id", seed: int = SPLIT_SEED,
                     fraction: float = TRAIN_FRACTION) -> DataFrame:
    """One row per distinct key with its side, 'train' or 'test'."""
    return samples.select(key).distinct().select(key, split_side(F.col(key), seed, fraction).alias("side"))
