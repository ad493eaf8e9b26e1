"""Quality classifier: a generalised additive model with pairwise interactions.

Shallow trees are boosted on one feature at a time, in turn, with a small step; added up per feature they are
a table over its bins.  The pairs of features that explain most of what is left get tables of their own.  A
score is a sum of looked-up values, so each feature's share of it can be read off.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.llm.common import per_text, read, split_remainder

FEATURES = ("words", "word_length", "upper", "digits", "non_ascii", "stops", "symbols", "bars", "exclamations",
            "other_marks", "distinct_words", "repeated_neighbours", "distinct_lines", "line_length")
BYTES = np.zeros((256, 8))
for _column, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", bytes(range(128, 256)), b".,", b"#$%&*",
                                  b"|", b"!", b"\"'()+-/:;<=>?@[\\]^_`{}~")):
    BYTES[list(_bytes), _column] = 1


def text_features(text: str | None) -> np.ndarray:
    """The features of one whole text; all zero for a null or empty one."""
    data = (text or "").encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line]
    if not words:
        return np.zeros(len(FEATURES))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ BYTES / len(data)
    return np.array([np.log(len(words)), len(data) / len(words), *shares, len(set(words)) / len(words) ** 0.9,
                     sum(map(eq, words, words[1:])) / len(words), len(set(lines)) / len(lines),
                     np.log(len(data) / len(lines))])


def features(text: Column | str) -> Column:
    """The text's features as an array of doubles."""
    return per_text(lambda: lambda texts: pa.array([text_features(t).tolist() for t in texts],
                                                   pa.list_(pa.float64())), "array<double>")(text)


@dataclass
class AdditiveModel:
    """Tables over feature bins; ``score`` is the chance of label 1."""

    cuts: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cut, x[:, i], "right") for i, cut in enumerate(self.cuts)], axis=1)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(self.bins(x)))) if len(x) else np.zeros(0)


def best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The cut of a row of bins that gains most, from sums of gradients and weights: (gain, first bin right of it)."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    all_g, all_h = g.sum(), h.sum()
    gain = left_g ** 2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g ** 2 / (all_h + 1)
    at = int(np.argmax(gain)) if len(gain) else -1
    return (float(gain[at]), at + 1) if at >= 0 else (0.0, 0)


def shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree's value in each bin."""
    gain, at = best_cut(g, h) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.concatenate([shallow_tree(g[:at], h[:at], depth - 1), shallow_tree(g[at:], h[at:], depth - 1)])


def pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The tree that cuts two features once each and gains most: (gain, values)."""
    def quarters(x: np.ndarray) -> np.ndarray:
        """Sums over the four quarters that each pair of cuts makes."""
        corner = x.cumsum(axis=0).cumsum(axis=1)
        up, left = corner[-1:], corner[:, -1:]
        return np.stack([corner, left - corner, up - corner, corner[-1, -1] - up - left + corner])

    all_g, all_h = quarters(g), quarters(h) + 1
    gains = (all_g ** 2 / all_h).sum(axis=0)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    low_low, low_high, high_low, high_high = all_g[:, i, j] / all_h[:, i, j]
    values = np.where(np.arange(len(g))[:, None] <= i, np.where(np.arange(g.shape[1]) <= j, low_low, low_high),
                      np.where(np.arange(g.shape[1]) <= j, high_low, high_high))
    return float(gains[i, j] - g.sum() ** 2 / (h.sum() + 1)), values


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 200, step: float = 0.1, bins: int = 32,
                 interactions: int = 4) -> AdditiveModel:
    """Boosts the tables on labelled rows.  Without rows every score is 0.5; labels of one kind are handled too."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for column in x.T]
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [np.zeros(len(c) + 1) for c in cuts])
    if not len(x):
        return model
    binned = model.bins(x)
    total = model.margin(binned)

    def sums(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(codes, y - chance, size), np.bincount(codes, chance * (1 - chance), size)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            change = step * shallow_tree(*sums(binned[:, i], len(table)))
            table += change
            total += change[binned[:, i]]
    shapes = [len(t) for t in model.tables]
    codes = {(i, j): binned[:, i] * shapes[j] + binned[:, j] for i, j in combinations(range(len(shapes)), 2)}

    def tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        shape = shapes[pair[0]], shapes[pair[1]]
        g, h = sums(codes[pair], shape[0] * shape[1])
        return pair_tree(g.reshape(shape), h.reshape(shape))

    chosen = sorted(codes, key=lambda pair: -tree(pair)[0])[:interactions]
    model.pairs = {pair: np.zeros((shapes[pair[0]], shapes[pair[1]])) for pair in chosen}
    for _ in range(rounds // 4):
        for pair, table in model.pairs.items():
            change = step * tree(pair)[1]
            table += change
            total += change.ravel()[codes[pair]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, key: str = "doc_id", text: str = "text",
                label: str = "quality") -> AdditiveModel:
    """A model of ``label`` from up to ``max_rows`` labelled documents, taken in the order of a hash of the key.

    Keys with contradicting labels are left out, and repeated rows of a key count once."""
    marked = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key)
              .agg(F.min(label).alias("low"), F.max(label).alias("high")).where("low = high")
              .select(F.col(key).alias("key"), F.col("low").alias("label")))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    chosen = (texts.select("key").join(marked, "key").distinct().orderBy(F.xxhash64("key"), "key").limit(max_rows))
    rows = (texts.join(F.broadcast(chosen), "key").dropDuplicates(["key"])
            .select("key", "label", features("text").alias("x")).toPandas().sort_values("key"))
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_additive(x, rows["label"].to_numpy(float))


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """The chance (0 to 1) that a text is of good quality; null and empty texts are scored like any other."""
    return per_text(lambda: lambda texts: pa.array(
        model.score(np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES)))), "double")(text)


def learned_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> AdditiveModel:
    """The model learned from the labelled documents that are not held out."""
    return fit_quality(docs.where(split_remainder(key, 4) != 2), labels, key=key)


ACCEPTED = 0.7


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: chance of good quality, the decision, and whether it was held out of learning."""
    docs = read(spark, sf_dir, "documents")
    model = learned_quality(docs, read(spark, sf_dir, "labels"))
    return (docs.select("doc_id", (split_remainder("doc_id", 4) == 2).alias("held_out"),
                        quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))
