"""Language identification by unigram piece models summed over all segmentations.

Each language has probabilities for the pieces of a fixed public vocabulary, fitted by expectation
maximisation.  A word's probability is the sum over all ways to cut it into pieces, computed by the forward
algorithm for many words at once; a text's evidence is the sum over its words.  Each task scores a distinct
word once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarml.llm.common import DistinctTable, per_text, read, split_remainder, tokenizer_bytes
from cellarml.llm.sentencepiece_codec import MARK, MODEL_FILE

UNDETERMINED = "und"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SMOOTHING = 0.1
LONGEST = 39  # characters of a word that are fitted together; more would leave the range of a double
LETTER = regex.compile(r"\p{L}")


def words_of(text: str) -> list[str]:
    return text.lower().split()


def _key(points: np.ndarray, key: np.ndarray) -> np.ndarray:
    return (key + points + np.uint64(1)) * MULTIPLIER ^ key >> np.uint64(29)


class Pieces:
    """Finds the pieces that end at each position of many words at once."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        keys = np.array([self._key_of(p) for p in pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.none = len(pieces)

    @staticmethod
    def _key_of(piece: str) -> np.uint64:
        key = np.zeros(1, np.uint64)
        for point in reversed(piece):
            key = _key(np.array([ord(point)], np.uint64), key)
        return key[0]

    def ending_at(self, points: np.ndarray, end: int) -> np.ndarray:
        """[word, n]: the piece made of the n+1 characters before ``end``, or ``none``."""
        key = np.zeros(len(points), np.uint64)
        keys = []
        for n in range(min(self.longest, end)):
            key = _key(points[:, end - 1 - n], key)
            keys.append(key)
        keys = np.stack(keys, axis=1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], self.none)


def word_blocks(words: list[str], rows: int = 4000):
    """(row numbers, code points) of words of equal length, markers included."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    points = np.frombuffer("".join(MARK + w for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for same in np.split(order, cuts):
        for i in range(0, len(same), rows):
            part = same[i:i + rows]
            yield part, points[starts[part][:, None] + np.arange(lengths[part[0]])].astype(np.uint64)


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: list[str]
    chances: np.ndarray  # [piece or none, language]
    unknown: np.ndarray  # [language]: of a character that is no piece

    def forward(self, finder: Pieces, points: np.ndarray, keep: list | None = None) -> np.ndarray:
        """log probability of each word in each language, over all segmentations."""
        total = np.zeros((len(points), len(self.languages)))
        reached = [np.ones_like(total)]  # the last positions' sums, divided by exp(total)
        for end in range(1, points.shape[1] + 1):
            ids = finder.ending_at(points, end)
            chance = self.chances[ids]
            chance[:, 0] += np.where(ids[:, :1] == finder.none, self.unknown, 0)
            recent = np.stack(reached[:-ids.shape[1] - 1:-1], axis=1)
            reached.append((recent * chance).sum(axis=1))
            if keep is not None:
                keep.append((ids, chance))
            elif end % 16 == 0:
                scale = np.maximum(np.max(reached[-finder.longest:], axis=0), 1e-300)
                reached = [r / scale for r in reached[-finder.longest:]]
                total += np.log(scale)
        if keep is not None:
            keep.append(reached)
        return total + np.log(np.maximum(reached[-1], 1e-300))

    def expected_counts(self, finder: Pieces, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations weighted by their probability."""
        used = np.zeros((len(self.pieces) + 1) * len(self.languages))
        tongue = np.arange(len(self.languages))
        for rows, points in word_blocks(words):
            kept: list = []
            self.forward(finder, points, kept)
            reached = kept.pop()
            after = [np.zeros_like(reached[0]) for _ in reached]
            after[-1] = counts[rows] / np.maximum(reached[-1], 1e-300)
            for end in range(len(reached) - 1, 0, -1):
                ids, chance = kept[end - 1]
                for n in range(ids.shape[1]):
                    flow = chance[:, n] * after[end]
                    after[end - 1 - n] += flow
                    slot = ids[:, n, None] * len(self.languages) + tongue
                    used += np.bincount(slot.ravel(), (flow * reached[end - 1 - n]).ravel(), len(used))
        return used.reshape(-1, len(self.languages))


def fit_pieces(words: list[str], counts: np.ndarray, languages: list[str], vocabulary: list[str],
               rounds: int = 3) -> LanguageModel:
    """Piece probabilities per language from word counts [word, language]."""
    longest = max(map(len, vocabulary), default=1)
    parts = {w[i:j] for w in (MARK + w for w in words) for i in range(len(w)) for j in range(i + 1, min(len(w), i + longest) + 1)}
    pieces = [p for p in vocabulary if p in parts] or [MARK]
    even = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
    even[-1] = 0
    model = LanguageModel(languages, pieces, even, np.full(len(languages), 1e-7))
    finder = Pieces(pieces)
    counts = counts / np.maximum(counts.sum(axis=0), 1) * counts.sum() / max(1, len(languages))
    cuts = [(i, w[j:j + LONGEST]) for i, w in enumerate(words) for j in range(0, len(w), LONGEST)]
    words, counts = [w for _, w in cuts], counts[[i for i, _ in cuts]]
    for _ in range(rounds if words else 0):
        used = model.expected_counts(finder, words, counts)[:-1] + SMOOTHING
        model.chances = np.concatenate([used / used.sum(axis=0), np.zeros((1, len(languages)))])
    return model


def fit_languages(docs: DataFrame, vocabulary: list[str], docs_per_language: int = 400,
                  words_per_language: int = 60_000, text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model of every language that ``lang`` names, from a bounded sample of labelled texts.

    The sample is up to ``docs_per_language`` whole texts of each language, in the order of a hash, and the
    ``words_per_language`` most frequent words of each; long words, as of languages written without blanks, count in
    parts.  Rows without text or language are left out."""
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("order"))
    keys = labelled.select("lang", "order").distinct()
    for parts in ([F.pmod("order", F.lit(256))], []):  # first within parts, so that a common language is no single task
        keys = (keys.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *parts).orderBy("order")))
                .where(F.col("rank") <= docs_per_language).drop("rank"))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"(\S{{1,{LONGEST}}})"), 1))
    often = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    rows = (labelled.join(F.broadcast(keys), ["lang", "order"], "left_semi").dropDuplicates(["lang", "order"])
            .select("lang", words.alias("word")).groupBy("lang", "word").count()
            .withColumn("rank", F.row_number().over(often)).where(F.col("rank") <= words_per_language)
            .select("lang", "word", "count").orderBy("word", "lang").toPandas())
    languages = sorted(rows["lang"].unique())
    table = rows.pivot(index="word", columns="lang", values="count").fillna(0)[languages]
    return fit_pieces(table.index.tolist(), table.to_numpy(float), languages, vocabulary)


class Identifier:
    """Languages of batches of texts; one per task."""

    def __init__(self, model: LanguageModel, evidence: int = 20):
        self.model, self.evidence = model, evidence
        self.finder = Pieces(model.pieces)
        self.words = DistinctTable()
        self.scores = np.zeros((0, len(model.languages)), np.float32)

    def __call__(self, texts: list) -> pa.Array:
        if self.words.reset_if_over():
            self.scores = self.scores[:0]
        rows = [self.words.numbers(words_of(t)) if t and self.model.languages and LETTER.search(t) else None
                for t in texts]
        fresh = self.words.take_fresh()
        if fresh:
            scores = np.empty((len(fresh), len(self.model.languages)), np.float32)
            for at, points in word_blocks(fresh):
                scores[at] = self.model.forward(self.finder, points)
            self.scores = np.concatenate([self.scores, scores])
        names, chances = [], []
        for row in rows:
            if row is None:
                names.append(UNDETERMINED)
                chances.append(0.0)
                continue
            logs = self.scores[row].mean(axis=0, dtype=float) * min(len(row), self.evidence)
            best = int(np.argmax(logs))
            names.append(self.model.languages[best])
            chances.append(float(1 / np.exp(logs - logs[best]).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(chances, pa.float64())],
                                          ["lang", "score"])


def identified(text: Column | str, model: LanguageModel) -> Column:
    """struct(lang, score) of a text column: the likeliest language and its share of the evidence.

    Texts that are null or have no letter are ``und`` with score 0, as is every text if no language was
    learned.  The evidence of a long text counts as that of twenty average words, so scores stay graded."""
    return per_text(lambda: Identifier(model), "struct<lang:string,score:double>")(text)


def public_pieces(model_proto: bytes) -> list[str]:
    """The vocabulary's pieces that stand for text (no control or byte pieces)."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    return [sp.id_to_piece(i) for i in range(sp.get_piece_size())
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]


def learned_languages(docs: DataFrame, key: str = "doc_id") -> LanguageModel:
    """The model learned from the documents that are not held out."""
    return fit_languages(docs.where(split_remainder(key, 4) != 2), public_pieces(tokenizer_bytes(MODEL_FILE)))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the predicted language with its score, and whether the document was held out of learning."""
    docs = read(spark, sf_dir, "documents")
    found = identified(F.col("text"), learned_languages(docs))
    return (docs.select("doc_id", (split_remainder("doc_id", 4) == 2).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
