"""Language-model scores of whole texts: a word-frequency baseline and a causal self-attention model.

Word counts cover all training texts.  Documents are dealt into blocks; a block sends each of its distinct words
once, gets back the word's count in all blocks, and is then scored by itself, so no task needs the whole word
list and a frequent word is a single row per block.

The attention model predicts subword ids, and an id that opens a word is another one than the same id within a word.
Frequent ids are classes of their own and the others share a class with those that keep the same company; the model
gives the class from what came before, and corpus counts give the id within its class.  Long texts are scored in
overlapping windows, each id once.  A word is either spelled, id by id, up to where the next word opens, or taken whole
from the training corpus: the model gives the classes of its first ids in their context, and word counts choose among
the words with such classes.  Its probability weighs both ways by how often new words occur, so that the probabilities
of all texts add up to no more than one.

What the model knows of ids and classes is counted over all training texts.  Its weights start from the counts of
classes that follow each other and are then trained on all windows of all these texts, in parts of bounded size whose
weights are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarml.llm.common import DistinctTable, GrowingRows, read, settled, split_remainder, text_slices, tokenizer_bytes
from cellarml.llm.sentencepiece_codec import MODEL_FILE

END = b" "  # no word holds a blank
BLOCK_BYTES = 16 << 20
WINDOW, OVERLAP, WIDTH, CLASSES = 32, 8, 16, 64
LEADING = 3  # ids of a word whose classes choose among whole words
OWN = CLASSES // 2  # frequent ids with a class of their own
NEAR = 256  # ids of a text that count as near each other
PART_WINDOWS = 20_000  # trained on by one task


def words_of(text: str | None) -> list[bytes]:
    """Runs of non-blank characters, with A-Z lower-cased."""
    return (text or "").encode().lower().split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, word, count in training texts) once per block and word."""
    block, counts = None, Counter()

    def rows() -> Iterator[pa.RecordBatch]:
        items = list(counts.items())
        for i in range(0, len(items), 100_000):
            words, numbers = zip(*items[i:i + 100_000])
            yield pa.record_batch([pa.array([block] * len(words), pa.int64()), pa.array(words, pa.binary()),
                                   pa.array(numbers, pa.int64())], ["block", "word", "n"])

    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(1)):
            for now, text, training in zip(batch.column(0).slice(at, len(texts)).to_pylist(), texts.to_pylist(),
                                           batch.column(2).slice(at, len(texts)).to_pylist()):
                if now != block:
                    yield from rows()
                    block, counts = now, Counter()
                words = words_of(text)
                words.append(END)
                if training:
                    counts.update(words)
                else:
                    for word in words:
                        counts.setdefault(word, 0)
            at += len(texts)
    yield from rows()


class Subwords:
    """Subword ids of lower-cased words and of the text's end, each distinct word segmented once.

    Ids that go on with a word are raised by ``opening``, the number of ids that can open one."""

    def __init__(self, model_proto: bytes, limit: int = 400_000):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.opening = self.model.get_piece_size()
        self.words, self.ids = DistinctTable(limit), GrowingRows(np.int32)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        numbers = self.words.numbers(words)
        self.learn()
        return numbers

    def learn(self) -> None:
        """Segments the words numbered since the last call, all at once."""
        fresh = self.words.take_fresh()
        if fresh:
            ids = self.model.encode([w.decode() for w in fresh], num_threads=1)
            ids = [[self.model.eos_id()] if word == END else row for word, row in zip(fresh, ids)]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for row in ids for i in row), np.int32) + np.int32(self.opening)
            flat[np.cumsum(lengths) - lengths] -= self.opening
            self.ids.extend(flat, lengths)

    def of_texts(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts and their ends, one text after the other, and each text's number of ids."""
        rows = [self.words.numbers(words_of(t) + [END]) for t in texts]
        self.learn()
        ids, lengths = self.ids.gather(np.concatenate(rows))
        return ids, np.diff(np.cumsum(lengths)[np.cumsum(list(map(len, rows))) - 1], prepend=0)

    def clear_if_over(self) -> bool:
        if self.words.reset_if_over():
            self.ids.clear()
            return True
        return False


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    x /= x.sum(axis=-1, keepdims=True)
    return x


@dataclass
class AttentionModel:
    """One causal attention layer over class ids; class ``CLASSES`` stands before a text's first id."""

    class_of: np.ndarray  # of each subword id
    within: np.ndarray  # log probability of each id within its class
    weights: dict[str, np.ndarray]
    opens: np.ndarray | None = None  # whether a class holds ids that open a word; all do if None

    @staticmethod
    def fresh_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
        shapes = {"embed": (CLASSES + 1, WIDTH), "place": (WINDOW, WIDTH), "ask": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
                  "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "follow": (CLASSES + 1, CLASSES)}
        return {name: (rng.normal(size=shape) * (0 if name == "follow" else 0.3 if name == "embed" else WIDTH ** -0.5))
                .astype(np.float32) for name, shape in shapes.items()}

    def forward(self, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """Class scores [row, place, class] of the ids that come after ``before`` [row, place]."""
        w, size = self.weights, before.shape[1]
        x = w["embed"][before] + w["place"][:size]
        ask, key, value = x @ w["ask"], x @ w["key"], x @ w["value"]
        weight = ask @ key.transpose(0, 2, 1) * np.float32(WIDTH ** -0.5)
        weight += np.triu(np.full((size, size), -1e9, np.float32), 1)
        weight = softmax(weight)
        mixed = x + weight @ value
        return mixed @ w["out"] + w["follow"][before], x, ask, key, value, weight, mixed

    def gradients(self, before: np.ndarray, classes: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        w, scale = self.weights, np.float32(WIDTH ** -0.5)
        scores, x, ask, key, value, weight, mixed = self.forward(before)
        chance = softmax(scores)
        rows, places = np.indices(classes.shape)
        loss = float(-np.log(chance[rows, places, classes] + 1e-30).mean())
        chance[rows, places, classes] -= 1
        d = chance / np.float32(classes.size)
        flat = lambda a: a.reshape(-1, a.shape[-1])
        g = {"out": flat(mixed).T @ flat(d), "follow": np.zeros_like(w["follow"]), "embed": np.zeros_like(w["embed"])}
        np.add.at(g["follow"], before.ravel(), flat(d))
        d_mixed = d @ w["out"].T
        d_value = weight.transpose(0, 2, 1) @ d_mixed
        d_weight = d_mixed @ value.transpose(0, 2, 1)
        d_weight = weight * (d_weight - (d_weight * weight).sum(axis=-1, keepdims=True)) * scale
        d_ask, d_key = d_weight @ key, d_weight.transpose(0, 2, 1) @ ask
        for name, part in (("ask", d_ask), ("key", d_key), ("value", d_value)):
            g[name] = flat(x).T @ flat(part)
        d_x = d_mixed + d_ask @ w["ask"].T + d_key @ w["key"].T + d_value @ w["value"].T
        np.add.at(g["embed"], before.ravel(), flat(d_x))
        g["place"] = np.zeros_like(w["place"])
        g["place"][:before.shape[1]] = d_x.sum(axis=0)
        return loss, g

    def tables(self, size: int) -> tuple[np.ndarray, ...]:
        """What scoring looks up: all that depends on one class or on one place only."""
        w, scale = self.weights, np.float32(WIDTH ** -0.5)
        by_class = [w["embed"] @ w[name] for name in ("ask", "key", "value")]
        by_place = [w["place"][:size] @ w[name] for name in ("ask", "key", "value", "out")]
        return (by_class[0] * scale, *by_class[1:], w["follow"] + w["embed"] @ w["out"],
                by_place[0] * scale, *by_place[1:])

    def class_scores(self, before: np.ndarray, tables: tuple[np.ndarray, ...]) -> np.ndarray:
        """``forward`` for scoring; small batches stay in the processor's cache."""
        ask, key, value, follow, ask_at, key_at, value_at, out_at = tables
        keys = np.ascontiguousarray((key.take(before, axis=0) + key_at).transpose(0, 2, 1))
        weight = (ask.take(before, axis=0) + ask_at) @ keys
        np.exp(np.minimum(weight, 60, out=weight), out=weight)
        weight *= np.tri(before.shape[1], dtype=np.float32)
        mixed = weight @ (value.take(before, axis=0) + value_at)
        mixed /= (weight @ np.ones(before.shape[1], np.float32))[..., None]
        scores = mixed @ self.weights["out"]
        scores += follow.take(before, axis=0)
        scores += out_at
        return scores

    def log_chances(self, ids: np.ndarray, ends: np.ndarray, rows: int = 48) -> np.ndarray:
        """Natural log of each id's probability; ``ids`` holds texts end to end, up to ``ends``."""
        return self.log_class_chances(ids, ends, rows)[0] + self.within[ids]

    def log_class_chances(self, ids: np.ndarray, ends: np.ndarray, rows: int = 48) -> tuple[np.ndarray, np.ndarray]:
        """Natural logs of the probability of each id's class, and of any class that opens a word in its place."""
        classes = self.class_of[ids]
        before = np.concatenate([[CLASSES], classes[:-1]])
        starts = ends - np.diff(ends, prepend=0)
        before[starts] = CLASSES
        step = WINDOW - OVERLAP
        counts = np.maximum(1, -(-(ends - starts - OVERLAP) // step))  # windows of each text
        first = np.repeat(starts, counts) + step * (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
        stop, skip = np.repeat(ends, counts), np.where(first > np.repeat(starts, counts), OVERLAP, 0)
        logs, opening = np.zeros(len(ids)), np.zeros(len(ids))
        sums = np.ones((CLASSES, 2), np.float32)
        if self.opens is not None:
            sums[:, 1] = self.opens
        places, tables = np.arange(WINDOW), self.tables(WINDOW)
        for i in range(0, len(first), rows):
            at = first[i:i + rows, None] + places
            scored = (at < stop[i:i + rows, None]) & (places >= skip[i:i + rows, None])
            at = np.minimum(at, len(ids) - 1)
            scores = self.class_scores(before[at], tables)
            chosen = np.take_along_axis(scores, classes[at][..., None], axis=2)[..., 0]
            np.exp(scores, out=scores)
            total = np.log(scores @ sums + np.float32(1e-30))
            logs[at[scored]] = (chosen - total[..., 0])[scored]
            opening[at[scored]] = (total[..., 1] - total[..., 0])[scored]
        return logs, opening


def own_classes(counts: np.ndarray) -> np.ndarray:
    """A class for each of the most frequent ids, ``OWN`` for the others."""
    class_of = np.full(len(counts), OWN)
    class_of[np.argsort(-counts, kind="stable")[:OWN]] = np.arange(min(OWN, len(counts)))
    return class_of


def company(ids: np.ndarray, lengths: np.ndarray, own_of: np.ndarray) -> np.ndarray:
    """[frequent id's class, id]: how often the two are near each other in texts of such lengths, laid end to end."""
    parts = -(-lengths // NEAR)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    part = np.repeat(np.cumsum(parts) - parts, lengths) + place // NEAR
    beside = np.bincount(own_of[ids] * parts.sum() + part, minlength=(OWN + 1) * parts.sum()).reshape(OWN + 1, -1)
    return np.stack([np.bincount(ids, row[part], len(own_of)) for row in beside[:OWN]])


def id_classes(near: np.ndarray, counts: np.ndarray, opening: int, rounds: int = 10) -> np.ndarray:
    """The class of each id: the most frequent have their own, the others are grouped by their ``company``.

    No class holds both ids below ``opening``, which open words, and others.  Those without company share the last
    class but one and the last."""
    own, near = OWN, near.T.copy()
    order = np.argsort(-counts, kind="stable")
    class_of = np.where(np.arange(len(counts)) < opening, CLASSES - 2, CLASSES - 1)
    class_of[order[:own]] = np.arange(min(own, len(counts)))
    near[order[:own]] = 0
    rest = order[near[order].any(axis=1)]
    if not len(rest):
        return class_of
    company = np.sqrt(near[rest] / near[rest].sum(axis=1, keepdims=True))
    company = np.column_stack([company, 2.0 * (rest >= opening)])  # farther apart than any two of a kind
    weight = counts[rest] + 0.5
    centres, far = company[:1], np.full(len(rest), np.inf)
    while len(centres) < CLASSES - own - 2:
        far = np.minimum(far, ((company - centres[-1]) ** 2).sum(axis=1))
        centres = np.concatenate([centres, company[[np.argmax(far * np.sqrt(weight))]]])
    for _ in range(rounds):
        group = np.argmax(company @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
        for i in np.unique(group):
            centres[i] = np.average(company[group == i], axis=0, weights=weight[group == i])
    class_of[rest] = own + group
    return class_of


def untrained(class_of: np.ndarray, counts: np.ndarray, opening: int, follows: np.ndarray, seed: int = 0) -> AttentionModel:
    """A model that knows how often classes follow each other (``follows``, [before, class]) and no wider context."""
    smoothed = counts + 0.5
    within = np.log(smoothed / np.bincount(class_of, smoothed, CLASSES)[class_of])
    weights = AttentionModel.fresh_weights(np.random.default_rng(seed))
    usual = (follows.sum(axis=0) + 0.5) / (follows.sum() + 0.5 * CLASSES)
    weights["follow"] = np.log((follows + 5 * usual) / (follows.sum(axis=1, keepdims=True) + 5)).astype(np.float32)
    weights["out"][:] = 0
    return AttentionModel(class_of, within.astype(np.float32), weights, np.isin(np.arange(CLASSES), class_of[:opening]))


def class_runs(ids: np.ndarray, lengths: np.ndarray, class_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often classes follow each other in texts laid end to end, and the texts' windows.

    A window's row has the classes before its ids, then their own; at its end a text starts over."""
    starts, classes = np.cumsum(lengths) - lengths, class_of[ids]
    before = np.concatenate([[CLASSES], classes[:-1]])
    before[starts] = CLASSES
    follows = np.bincount(before * CLASSES + classes, minlength=(CLASSES + 1) * CLASSES)
    counts = -(-lengths // WINDOW)
    text = np.repeat(np.arange(len(lengths)), counts)[:, None]
    number = (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))[:, None]
    at = starts[text] + (number * WINDOW + np.arange(WINDOW)) % lengths[text]
    return follows.reshape(-1, CLASSES), np.concatenate([before[at], classes[at]], axis=1).astype(np.uint8)


def trained(weights: dict[str, np.ndarray], windows: np.ndarray, steps: int, done: float = 0.0, until: float = 1.0,
            batch: int = 48, rate: float = 0.01, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights after more training on windows from ``class_runs``; the rate falls from ``done`` 0 to 1.

    Every window is used; it takes more than ``steps`` steps if there are too many, and uses them again if too few."""
    rng, model = np.random.default_rng(seed), AttentionModel(None, None, {k: v.copy() for k, v in weights.items()})
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    steps = max(steps, -(-len(windows) // batch))
    order = np.concatenate([rng.permutation(len(windows)) for _ in range(-(-steps * batch // len(windows)))])
    for step in range(1, steps + 1):  # Adam
        rows = windows[order[(step - 1) * batch:step * batch]].astype(np.int64)
        _, gradient = model.gradients(rows[:, :WINDOW], rows[:, WINDOW:])
        now = rate * (1 - 0.9 * (done + (until - done) * step / steps))
        for name, g in gradient.items():
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.01 * (g * g - square[name])
            model.weights[name] -= np.float32(now * (0.1 if name == "follow" else 1)) * (mean[name] / (1 - 0.9 ** step)) / (
                np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    return model.weights


def _company(model_proto: bytes, own_of: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, near = Subwords(model_proto), np.zeros((OWN, len(own_of)))
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                subwords.clear_if_over()
                near += company(*subwords.of_texts(texts.to_pylist()), own_of)
        used = np.flatnonzero(near.any(axis=0))
        yield pa.record_batch([pa.array(used), *map(pa.array, near[:, used].astype(np.int64))],
                              ["id", *(f"n{i}" for i in range(OWN))])

    return run


def _class_runs(model_proto: bytes, class_of: np.ndarray):
    """(before * CLASSES + class, count, null) for classes that follow each other, and (null, null, window)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, follows = Subwords(model_proto), np.zeros((CLASSES + 1, CLASSES), np.int64)
        names = ["code", "n", "window"]
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                subwords.clear_if_over()
                more, windows = class_runs(*subwords.of_texts(texts.to_pylist()), class_of)
                follows += more
                windows = sorted({w.tobytes() for w in windows})
                none = pa.nulls(len(windows), pa.int64())
                yield pa.record_batch([none, none, pa.array(windows, pa.binary())], names)
        used = np.flatnonzero(follows)
        yield pa.record_batch([pa.array(used), pa.array(follows.ravel()[used]), pa.nulls(len(used), pa.binary())], names)

    return run


def _packed(key: tuple, rows: pa.Table) -> pa.Table:
    """A part's distinct windows as one row."""
    return pa.table({"windows": pa.array([sorted(set(rows["window"].to_pylist()))], pa.list_(pa.binary()))})


def _trained(weights: dict[str, np.ndarray], steps: int, done: float, until: float):
    """(place among all weights, its value times 2^32) after training on one part's windows, from the share ``done``
    of them to the share ``until``."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        windows = np.frombuffer(b"".join(sorted(rows["window"].to_pylist())), np.uint8).reshape(-1, 2 * WINDOW)
        order, size = np.random.default_rng(0).permutation(len(windows)), len(windows)
        own = order[int(done * size):int(until * size)]
        after = trained(weights, windows[own if len(own) else order], steps, done, until, seed=int(done * 100))
        flat = np.concatenate([after[name].ravel() for name in weights]).astype(float)
        return pa.table({"at": np.arange(len(flat)), "value": np.rint(flat * 2 ** 32).astype(np.int64)})

    return run


def _each_part(train):
    """``train`` for every row made by ``_packed``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.column(0)):
            yield from train((), pa.table({"window": part.values})).to_batches()

    return run


def fit_attention(texts: DataFrame, counts: np.ndarray, model_proto: bytes, steps: int = 400, rounds: int = 2) -> AttentionModel:
    """The model of all ``texts`` (one column); ``counts`` are their subword ids' counts.

    Each part of the windows takes ``steps`` steps or more, and after each of the ``rounds``, which divide its windows
    among them, the parts' weights are averaged.  Windows are shuffled once: each part is kept as one row."""
    opening, names = len(counts) // 2, [f"n{i}" for i in range(OWN)]
    found = (texts.mapInArrow(_company(model_proto, own_classes(counts)), ", ".join(f"{c} long" for c in ["id", *names]))
             .groupBy("id").agg(*(F.sum(c).alias(c) for c in names)).toArrow())  # a row per subword of the vocabulary
    near = np.zeros((OWN, len(counts)))
    near[:, found["id"].to_numpy()] = [found[c].to_numpy() for c in names]
    class_of = id_classes(near, counts, opening)
    runs = settled(texts.mapInArrow(_class_runs(model_proto, class_of), "code long, n long, window binary"), "class-runs", "zstd")
    pairs = runs.where("code is not null").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    follows = np.zeros((CLASSES + 1) * CLASSES)
    follows[pairs["code"].to_numpy()] = pairs["n"].to_numpy()
    model = untrained(class_of, counts, opening, follows.reshape(-1, CLASSES))
    windows = runs.where("window is not null").select("window", F.xxhash64("window").alias("hash"))
    parts = windows.agg(F.count_distinct("hash")).first()[0] // PART_WINDOWS + 1
    dealt = windows.select("window", F.pmod("hash", F.lit(parts)).alias("part")).repartition(parts // 8 + 1, "part")
    packed = settled(dealt.groupBy("part").applyInArrow(_packed, "windows array<binary>"), "windows", "zstd")
    for i in range(rounds):
        train = _trained(model.weights, steps // rounds, i / rounds, (i + 1) / rounds)
        after = (packed.mapInArrow(_each_part(train), "at long, value long")
                 .groupBy("at").agg((F.sum("value") / F.count("value")).alias("value")).orderBy("at").toArrow())
        if len(after):
            flat, sizes = after["value"].to_numpy() / 2 ** 32, [w.size for w in model.weights.values()]
            model.weights = {name: part.reshape(w.shape).astype(np.float32) for (name, w), part in
                             zip(model.weights.items(), np.split(flat, np.cumsum(sizes)[:-1]))}
    return model


def _subword_counts(model_proto: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, total = Subwords(model_proto), 0
        for batch in batches:
            subwords.clear_if_over()
            rows = subwords.numbers(batch.column(0).to_pylist())
            ids, lengths = subwords.ids.gather(rows)
            total = total + np.bincount(ids, np.repeat(batch.column(1).to_numpy(), lengths), 2 * subwords.opening)
        if np.ndim(total):
            used = np.flatnonzero(total)
            yield pa.record_batch([pa.array(used), pa.array(total[used].astype(np.int64))], ["id", "n"])

    return run


def leading_classes(classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A number for the classes of each word's first ids; ``classes`` holds the words end to end."""
    starts, code = np.cumsum(lengths) - lengths, np.zeros(len(lengths), np.int64)
    for i in range(LEADING):
        code = code * (CLASSES + 1) + np.where(lengths > i, classes[np.minimum(starts + i, len(classes) - 1)], CLASSES)
    return code


def _words_by_classes(model_proto: bytes, class_of: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, total = Subwords(model_proto), np.zeros((CLASSES + 1) ** LEADING, np.int64)
        for batch in batches:
            subwords.clear_if_over()
            ids, lengths = subwords.ids.gather(subwords.numbers(batch.column(0).to_pylist()))
            np.add.at(total, leading_classes(class_of[ids], lengths), batch.column(1).to_numpy())
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["code", "n"])

    return run


def _scored(model: AttentionModel, model_proto: bytes, tokens: int, distinct: int, new_words: float, by_classes: np.ndarray):
    """``new_words``: how often a word is one that training lacks; ``by_classes``: training words by leading classes."""
    def run(key: tuple, docs: pa.Table, words: pa.Table) -> pa.Table:
        counts = dict(zip(words["word"].to_pylist(), words["total"].to_pylist()))
        subwords, out = Subwords(model_proto), []
        logs, shares, known = np.zeros(0), np.zeros(0), np.zeros(0, bool)
        for texts in text_slices(docs["text"].combine_chunks(), max_bytes=2 << 20):
            if subwords.clear_if_over():
                logs, shares, known = logs[:0], shares[:0], known[:0]
            rows = [subwords.words.numbers(words_of(t) + [END]) for t in texts.to_pylist()]
            subwords.learn()
            if len(subwords.words) > len(logs):
                count = np.array([counts[w] for w in list(subwords.words)[len(logs):]], float)
                ids, lengths = subwords.ids.gather(np.arange(len(logs), len(subwords.words)))
                alike = by_classes[leading_classes(model.class_of[ids], lengths)]
                logs = np.concatenate([logs, np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))])
                known = np.concatenate([known, count > 0])
                shares = np.concatenate([shares, np.log(np.maximum(count * (1 - new_words) / np.maximum(alike, 1), 1e-300))])
            ids, lengths = subwords.ids.gather(np.concatenate(rows))
            word_ends, text_ends = np.cumsum(lengths), np.cumsum(list(map(len, rows)))
            by_class, opening = model.log_class_chances(ids, word_ends[text_ends - 1])
            starts = word_ends - lengths
            by_class[starts] -= opening[starts]  # that a word opens here is settled by the end of the one before
            closed = np.append(opening[starts[1:]], 0)
            closed[text_ends - 1] = 0  # nothing follows a text's end
            spelled = np.add.reduceat(by_class + model.within[ids], starts) + closed
            whole = shares[np.concatenate(rows)] + np.where(lengths < LEADING, closed, 0)
            for i in range(LEADING):
                whole += np.where(lengths > i, by_class[np.minimum(starts + i, len(ids) - 1)], 0)
            chance = np.logaddexp(spelled + np.log(new_words), whole)
            out += zip(map(len, rows), (int(known[r].sum()) for r in rows), (float(logs[r].sum()) for r in rows),
                       (np.add.reduceat(chance, text_ends - list(map(len, rows))) / np.log(10)).tolist())
        columns = list(zip(*out)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.table([docs["key"] if len(out) else pa.array([], pa.int64()), *map(pa.array, columns, kinds)],
                        ["key", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, training, model_proto: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The model learns from all rows for which the column ``training`` is true.  Scores are log10 probabilities of the
    lower-cased words and the text's end.  A null text is empty and has only its end; an empty table gives an empty result."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), training.alias("training"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", F.length("text")), F.lit(size // BLOCK_BYTES + 1)))
    dealt = settled(rows.repartition("block").sortWithinPartitions("block"), "blocks", "zstd")
    in_blocks = dealt.select("block", "text", "training").mapInArrow(_counted, "block long, word binary, n long")
    same = Window.partitionBy("word")
    words = settled(in_blocks.select("block", "word", F.sum("n").over(same).alias("total"),
                                     (F.min("block").over(same) == F.col("block")).alias("once")), "word-counts", "zstd")
    every = words.where("once and total > 0").select("word", "total")
    tokens, distinct, single = every.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("total") == 1)).first()
    used = (every.mapInArrow(_subword_counts(model_proto), "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())  # a row per subword of the vocabulary
    counts = np.zeros(2 * Subwords(model_proto).opening)
    counts[used["id"]] = used["n"]
    model = fit_attention(dealt.where("training").select("text"), counts, model_proto)
    alike = (every.mapInArrow(_words_by_classes(model_proto, model.class_of), "code long, n long")
             .groupBy("code").agg(F.sum("n").alias("n")).toPandas())  # bounded by the number of class sequences
    by_classes = np.zeros((CLASSES + 1) ** LEADING, np.float32)
    by_classes[alike["code"]] = alike["n"]
    new_words = (single + 1) / (tokens + 2)  # Good and Turing's estimate
    scored = (dealt.select("block", "key", "text").groupBy("block").cogroup(words.groupBy("block"))
              .applyInArrow(_scored(model, model_proto, tokens, distinct, new_words, by_classes),
                            "key long, n_tokens long, n_known long, base_score double, score double"))
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: tokens, tokens known from training, baseline and model score, and whether it was held out."""
    held_out = split_remainder("doc_id", 5) == 1
    scored = score_texts(read(spark, sf_dir, "documents"), ~held_out, tokenizer_bytes(MODEL_FILE))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
