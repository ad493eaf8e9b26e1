import io
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cellarml.llm import lm_scoring
from cellarml.llm.lm_scoring import (CLASSES, OVERLAP, WINDOW, AttentionModel, Subwords, class_runs, company,
                                     document_scores, fit_attention, id_classes, own_classes, score_texts, trained, untrained)
from tests.conftest import data_dir


def tokens_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("block_bytes", [16 << 20, 200])
def test_base_scores_follow_their_definition(odd_docs, piece_model, monkeypatch, block_bytes):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", block_bytes if block_bytes > 200 else 100_000)
    training = F.coalesce(F.col("doc_id") != 5, F.lit(True))
    rows = odd_docs.collect()
    counts = Counter(t for r in rows if r.doc_id != 5 for t in tokens_of(r.text))
    total, distinct = counts.total(), len(counts)
    want = sorted((r.doc_id or 0, len(own := tokens_of(r.text)), sum(counts[t] > 0 for t in own), total,
                   round(sum(log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own), 4)) for r in rows)
    got = score_texts(odd_docs, training, piece_model).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(np.isfinite(r.score) and r.score < 0 for r in got)


def small_model(texts):
    ids, lengths = np.concatenate(texts), np.array(list(map(len, texts)))
    counts = np.bincount(ids, minlength=200)
    class_of = id_classes(company(ids, lengths, own_classes(counts)), counts, 200)
    follows, windows = class_runs(ids, lengths, class_of)
    model = untrained(class_of, counts, 200, follows)
    model.weights = trained(model.weights, windows, steps=60)
    return model


def test_windows_score_each_id_once_from_what_precedes_it():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 200, n) for n in (1, 7, WINDOW, WINDOW + 1, 150)]
    model, ids, ends = small_model(texts), np.concatenate(texts), np.cumsum(list(map(len, texts)))
    logs = model.log_chances(ids, ends)
    at, step = 0, WINDOW - OVERLAP
    for text in texts:
        classes = model.class_of[text]
        before = np.concatenate([[CLASSES], classes[:-1]])
        for i in range(len(text)):
            start = max(0, -(-(i + 1 - WINDOW) // step)) * step
            scores = model.forward(before[None, start:i + 1])[0][0, -1].astype(float)
            want = scores[classes[i]] - np.log(np.exp(scores).sum()) + model.within[text[i]]
            assert logs[at + i] == pytest.approx(want, abs=2e-3)
        at += len(text)


def test_chances_of_all_ids_add_up_to_one_but_for_empty_classes():
    texts = [np.arange(200), np.zeros(50, int)]
    model = small_model(texts)
    start = np.array([3, 5, 8])
    total = sum(np.exp(model.log_chances(np.append(start, i), np.array([4]))[-1]) for i in range(200))
    scores = model.forward(np.array([[CLASSES, *model.class_of[start]]]))[0][0, -1].astype(float)
    used = np.isin(np.arange(CLASSES), model.class_of)
    assert total == pytest.approx(np.exp(scores[used]).sum() / np.exp(scores).sum(), abs=1e-3)


def test_gradients_match_small_changes():
    rng = np.random.default_rng(1)
    model = AttentionModel(None, None, {k: v.astype(float) for k, v in AttentionModel.fresh_weights(rng).items()})
    before, classes = rng.integers(0, CLASSES + 1, (4, 9)), rng.integers(0, CLASSES, (4, 9))
    _, gradient = model.gradients(before, classes)
    for name, weight in model.weights.items():
        spot = np.unravel_index(np.argmax(np.abs(gradient[name])), weight.shape)
        weight[spot] += 1e-3
        up, _ = model.gradients(before, classes)
        weight[spot] -= 2e-3
        down, _ = model.gradients(before, classes)
        weight[spot] += 1e-3
        assert gradient[name][spot] == pytest.approx((up - down) / 2e-3, rel=2e-2)


def test_context_beats_word_frequencies_on_held_out_documents(spark):
    """On a corpus large enough for most words to recur: the baseline charges nothing for the spelling of new ones."""
    rows = document_scores(spark, data_dir("sf0.1")).where("held_out").toPandas()
    assert rows.score.sum() > rows.base_score.sum()


def test_chances_of_all_short_texts_add_up_to_at_most_one(spark):
    """Over a vocabulary of 58 letters, where "x y" and "xy" differ only in whether the second letter opens a word."""
    letters = [chr(c) for c in [*range(ord("a"), ord("z") + 1), *range(ord("а"), ord("а") + 32)]]
    words = [*letters, *(x + y for x in letters for y in letters)]
    texts = ["", *words, *(f"{x} {y}" for x in letters for y in letters)]
    taught = random.Random(0).sample(texts[1 + len(letters):], 3000)
    proto = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(sentence_iterator=iter(taught), model_writer=proto, model_type="bpe",
                                             character_coverage=1.0, vocab_size=4 + 2 * len(letters), minloglevel=2)
    docs = spark.createDataFrame([*enumerate(texts), *enumerate(taught, 100_000)], "doc_id long, text string")
    scores = score_texts(docs, F.col("doc_id") >= 100_000, proto.getvalue()).where("doc_id < 100000").toPandas().score
    assert 0.5 < (10 ** scores).sum() < 1.001


def test_every_training_text_shapes_the_classes(spark, piece_model, monkeypatch):
    common = [f"the wine of year {i} is red and dry" for i in range(3000)]
    rare = ["viinin maku on hyvin kuiva", "punainen viini sopii lihalle"]
    subwords = Subwords(piece_model)
    ids = subwords.of_texts(common + rare)[0]
    counts = np.bincount(ids, minlength=2 * subwords.opening)
    texts = spark.createDataFrame([(t,) for t in common + rare], "text string")
    monkeypatch.setattr(lm_scoring, "PART_WINDOWS", 100)
    model = fit_attention(texts, counts, piece_model, steps=4)
    assert (model.class_of[np.unique(ids)] < CLASSES - 2).all()
    assert all(np.isfinite(w).all() for w in model.weights.values())


def test_every_window_of_every_text_trains_the_weights(monkeypatch):
    rng, seen, gradients = np.random.default_rng(2), set(), AttentionModel.gradients
    lengths = np.array([1, WINDOW, 5000, 70])
    windows = class_runs(rng.integers(0, 200, lengths.sum()), lengths, np.arange(200) % CLASSES)[1]
    assert len(windows) == sum(-(-n // WINDOW) for n in lengths)

    def noted(self, before, classes):
        seen.update(row.tobytes() for row in np.concatenate([before, classes], axis=1).astype(np.uint8))
        return gradients(self, before, classes)

    monkeypatch.setattr(AttentionModel, "gradients", noted)
    rows = pa.table({"window": [w.tobytes() for w in windows]})
    for done in (0, 0.5):
        lm_scoring._trained(AttentionModel.fresh_weights(rng), 1, done, done + 0.5)((0,), rows)
    assert seen == {w.tobytes() for w in windows}


def test_windows_are_shuffled_once_and_kept_by_part(spark, piece_model, monkeypatch):
    kept, settled = {}, lm_scoring.settled

    def noted(df, purpose, *options):
        kept[purpose] = settled(df, purpose, *options)
        return kept[purpose]

    monkeypatch.setattr(lm_scoring, "settled", noted)
    monkeypatch.setattr(lm_scoring, "PART_WINDOWS", 20)
    words, draw, subwords = "the wine of year is red and dry a good one".split(), random.Random(1), Subwords(piece_model)
    some = [" ".join(draw.choices(words, k=20)) for _ in range(90)] * 2
    counts = np.bincount(subwords.of_texts(some)[0], minlength=2 * subwords.opening)
    fit_attention(spark.createDataFrame([(t,) for t in some], "text string"), counts, piece_model, steps=2)
    parts = [row.windows for row in kept["windows"].collect()]
    wanted = {row.window for row in kept["class-runs"].where("window is not null").collect()}
    assert len(parts) > 1 and sorted(w for part in parts for w in part) == sorted(wanted)


def test_empty_table(no_docs, piece_model):
    assert score_texts(no_docs, F.lit(True), piece_model).count() == 0
