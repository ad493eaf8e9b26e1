import numpy as np
import pytest

from cellarml.llm.common import read
from cellarml.llm.language import (MARK, LanguageModel, Pieces, document_languages, fit_languages, fit_pieces, identified,
                                   public_pieces, word_blocks)


def every_cut(word, chance, unknown):
    """Probability of a word, summed over all segmentations one by one."""
    if not word:
        return 1.0
    total = sum(chance[word[:n]] * every_cut(word[n:], chance, unknown) for n in range(1, len(word) + 1) if word[:n] in chance)
    return total + (0 if word[0] in chance else unknown * every_cut(word[1:], chance, unknown))


def test_forward_sums_over_all_segmentations():
    pieces = [MARK, "a", "b", "ab", "ba", "aba", MARK + "a", "c"]
    rng = np.random.default_rng(0)
    chances = np.concatenate([rng.random((len(pieces), 2)) / 4, np.zeros((1, 2))])
    model = LanguageModel(["x", "y"], pieces, chances, np.array([0.01, 0.02]))
    words = ["abab", "aabba", "", "cab", "zab", "abz", "ababababab" * 3]
    for rows, points in word_blocks(words):
        for row, logs in zip(rows, model.forward(Pieces(pieces), points)):
            if len(words[row]) < 12:
                exact = [every_cut(MARK + words[row], dict(zip(pieces, chances[:, i])), model.unknown[i]) for i in range(2)]
                assert np.exp(logs) == pytest.approx(exact)
            assert np.isfinite(logs).all()


def test_fitting_raises_the_likelihood():
    words, counts = ["wein", "weine", "vin", "vins"], np.array([[9, 0], [5, 0], [0, 8], [0, 4]], float)
    vocabulary = [MARK, *"abcdefghijklmnopqrstuvwxyz", "wein", "vin"]

    def likelihood(rounds):
        model, total = fit_pieces(words, counts, ["de", "fr"], vocabulary, rounds), 0.0
        for rows, points in word_blocks(words):
            total += (model.forward(Pieces(model.pieces), points) * counts[rows]).sum()
        return total

    assert likelihood(1) < likelihood(2) < likelihood(4)


def test_languages_of_held_out_documents(spark, sf):
    rows = document_languages(spark, sf).where("held_out").join(
        read(spark, sf, "documents").where("lang is not null").select("doc_id", "lang").distinct(), "doc_id").toPandas()
    told = rows[rows.lang_pred != "und"]
    assert len(told) > 50 and (told.lang_pred == told.lang).mean() > 0.97


def test_a_small_language_without_blanks_is_kept_beside_a_large_one(spark, piece_model):
    """Made-up texts: many Latin words that recur, and a few whole sentences without a blank."""
    latin = [(" ".join(f"wine{i % 40} red{j}" for j in range(30)), "en") for i in range(60)]
    unbroken = [("これは赤いワインの味についての長い文章です" * 3, "ja"), ("白いワインは魚の料理によく合うと言われています" * 2, "ja")]
    taught = spark.createDataFrame(latin + unbroken, "text string, lang string")
    model = fit_languages(taught, public_pieces(piece_model), words_per_language=50)
    texts = spark.createDataFrame([("赤いワインの料理です",), ("red wine",)], "text string")
    assert [r.f.lang for r in texts.select(identified("text", model).alias("f")).collect()] == ["ja", "en"]
    assert model.chances[model.pieces.index("ワ"), model.languages.index("ja")] > 0.01


def test_odd_rows(spark, odd_docs, no_docs, piece_model):
    pieces = public_pieces(piece_model)
    taught = spark.createDataFrame([("the wine is red", "en"), ("der wein ist rot", "de"), (None, "de"), ("x", None), ("", "en")],
                                   "text string, lang string")
    found = odd_docs.select("text", identified("text", fit_languages(taught, pieces)).alias("f")).collect()
    for row in found:
        has_letter = any(c.isalpha() for c in row.text or "")
        assert (row.f.lang == "und") == (not has_letter) and 0 <= row.f.score <= 1
    assert {r.f.lang for r in found if r.text and "wine" in r.text} == {"en"}
    nothing = fit_languages(taught.where("false"), pieces)
    assert {r.f.lang for r in odd_docs.select(identified("text", nothing).alias("f")).collect()} == {"und"}
    assert no_docs.select(identified("text", nothing)).count() == 0
