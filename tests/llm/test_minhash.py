import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cellarml.llm.minhash import _joining_links, _open_members, may_be_similar, outlines, signatures, similar_text_groups
from tests.llm.test_simhash import groups_of


def plain_set(text, shingle=2):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()


def plain_groups(texts, shingle=2):
    """Group of every text by comparing all pairs."""
    sets = {i: plain_set(t, shingle) for i, t in texts.items()}
    close = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    groups = groups_of(close, sets)
    return {i: (len(s), groups[i]) for i, s in sets.items()}


def families(rng, count, size, words):
    """Invented texts: families whose members differ from their first one by a few words, and a shared passage."""
    passage = [f"p{i}" for i in range(12)]
    texts = []
    for _ in range(count):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice(words))] + passage * rng.randrange(2)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(1 + max(1, len(copy) // 12))):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    return dict(enumerate(texts))


@pytest.mark.parametrize("words,hot", [((5, 6, 8, 12, 20), 4000), ((60, 100, 300), 4000), ((60, 100, 300), 3)])
def test_groups_are_those_of_all_pairs(spark, words, hot):
    texts = families(random.Random(5), 25, 12, words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_groups(docs, 2, hot=hot).collect()}
    assert found == plain_groups(texts)


def test_five_word_shingles(spark):
    texts = {1: "a b c d e f g h i j k l m n o p q r s t u v w x y z", 2: "a b c d e f g h i j k l m n o p q r s t u v w x y",
             3: "a b c d", 4: "a  b C\td", 5: "d c b a", 6: "z"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_groups(docs).collect()}
    assert found == plain_groups(texts, 5) and found[4] == (1, 3)


def test_odd_rows(odd_docs, no_docs):
    rows = similar_text_groups(odd_docs, 2).collect()
    assert len(rows) == odd_docs.count()
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in rows}
    assert {(None, 3, None), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 4, 4), (5, 4, 4), (6, 2, 6), (7, 2, 7), (-9, 1, -9)} <= found
    assert similar_text_groups(no_docs, 2).count() == 0


def test_outlines_never_rule_out_similar_sets():
    rng = np.random.default_rng(1)
    sizes, sets = [], []
    for n in (1, 3, 9, 60, 400, 500, 520, 600, 1000, 1030, 5000):
        base = rng.choice(1 << 53, n, replace=False).astype(np.uint64)
        keep = -(-8 * n // 10)  # the subset of this size has a similarity of at least 0.8
        sets += [np.sort(base), np.sort(base[:keep]), np.sort(np.concatenate([base[:keep // 2], base[:n - keep // 2] + np.uint64(1 << 40)]))]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    outline = outlines(owner, np.concatenate(sets) % np.uint64(1 << 53), sizes)
    first = np.arange(0, len(sets), 3)
    assert may_be_similar(outline, sizes, first, first + 1, 80).all()
    assert not may_be_similar(outline, sizes, first[2:], first[2:] + 2, 80).any()


def test_open_pairs_of_a_bucket_are_settled_without_listing_them():
    """Sixty sets that are nearly similar enough, and two that are: their bucket gives rows by member, not by pair."""
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base + [f"x{i}y{j}" for j in range(13)]) for i in range(60)]  # 99 of 125 shingles in common
    found = signatures(2)()([*texts, texts[7] + " z"])
    size = len(found)
    rows = pa.record_batch([pa.array(np.zeros(size, np.int64)), pa.array(np.arange(size)), pa.array(np.arange(size)),
                            found.field("n"), found.field("outline"), found.field("members")],
                           ["key", "node", "root", "n", "outline", "members"])
    members = pa.Table.from_batches(_open_members(80)(iter([rows.select(range(5))])))
    assert 2 <= members.num_rows <= size
    links = pa.Table.from_batches(_joining_links(80)(iter([rows])))
    assert links.to_pylist() == [{"a": 7, "b": 60}]
