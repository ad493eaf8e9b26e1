import hashlib
import math
import re
import zlib
from collections import Counter

from cellarml.llm import importance
from cellarml.llm.importance import documents_like_benchmark, resampled


def plain_features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_draw(docs, target):
    """The whole draw, one document at a time."""
    def bucket(f):
        return zlib.crc32(f.encode()) % 10000

    own, wanted = (Counter(bucket(f) for t in texts for f in plain_features(t)[1]) for texts in ([t for _, t in docs], target))
    s_all, t_all = sum(own.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((own[b] + 1) * (t_all + 10000))))

    out, eligible = {}, []
    for key, text in docs:
        words, found = plain_features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[key] = [len(found), weight, score, None]
        if len(words) >= 20:
            eligible.append((-score, key))
    for rank, (_, key) in enumerate(sorted(eligible)[:25 * len(eligible) // 100], 1):
        out[key][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def test_draw_equals_the_plain_one(spark, sf, monkeypatch):
    docs = [tuple(r) for r in importance.read(spark, sf, "documents").select("doc_id", "text").collect()]
    target = [r.text for r in importance.read(spark, sf, "benchmark").collect()]
    found = {r.doc_id: tuple(r)[1:] for r in documents_like_benchmark(spark, sf).collect()}
    assert found == plain_draw(docs, target)


def test_blocks_of_words_do_not_change_the_features(monkeypatch):
    texts = ["One two THREE four", None, "", "five", "ß 1a-b\x00c", "six seven " * 9]
    wanted = Counter((i, zlib.crc32(f.encode()) % 10000) for i, t in enumerate(texts) for f in plain_features(t)[1])
    for block in (1, 2, 3, 1000):
        monkeypatch.setattr(importance, "BLOCK", block)
        found = Counter()
        for _, owners, codes in importance.features(texts):
            found.update(zip(owners.tolist(), codes.tolist()))
        assert found == wanted


def test_odd_rows(spark, odd_docs, no_docs):
    for target in (odd_docs, no_docs):
        rows = resampled(odd_docs, target, percent=100, min_words=1).collect()
        assert len(rows) == odd_docs.count()
        assert sorted(r.rank for r in rows if r.rank) == list(range(1, 1 + sum(r.n_features > 0 for r in rows)))
        assert {(r.n_features, r.weight) for r in rows if r.doc_id in (1, 2, 3)} == {(0, 0)}
    assert resampled(no_docs, odd_docs).count() == 0
