import random
import re

import numpy as np
import pytest
import xxhash

from cellarml.llm.components import connected_components
from cellarml.llm.simhash import (GolayKeys, drop_near_duplicates, fingerprint, linked_fingerprints,
                                  near_duplicate_groups)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    spans = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in spans]
    bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return bits - (bits >> 63 << 64)


def groups_of(links, nodes):
    """Smallest member of every node's group, by plain union."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprints_follow_their_definition(odd_docs):
    for row in odd_docs.select("text", fingerprint("text").alias("fp")).collect():
        assert row.fp == plain_fingerprint(row.text)


def test_keys_are_shared_by_all_fingerprints_three_bits_apart():
    rng, golay = np.random.default_rng(1), GolayKeys()
    prints = rng.integers(0, 1 << 64, 3000, np.uint64)
    other = prints.copy()
    for _ in range(3):
        other ^= np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64)
    mine, theirs = (set(zip(*golay(p.view(np.int64)))) for p in (prints, other))
    assert {row for row, _ in mine & theirs} == set(range(len(prints)))


@pytest.mark.parametrize("hot_key", [20_000, 3])
def test_links_join_what_all_pairs_would(spark, hot_key):
    rng = random.Random(2)
    prints = {0, -1, 1 << 62} | {rng.getrandbits(64) - (1 << 63) for _ in range(60)}
    for start in list(prints)[:40]:
        for _ in range(rng.randrange(25)):
            start ^= 1 << rng.randrange(63)
            start ^= 1 << rng.randrange(63) if rng.random() < 0.5 else 0
            prints.add(start)
    close = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    links = linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"), hot_key=hot_key)
    found = {(min(r), max(r)) for r in links.collect()}
    assert found <= set(close)
    assert groups_of(found, prints) == groups_of(close, prints)


def test_components_of_chains_rings_and_repeats(spark):
    chain = [(i, i + 1) for i in range(50)]
    links = chain + chain + [(100, 101), (101, 102), (102, 100), (7, 7), (-5, 60)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, 100: 100, 101: 100, 102: 100, -5: -5, 60: -5}


def test_groups_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    group = {(r.doc_id, r.component_id) for r in rows}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (None, None)} <= group
    assert near_duplicate_groups(no_docs).count() == 0


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [-9, 0, 1, 4, 6, 7, 8]
    assert drop_near_duplicates(no_docs).count() == 0


def test_different_texts_under_one_key_stay(spark):
    rows = [(1, "a first text about wine and soil"), (1, "another one that has nothing in common with it"),
            (1, "a first text about wine and soil"), (2, "a first text about wine and soil"), (3, "a third")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted({rows[0], rows[1], rows[4]})
