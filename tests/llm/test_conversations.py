"""All transcripts here are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from cellarml.llm.conversations import OTHER, conversation_reports, repair, repaired_conversations


def plain_repair(codes):
    """The cheapest repair by trying every edit at every turn."""
    follow = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @lru_cache(None)
    def best(i, end, inserts):
        found = []
        if i == len(codes) and end in ("", "a"):
            found.append((0, ""))
        if inserts < 2:
            found += [(5 + c, "I" + rest) for role in "ua" if role in follow[end]
                      for c, rest in [best(i, follow[end][role], inserts + 1)]]
        if i < len(codes):
            role, fault = "sua?"[codes[i] // 4], codes[i] % 4
            c, rest = best(i + 1, end, 0)
            found.append((2 + c, "D" + rest))
            if fault < 2:
                for letter, to, price in [("K", role, 0), ("R", "u", 1), ("R", "a", 1)]:
                    if to in follow[end]:
                        c, rest = best(i + 1, to, 0)
                        found.append((price + 5 * fault + c, letter + rest))
        return min(found, default=(10 ** 9, ""))

    return best(0, "", 0)


@pytest.mark.parametrize("section", [1, 2, 5, 48])
def test_repairs_are_the_cheapest(section):
    rng = random.Random(section)
    for _ in range(1500):
        codes = bytes(rng.choice([4, 8] * 3 + list(range(16))) for _ in range(rng.randrange(14)))
        assert repair(codes, section) == plain_repair(codes)
    for codes in (bytes([4] * 90), bytes([8] * 91), bytes([OTHER * 4, 0] * 40), bytes([5, 9] * 40)):
        assert repair(codes, section) == plain_repair(codes)


def test_turns_are_repaired(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "user", "Hello?"), (1, 4, "user", "Fine."),
            (1, 9, "assistant", "Cut off in the"), (2, 5, "assistant", "Only this."), (3, 1, "user", " \t"),
            (None, None, None, None), (None, None, "user", "No key.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, report string")
    found = repaired_conversations(turns).collect()
    reports = {r.conv_id: tuple(r.report) for r in found if r.position == 0}
    assert reports == {1: (5, 0, 1, 1, 2, 5, "KKDRD"), 2: (0, 0, 0, 0, 0, 2, "D"), 3: (0, 1, 0, 0, 0, 2, "D"),
                       None: (0, 1, 0, 0, 1, 4, "DD")}
    assert [tuple(r)[1:4] for r in found if r.conv_id == 1 and r.position] == [
        (1, "system", "Be kind."), (2, "user", "Hello?"), (3, "assistant", "Fine.")]
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_reports(turns).collect()}
    assert digests[1] == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Fine.").hexdigest()
    assert digests[2] == hashlib.sha256(b"").hexdigest() and len(digests) == 4
    assert conversation_reports(turns.where("false")).count() == 0


def test_long_transcript_and_long_text(spark):
    rows = spark.range(20_000).selectExpr("'one' as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                          "concat(if(id = 7, repeat('very ', 400000), 'turn '), id, '.') as text")
    turns = repaired_conversations(rows).where("report is null").selectExpr(
        "count(*)", "max(position)", "max(length(text))", "count(distinct text)").first()
    assert tuple(turns) == (20_000, 20_000, 2_000_002, 20_000)
