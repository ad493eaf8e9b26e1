"""Finds benchmark items in documents despite small edits.

An item that may differ by k characters is split into k+1 pieces: by the pigeonhole principle one of them
occurs unchanged.  One automaton finds all pieces in a text, and the text around a hit is compared with the
whole item by Myers' bit-parallel edit distance.  A passage begins and ends where words do, so that no item is
found inside a longer word.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from string import punctuation

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.llm.common import free_name, per_text, read

ERROR_RATE = 0.06
ITEMS_PER_PASS = 20_000
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"  # written without blanks
RUN = re.compile(rf"[ \t-\r]+|[^\W_{UNSPACED}]+|[^ \t-\r{re.escape(punctuation)}]")  # blanks, a word, or another character
LEAK = "array<struct<item_id:bigint,distance:int,passage:string>>"
LEAK_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("passage", pa.string())]))


def plain(text: str | None) -> str:
    """Lower case, without ASCII punctuation, with single blanks: what leaks are compared in."""
    return b" ".join((text or "").lower().encode().translate(None, punctuation.encode()).split()).decode()


def word_edges(text: str | None) -> tuple[set[int], set[int]]:
    """Where words begin and where they end in the ``plain`` form of a text; punctuation parts words too."""
    begins, ends, at, blank = set(), set(), 0, False
    for run in RUN.findall((text or "").lower()):
        if run[0] in " \t\n\v\f\r":
            blank = at > 0
            continue
        at += blank
        begins.add(at)
        at, blank = at + len(run), False
        ends.add(at)
    return begins, ends


def edit_match(pattern: str, text: str, anchored: bool = False, ends: Container[int] | None = None) -> tuple[int, int]:
    """(distance, end) of the part of ``text`` closest to ``pattern``, the first such end.

    The part may begin anywhere, or only at the start if ``anchored``, and end anywhere or only at ``ends``."""
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    size, ones, last = len(pattern), (1 << len(pattern)) - 1, 1 << len(pattern) >> 1
    up, down, distance, best = ones, 0, size, (size, 0)
    for end, char in enumerate(text, 1):
        here = places.get(char, 0)
        cross = (here & up) + up ^ up | here | down
        rise, fall = down | ones & ~(cross | up), up & cross
        if rise & last:
            distance += 1
        elif fall & last:
            distance -= 1
        rise, fall = rise << 1 | anchored, fall << 1
        keep = here | down
        up, down = (fall | ~(keep | rise)) & ones, rise & keep & ones
        if distance < best[0] and (ends is None or end in ends):
            best = distance, end
    return best


def closest_words(item: str, text: str, begin: int, budget: int, edges: tuple[set[int], set[int]]) -> tuple[int, int, int]:
    """(distance, start, end) of the whole words closest to ``item`` that start and end within ``budget`` of where
    it would lie if it began at ``begin``; the distance is above ``budget`` if there are none."""
    low, best = max(0, begin - budget), (budget + 1, 0, 0)
    for end in range(max(low, begin + len(item) - budget), min(len(text), begin + len(item) + budget) + 1):
        if end in edges[1]:
            starts = {end - start for start in range(low, min(end, begin + budget + 1)) if start in edges[0]}
            distance, size = edit_match(item[::-1], text[low:end][::-1], True, starts)
            best = min(best, (distance, end - size, end)) if size else best
    return best


class LeakFinder:
    """Items of one pass, ready to be searched for in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        import ahocorasick

        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for key, text in items:
            text = plain(text)
            budget = int(len(text) * error_rate)
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]) if text else ():
                pieces.setdefault(text[start:end], []).append((len(self.items), start))
            self.items.append((key, text, budget))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, (len(piece), uses))
        self.pieces.make_automaton()
        self.any = bool(pieces)

    def find(self, text: str | None) -> list[dict]:
        """The closest occurrence of each item that the text holds within its error budget."""
        whole, text, found, edges = text, plain(text), {}, None
        for last, (length, uses) in self.pieces.iter(text) if self.any else ():
            for number, offset in uses:
                key, item, budget = self.items[number]
                if found.get(number, (1,))[0] == 0:
                    continue
                begin = last + 1 - length - offset  # where the item would begin without insertions or deletions
                if not text.startswith(item, max(0, begin)) and (
                        edit_match(item, text[max(0, begin - budget):begin + len(item) + budget])[0] > budget):
                    continue
                edges = edges or word_edges(whole)
                distance, start, end = closest_words(item, text, begin, budget, edges)
                if distance < found.get(number, (budget + 1,))[0]:
                    found[number] = distance, text[start:end]
        return [{"item_id": self.items[n][0], "distance": d, "passage": p} for n, (d, p) in sorted(found.items())]


def leaks(text: Column | str, items: list[tuple[int, str]], error_rate: float = ERROR_RATE) -> Column:
    """The items found in a text, each with its distance and the matching passage in plain form."""
    def start():
        finder = LeakFinder(items, error_rate)
        return lambda texts: pa.array([finder.find(t) for t in texts], LEAK_TYPE)

    return per_text(start, LEAK)(text)


def item_passes(benchmark: DataFrame, size: int = ITEMS_PER_PASS) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in lists of bounded length, streamed to the driver; items without text are left out."""
    part: list[tuple[int, str]] = []
    for row in benchmark.where(F.length("text") > 0).select("item_id", "text").distinct().toLocalIterator():
        part.append((row["item_id"], row["text"]))
        if len(part) == size:
            yield part
            part = []
    if part:
        yield part


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, item_id, distance, passage) for every benchmark item found in a document.

    A passage counts if it consists of whole words and, case, punctuation and spacing aside, at most ``error_rate``
    of the item's characters differ.  A benchmark larger than one pass is searched for in several.  Null and empty texts and items
    match nothing; repeated rows give repeated results; an empty table on either side gives an empty result."""
    found = None
    for items in item_passes(benchmark):
        part = docs.select(F.col(key), F.explode(leaks(F.col(text), items, error_rate)).alias("leak"))
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = docs.select(F.col(key), F.explode(F.lit(None).cast(LEAK)).alias("leak"))
    return found.select(key, "leak.item_id", "leak.distance", "leak.passage")


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    kept = [f"`{c}`" for c in docs.columns]
    for items in item_passes(benchmark):
        name = free_name(docs, "leaks")
        docs = docs.withColumn(name, leaks(F.col(text), items, error_rate)).where(F.size(name) == 0).select(*kept)
    return docs


def documents_with_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document and benchmark item found in it: edit distance and the passage."""
    return benchmark_leaks(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
