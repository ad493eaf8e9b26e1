"""Repair of chat transcripts whose turns are missing, empty, repeated, cut off or out of order.

A sound transcript has an optional system turn and then user and assistant turns in pairs.  Turns may be kept (free),
given the other role (1), deleted (2) or inserted without text (5); a turn that breaks off costs 5 more unless it is
deleted, and blank and repeated turns must go.  The cheapest edits are found by branch and bound, depth first: an
explicit stack of prefixes, a lower bound on what the turns still to come must cost, the best whole repair so far, and
a table that keeps only the best prefix for each place and role.

Long transcripts are searched in sections.  The search then goes on from every role that a section may end with,
so the repair is the cheapest of the whole transcript.  A transcript's turns pass through its task twice, in order:
first one byte for each, to find the edits, then the texts, which are edited and passed on one by one.  No task
ever holds a transcript's texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLANKS = " \t\n\x0b\x0c\r"
SYSTEM, USER, ASSISTANT, OTHER = range(4)  # first letter of a turn's role
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)  # a turn's first fault; a turn's code is 4 * role + fault
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)  # what a repaired prefix ends with
NEXT = {START: USER, AFTER_SYSTEM: USER, AFTER_USER: ASSISTANT, AFTER_ASSISTANT: USER}  # role of an insert or new role
NAMES = {USER: "user", ASSISTANT: "assistant"}
CLOSING = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}  # inserts that complete a prefix
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SLACK = 2 * INSERT  # no prefix can be worth more than this over another: two inserts and it can go on like that one
SECTION = 48
ORDERLY = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

REPORT = ("struct<gaps:bigint,blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string>")


def after(state: int, role: int) -> int | None:
    """What a prefix ends with once a turn of this role is added, or None where such a turn may not stand."""
    if role == NEXT[state]:
        return AFTER_USER if role == USER else AFTER_ASSISTANT
    return AFTER_SYSTEM if state == START and role == SYSTEM else None


def _choices(state: int, code: int) -> Iterator[tuple[int, str, int]]:
    """(cost, letter, next state) of every edit that uses up one turn."""
    role, fault = divmod(code, 4)
    yield DELETE, "D", state
    if fault <= TRUNCATED:
        extra = CUT_OFF * (fault == TRUNCATED)
        yield REROLE + extra, "R", after(state, NEXT[state])
        if (kept := after(state, role)) is not None:
            yield extra, "K", kept


def _least(code: int) -> int:
    """Least that a turn can cost, whatever stands around it."""
    role, fault = divmod(code, 4)
    return DELETE if fault != SOUND else REROLE if role == OTHER else 0


@lru_cache(maxsize=1 << 16)
def search(entry: int, codes: bytes, last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest edits, ASCII-least among equals, of one section: (cost, letters) for each state it may end with.
    With ``last`` the transcript ends there, and only its one best repair is returned."""
    size = len(codes)
    floor = [0] * (size + 1)
    for i in range(size - 1, -1, -1):
        floor[i] = floor[i + 1] + _least(codes[i])
    limit, incumbent = float("inf"), None
    table = [{} for _ in range(size + 1)]
    stack = [(0, "", 0, entry)]
    while stack:
        cost, audit, i, state = stack.pop()
        known = table[i].get(state)
        if cost + floor[i] > limit or known is not None and known <= (cost, audit):
            continue
        table[i][state] = cost, audit
        if i < size:
            step = [(cost + INSERT, audit + "I", i, after(state, NEXT[state]))]
            step += [(cost + c, audit + letter, i + 1, to) for c, letter, to in _choices(state, codes[i])]
            stack += sorted(step, reverse=True)  # the cheapest is tried first
        elif last:
            whole = cost + INSERT * CLOSING[state], audit + "I" * CLOSING[state], state
            incumbent = min(incumbent or whole, whole)
            limit = incumbent[0]
        else:
            limit = min(limit, cost + SLACK)
    return {incumbent[2]: incumbent[:2]} if last else table[size]


def repair(codes: bytes, section: int = SECTION) -> tuple[int, str]:
    """(cost, audit) of a transcript's cheapest repair.

    No section's letters end with an insert unless it is the last, so of two prefixes that use up the same turns at
    the same cost neither begins the other, and their order decides that of whatever follows."""
    ends = {START: (0, 0, None)}  # state: cost, place in the order of prefixes, letters as a chain of sections
    starts = range(0, max(len(codes), 1), section)
    for start in starts:
        part, last = codes[start:start + section], start == starts[-1]
        best = {}
        for entry, (cost, place, chain) in ends.items():
            for state, (more, letters) in search(entry, part, last).items():
                found = cost + more, place, letters, chain
                goal = START if last else state
                if goal not in best or found[:3] < best[goal][:3]:
                    best[goal] = found
        useful = min(found[0] for found in best.values()) + SLACK
        order = sorted((found[1:3], state) for state, found in best.items() if found[0] <= useful)
        ends = {state: (best[state][0], i, (best[state][3], letters)) for i, ((_, letters), state) in enumerate(order)}
    (cost, _, chain), = ends.values()
    pieces = []
    while chain:
        chain, letters = chain
        pieces.append(letters)
    return cost, "".join(reversed(pieces))


class Transcript:
    """One transcript on its way through a task: first its codes, then its texts."""

    def __init__(self, key, section: int):
        self.key, self.section = key, section
        self.codes, self.first, self.turn, self.turns = bytearray(), None, None, 0
        self.audit, self.at, self.state, self.written = None, 0, START, 0

    def note(self, turn: int | None, code: int) -> None:
        self.codes.append(code)
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1

    def report(self) -> tuple:
        cost, self.audit = repair(bytes(self.codes), self.section)
        codes = np.frombuffer(bytes(self.codes), np.uint8)
        faults = np.bincount(codes % 4, minlength=4).tolist()
        pairs = np.bincount(codes[:-1] // 4 * 4 + codes[1:] // 4, minlength=16).tolist()
        illegal = sum(n for pair, n in enumerate(pairs) if divmod(pair, 4) not in ORDERLY)
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        self.codes = None
        return self.key, 0, None, None, (gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, self.audit)

    def _turn(self, role: str, text: str) -> tuple:
        self.written += 1
        return self.key, self.written, role, text, None

    def inserted(self) -> Iterator[tuple]:
        while self.audit[self.at:self.at + 1] == "I":
            self.at += 1
            role = NEXT[self.state]
            self.state = after(self.state, role)
            yield self._turn(NAMES[role], "")

    def edited(self, code: int, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        letter = self.audit[self.at]
        self.at += 1
        if letter == "D":
            return
        kind = NEXT[self.state] if letter == "R" else code // 4
        self.state = after(self.state, kind)
        yield self._turn(NAMES[kind] if letter == "R" else role, text)


def _repaired(schema: pa.Schema, section: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now = None
        for batch in batches:
            for key, texts, turn, code, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or key != now.key or not texts and now.audit is not None:
                    if now is not None:
                        yield from now.inserted()
                    now = Transcript(key, section)
                if not texts:
                    now.note(turn, code)
                    continue
                if now.audit is None:
                    yield now.report()
                yield from now.edited(code, role, text)
        if now is not None:
            yield from now.inserted()

    def arrow(held: list[tuple]) -> pa.RecordBatch:
        names = [field.name for field in schema.field("report").type]
        columns = [*zip(*held)]
        columns[4] = [dict(zip(names, report)) if report else None for report in columns[4]]
        return pa.record_batch([pa.array(c, field.type) for c, field in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows(batches):
            held.append(row)
            size += 100 + len(row[3] or "")
            if size > 1 << 22:
                yield arrow(held)
                held, size = [], 0
        if held:
            yield arrow(held)

    return run


def coded_turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(key, place, turn, code, role, text) of every turn: its place in the transcript, its role and first fault."""
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    rows = rows.repartition("key")
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("turn", "role", "text", "copy")))
    said = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(said == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    return rows.select("key", "place", "turn", (kind * 4 + fault).alias("code"), "role", "text")


def repaired_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                           text: str = "text", section: int = SECTION) -> DataFrame:
    """(key, position, role, text, report): the turns of every repaired transcript, numbered from 1, each transcript
    led by a row at position 0 that has only a ``report``: what was wrong with it, what the repair costs, and the
    edits in order as letters (Keep, Rerole, Delete, Insert).

    Turns are ordered by ``turn``, null first, then role and text.  A null role or text counts as one blank.
    Repeated rows are repeated turns.  Rows without a key form one transcript.  ``gaps`` counts the turn numbers
    missing between the first and the last.  An empty table gives an empty table."""
    coded = coded_turns(turns, key, turn, role, text)
    nothing = F.lit(None).cast("string")
    passes = F.explode(F.array(
        F.struct(F.lit(False).alias("texts"), nothing.alias("role"), nothing.alias("text")),
        F.struct(F.lit(True).alias("texts"), F.col("role"), F.col("text")))).alias("pass")
    twice = coded.select("key", "place", "turn", "code", passes).select(
        "key", "pass.texts", "turn", "code", "pass.role", "pass.text", "place")
    twice = twice.sortWithinPartitions("key", "texts", "place").drop("place")
    out = T.StructType([T.StructField(key, turns.schema[key].dataType), *T.StructType.fromDDL(
        f"position long, role string, text string, report {REPORT}").fields])
    return twice.mapInArrow(_repaired(to_arrow_schema(out), section), out)


def conversation_reports(turns: DataFrame, key: str = "conv_id", **columns) -> DataFrame:
    """One row per transcript: the fields of its report, and the SHA-256 of its repaired turns, each written as
    ``role:text`` and joined by newlines."""
    repaired = repaired_conversations(turns, key, **columns)
    out = T.StructType([repaired.schema[0], *repaired.schema["report"].dataType.fields,
                        T.StructField("repaired_sha256", T.StringType())])
    schema = to_arrow_schema(out)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = digest = None
        for batch in batches:  # a transcript's rows come together and in order
            done = []
            for name, position, role, text, report in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    if lead:
                        done.append({**lead, "repaired_sha256": digest.hexdigest()})
                    lead, digest = {key: name, **report}, hashlib.sha256()
                else:
                    digest.update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if lead:
            yield pa.RecordBatch.from_pylist([{**lead, "repaired_sha256": digest.hexdigest()}], schema)

    return repaired.mapInArrow(digests, out)
