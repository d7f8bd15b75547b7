"""Repair conversations so that the turns alternate: an optional system turn, then user and assistant in pairs.

The cheapest repair is the lightest derivation of a small deduction system.
An item says that the turns from some place on can be repaired, when the roles
before them have led to some state; its weight is the cost and the edits made.
Each edit of a turn derives an item from the one behind it.  Items wait on an
agenda and are popped lightest first.  No edit makes an item lighter, and a
lighter item never derives a heavier one than its rival would, so an item is
final once popped, and the search ends with the first whole repair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..session import ship_package

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# From state to state by a role's initial: nothing yet, after system, after user, after assistant.
STEPS = ((0, "s", 1), (0, "u", 2), (1, "u", 2), (2, "a", 3), (3, "u", 2))
DONE = (0, 3)
NEXT = {(state, initial): to for state, initial, to in STEPS}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
# Repairs of conversations up to this many turns are remembered by their outline.
REMEMBERED_TURNS = 64
BLANK, DUPLICATE, TRUNCATED = "b", "d", "t"
BATCH_CHARS = 8_000_000


class _Edits:
    """A list of edits that shares its tail with others; ordered as the string of their initials.

    All lists end in the same empty edit, which sorts before any other.
    """

    __slots__ = ("edit", "rest")

    def __init__(self, edit: str, rest: _Edits | None):
        self.edit, self.rest = edit, rest

    def __lt__(self, other: _Edits) -> bool:
        a, b = self, other
        while a is not b:
            if a.edit != b.edit:
                return a.edit < b.edit
            a, b = a.rest, b.rest
        return False

    def __str__(self) -> str:
        out, at = [], self
        while at is not None:
            out.append(at.edit)
            at = at.rest
        return "".join(out)


def _search(outline: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    n = len(outline)
    end = _Edits("", None)
    # Weight first: cost, then turns covered, then edits; the state tells items of one place apart.
    agenda = [(0, 0, end, state) for state in DONE]
    final = set()
    while agenda:
        cost, covered, edits, state = heappop(agenda)
        if (covered, state) in final:
            continue
        final.add((covered, state))
        if covered == n and state == 0:
            return cost, str(edits)
        into = [(before, initial) for before, initial, to in STEPS if to == state]
        for before, initial in into:
            if initial in ROLES and (covered, before) not in final:
                heappush(agenda, (cost + INSERT_COST, covered, _Edits(INSERT, edits), before))
        if covered == n:
            continue
        initial, fault = outline[n - covered - 1]
        heappush(agenda, (cost + DELETE_COST, covered + 1, _Edits(DELETE, edits), state))
        if fault in (BLANK, DUPLICATE):
            continue
        stays = cost + TRUNCATED_COST * (fault == TRUNCATED)
        for before, needed in into:
            if needed == initial:
                heappush(agenda, (stays, covered + 1, _Edits(KEEP, edits), before))
            if needed in ROLES:
                heappush(agenda, (stays + REROLE_COST, covered + 1, _Edits(REROLE, edits), before))
    raise AssertionError("deleting every turn is always a repair")


_remembered = lru_cache(maxsize=100_000)(_search)


def cheapest_edits(outline: list[tuple[str, str]]) -> tuple[int, str]:
    """(cost, initials of the edits in order) for turns given as (initial of the role, fault).

    Of equally cheap repairs the one whose initials come first in ASCII order.
    """
    return (_remembered if len(outline) <= REMEMBERED_TURNS else _search)(tuple(outline))


def _rows(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn twice, without and with its text; all outlines of a conversation come before its texts."""
    said = F.coalesce(F.col(text), F.lit(""))
    by = F.coalesce(F.col(role), F.lit(" "))
    ended = F.rtrim(said, F.lit(SPACE))
    whole = ended.endswith(".") | ended.endswith("!") | ended.endswith("?")
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        by.alias("role"),
        said.alias("text"),
        F.when(ended == "", BLANK).when(~whole, TRUNCATED).alias("fault"),
        F.xxhash64(by, said).alias("hash"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("whole"),
    )
    rows = rows.withColumn("text", F.when(F.col("whole"), F.col("text")))
    return rows.repartition("conversation").sortWithinPartitions("conversation", "whole", "turn", "role", "hash")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, report, repaired turns) one after another; the turns are made as they are read."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for conversation, own in groupby(rows, key=itemgetter(0)):
        halves = groupby(own, key=itemgetter(6))
        outline, seen, numbers, illegal = [], set(), set(), 0
        for _, turn, role, _, fault, key, _ in next(halves)[1]:
            if fault != BLANK and key in seen:
                fault = DUPLICATE
            seen.add(key)
            if outline and outline[-1][0] + role[:1] not in LEGAL_PAIRS:
                illegal += 1
            outline.append((role[:1], fault))
            if turn is not None:
                numbers.add(turn)
        cost, edits = cheapest_edits(outline)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = [sum(f == kind for _, f in outline) for kind in (BLANK, DUPLICATE, TRUNCATED)]
        yield conversation, (gaps, *faults, illegal, cost, edits), _repaired(edits, next(halves)[1])


def _repaired(edits: str, turns: Iterator[tuple]) -> Iterator[tuple]:
    """(turn, edit, role, text) of each turn that the edits leave or add."""
    state = 0
    for edit in edits:
        turn, role, text = (None, "", "") if edit == INSERT else itemgetter(1, 2, 3)(next(turns))
        if edit == DELETE:
            continue
        initial = role[:1] if edit == KEEP else "ua"[state == 2]
        state = NEXT[state, initial]
        yield turn, edit, role if edit == KEEP else ROLES[initial], text


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows as Arrow batches that stay small, however long the texts in them are."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, str))
        if size > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def repair_turns(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conversation, place, turn, edit, role, text) of every turn that a repaired conversation has.

    Turns count in order of ``turn``, nulls first; equal ones by role and
    text.  Blank turns and repeats of an earlier turn's role and text go.  The
    others are kept, get another role, or go, and empty turns are added where
    that is cheapest.  A null text is blank; a turn with a null or empty role
    is never kept as it is.  ``place`` counts from 0, ``edit`` is K, R or I,
    and added turns have no number.  Conversations of which nothing is left,
    and empty tables, give no rows.

    A conversation's turns pass through one task, texts one at a time; only
    their roles and faults are held at once.
    """
    ship_package(turns.sparkSession)
    rows = _rows(turns, conversation, turn, role, text)
    out = rows.select("conversation", F.lit(0).cast("long").alias("place"), "turn", F.lit("").alias("edit"), "role", "text").schema
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repaired = ((c, i, *t) for c, _, own in _conversations(batches) for i, t in enumerate(own))
        yield from _batches(repaired, schema)

    return rows.mapInArrow(run, out)


def repair_reports(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, what the repair costs, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault, and ``illegal`` neighbours whose
    roles may not follow each other.  ``audit`` holds the initials of the edits
    in order.  ``repaired_sha256`` is the digest of the lines ``role:text``
    that ``repair_turns`` returns.  The same rules hold.
    """
    ship_package(turns.sparkSession)
    rows = _rows(turns, conversation, turn, role, text)
    counts = [StructField(c, LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    out = StructType([rows.schema["conversation"], *counts, StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for own, report, repaired in _conversations(batches):
                digest = hashlib.sha256()
                for i, (_, _, by, said) in enumerate(repaired):
                    digest.update(f"{chr(10) * (i > 0)}{by}:{said}".encode())
                yield own, *report, digest.hexdigest()

        yield from _batches(reports(), schema)

    return rows.mapInArrow(run, out)
