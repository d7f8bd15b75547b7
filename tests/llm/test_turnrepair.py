"""Repairs are the cheapest ones, and equal those of trying every edit.  All conversations here are made up."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from bankwright.llm import turnrepair


def brute(outline):
    """The least (cost, edits) over all edit sequences up to a number of added turns, by plain recursion."""
    best = []

    def go(i, roles, cost, edits, added):
        if cost > 3 * len(outline):
            return
        if i == len(outline) and re.fullmatch("(s?(ua)+)?", roles):
            best.append((cost, edits))
        if added < len(outline) + 1:
            for r in "ua":
                if re.fullmatch("s?(ua)*u?", roles + r):
                    go(i, roles + r, cost + 2, edits + "I", added + 1)
        if i < len(outline):
            role, fault = outline[i]
            go(i + 1, roles, cost + 3, edits + "D", added)
            if fault not in ("b", "d"):
                stays = cost + (fault == "t")
                for edit, r, price in (("K", role, 0), ("R", "u", 2), ("R", "a", 2)):
                    if r and re.fullmatch("s?(ua)*u?", roles + r):
                        go(i + 1, roles + r, stays + price, edits + edit, added)

    go(0, "", 0, "", 0)
    return min(best)


def test_cheapest_edits():
    rng = random.Random(3)
    for _ in range(250):
        outline = [(rng.choice("suuaax"), rng.choice([None, None, None, "t", "b", "d"])) for _ in range(rng.randrange(5))]
        assert turnrepair.cheapest_edits(outline) == brute(outline), outline


def test_long_conversation():
    cost, edits = turnrepair.cheapest_edits([("s", None)] + [("u", None), ("a", None)] * 20_000 + [("u", None)])
    assert (cost, edits) == (2, "K" * 40_002 + "I")
    # All turns by one role: every second one gets the other role.
    cost, edits = turnrepair.cheapest_edits([("u", None)] * 5_000)
    assert (cost, edits) == (5_000, "KR" * 2_500)


def plain(rows):
    """The report of one conversation, from its (turn, role, text) rows in order."""
    seen, outline = set(), []
    for _, role, text in rows:
        ended = (text or "").rstrip(" \t\n\v\f\r")
        fault = "b" if not ended else "d" if (role, text) in seen else None if ended[-1] in ".!?" else "t"
        seen.add((role, text))
        outline.append(((role or " ")[:1], fault))
    cost, edits = brute(outline)
    left, roles, at = [], "", iter(rows)
    for e in edits:
        _, role, text = next(at) if e != "I" else (None, "", "")
        if e == "D":
            continue
        r = role[0] if e == "K" else next(r for r in "ua" if re.fullmatch("s?(ua)*u?", roles + r))
        roles += r
        left.append(f"{role if e == 'K' else {'u': 'user', 'a': 'assistant'}[r]}:{text}")
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(outline, outline[1:], strict=False))
    faults = [sum(f == k for _, f in outline) for k in "bdt"]
    return (gaps, *faults, illegal, cost, edits, hashlib.sha256("\n".join(left).encode()).hexdigest()), left


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(8)
    rows = []
    for conv in [*range(60), None]:
        for turn in range(rng.randrange(1, 5)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""])
            text = rng.choice(["Hi there.", "Why?\n", "and then", " \t", "", None, "é!", "Yes. " * 50])
            rows.append((conv, rng.choice([turn, turn, turn + 3]) if conv else turn, role, text))
    # The order of equal turns does not matter here: they are the same turn twice.
    rows = list({(c, t): (c, t, r, x) for c, t, r, x in rows}.values())
    return rows + [r for r in rows if r[0] == 7] + [(99, None, "user", "First."), (99, 5, "assistant", "Then.")]


def by_conversation(chats):
    order = sorted(chats, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0))
    return {c: [r[1:] for r in rows] for c, rows in groupby(order, key=lambda r: r[0])}


def test_reports_and_turns(spark, chats):
    df = spark.createDataFrame([(*r, "x") for r in chats], "conv_id long, turn long, role string, text string, fault string").repartition(5)
    want = {c: plain(rows) for c, rows in by_conversation(chats).items()}
    reports = {r.conversation: tuple(r)[1:] for r in turnrepair.repair_reports(df).collect()}
    assert reports == {c: report for c, (report, _) in want.items()}
    turns = sorted(turnrepair.repair_turns(df).collect(), key=lambda r: (str(r.conversation), r.place))
    lines = {c: [f"{r.role}:{r.text}" for r in own] for c, own in groupby(turns, key=lambda r: r.conversation)}
    assert lines == {c: left for c, (_, left) in want.items() if left}
    assert turnrepair.repair_reports(df.limit(0)).count() == turnrepair.repair_turns(df.limit(0)).count() == 0
