"""Repair of conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from itertools import product

from pyspark.sql import functions as F

from regloom.llm.turn_repair import mark_faults, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_faults(rows):
    """First fault of each (role, text), in order."""
    seen, faults = set(), []
    for role, text in rows:
        visible = (text or "").strip(" \t\n\x0b\x0c\r")
        if not visible:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text or ""))
    return faults


def plain_repair(rows, faults):
    """Cost and audit of the cheapest edits, found one turn after the other."""

    @cache
    def best(i, last, inserted):
        found = [(0, "")] if i == len(rows) and last in ("", "a") else []
        if inserted < 3:
            cost, audit = best(i, NEXT[last], inserted + 1)
            found.append((cost + 3, "I" + audit))
        if i < len(rows):
            cost, audit = best(i + 1, last, 0)
            found.append((cost + 4, "D" + audit))
            if faults[i] not in ("blank", "duplicate"):
                more, initial = 3 * (faults[i] == "truncated"), (rows[i][0] or " ")[:1]
                if initial == NEXT[last] or (initial, last) == ("s", ""):
                    cost, audit = best(i + 1, initial, 0)
                    found.append((cost + more, "K" + audit))
                cost, audit = best(i + 1, NEXT[last], 0)
                found.append((cost + more + 3, "R" + audit))
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def every_repair(rows, faults):
    """Cost and audit of the cheapest of all combinations of edits."""
    inserts = ["", "u", "a", "uu", "ua", "au", "aa"]
    found = []
    for added in product(inserts, repeat=len(rows) + 1):
        for edits in product("DKua", repeat=len(rows)):
            roles, audit, cost = "", "", 0
            for i, (row, edit) in enumerate(zip(rows, edits)):
                roles, audit, cost = roles + added[i], audit + "I" * len(added[i]), cost + 3 * len(added[i])
                if edit == "D":
                    cost, audit = cost + 4, audit + "D"
                    continue
                if faults[i] in ("blank", "duplicate"):
                    break
                roles += (row[0] or " ")[:1] if edit == "K" else edit
                cost += 3 * (edit != "K") + 3 * (faults[i] == "truncated")
                audit += "K" if edit == "K" else "R"
            else:
                if re.fullmatch("(s?(ua)+)?", roles + added[-1]):
                    found.append((cost + 3 * len(added[-1]), audit + "I" * len(added[-1])))
    return min(found)


# Made-up turns: roles in any order, blank, repeated and cut-off texts.
def random_rows(draw, n):
    roles = ["system", "user", "assistant", "tool", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "  ", None, "Done. \n"]
    return [(draw.choice(roles[: draw.choice([3, 5])]), draw.choice(texts + [f"Text {i}."] * 9)) for i in range(n)]


def test_plain_repair_is_the_cheapest_of_all():
    draw = random.Random(3)
    for n in (0, 1, 2, 2, 2, 2, 2):
        rows = random_rows(draw, n)
        assert plain_repair(rows, plain_faults(rows)) == every_repair(rows, plain_faults(rows))


def check(spark, conversations, block_turns):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    edits = {c: [] for c in conversations}
    for r in repair_conversations(turns, block_turns).orderBy("conv_id", "row_no", "place").collect():
        edits[r.conv_id].append(r)
    for r in repair_report(turns, ids, block_turns).collect():
        given = conversations[r.conv_id]
        faults = plain_faults(given)
        assert (r.cost, r.audit) == plain_repair(given, faults)
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [(role or " ")[:1] for role, _ in given]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        repaired = [e for e in edits[r.conv_id] if e.edit != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in repaired))
        lines = "\n".join(f"{e.role}:{e.text}" for e in repaired)
        assert r.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_equals_plain_repair(spark):
    draw = random.Random(7)
    check(spark, {c: random_rows(draw, draw.randint(0, 12)) for c in range(400)}, 4096)


def test_long_conversations_in_blocks(spark):
    draw = random.Random(8)
    check(spark, {c: random_rows(draw, draw.randint(0, 60)) for c in range(60)}, 5)


def test_odd_rows(spark):
    # Made-up rows: null turns come first, repeated rows are duplicates, rows without a conversation go.
    rows = [
        (1, None, "user", "Hi."), (1, 5, "assistant", "Yes."), (1, 5, "assistant", "Yes."), (1, 9, "user", None),
        (None, 1, "user", "Lost."), (2, None, None, None), (2, None, "user", "x"),
    ]
    turns = spark.createDataFrame([(*r, "other") for r in rows], f"{SCHEMA}, fault string")
    assert [r.fault for r in mark_faults(turns).where("conv_id = 1").orderBy("row_no").collect()] == [None, None, "duplicate", "blank"]
    ids = spark.range(1, 4).withColumnRenamed("id", "conv_id")
    found = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    assert (found[1].gaps, found[1].audit, found[1].cost) == (3, "KKDD", 8)
    assert (found[2].gaps, found[2].audit, found[2].blank) == (0, "DD", 1)
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    empty = repair_report(turns.limit(0), ids).agg(F.count("*"), F.sum("cost")).first()
    assert tuple(empty) == (3, 0)
    assert repair_conversations(turns.limit(0)).count() == 0
