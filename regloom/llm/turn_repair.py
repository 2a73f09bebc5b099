"""Repair of damaged conversations at the lowest cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Each turn can be kept, given another role or
deleted, and empty turns can be inserted.  The cheapest edits are a shortest
path: a node is a turn together with the role that came last, and each edit
leads to a node of the next turn.  Costs are computed from the end of the
conversation.  Of all arcs on a cheapest path, those whose audit text comes
first in the alphabet are followed.  Two edits of a node never have the same
letter, so the first letter ranks them.  Doubled pointers (to the node one, two, four,
... turns ahead) then give the whole path at once, for thousands of
conversations together.

Long conversations are cut into blocks of turns that are solved side by side.
The least cost from each role to each other through a block is all that the
blocks before it need to know, and the role in which a block ends is all that
the blocks behind it do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.operators.ordered import ordinal
from regloom.session import materialize

BLOCK_TURNS = 4096
#: Turns that are solved together.
BATCH_TURNS = 1 << 16

# Costs of the edits; a truncated turn that stays costs more.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# The role that came last: none yet, system, user or assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
# The role that an inserted or changed turn takes behind each of them.
_NEXT = np.array([_USER, _USER, _ASSISTANT, _USER])
# Whether a turn of the second role may follow the first.
_FOLLOWS = np.zeros((4, 4), dtype=bool)
_FOLLOWS[[_NONE, _NONE, _SYSTEM, _USER, _ASSISTANT], [_SYSTEM, _USER, _USER, _ASSISTANT, _USER]] = True
_NEVER = 1 << 50
# Cost to end a conversation behind each role, missing turns inserted.
_END = np.array([0, 2 * INSERT, INSERT, 0])

_BLANK, _DUPLICATE, _CUT_OFF = "blank", "duplicate", "truncated"
_SPACE = " \t\n\x0b\x0c\r"


def mark_faults(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each.

    Adds ``row_no`` and ``fault``: ``blank`` without a visible character,
    ``duplicate`` if an earlier turn has the same role and text, ``truncated``
    if the last visible character ends no sentence.
    """
    text = F.coalesce("text", F.lit(""))
    known = turns.where("conv_id is not null").select(
        "conv_id", "turn", "role", text.alias("text"), F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62))).alias("at")
    )
    numbered = ordinal(known, ["conv_id"], ["at", "role", "text"], "row_no", block_turns).drop("at")
    same = F.sha2(F.concat_ws(":", F.coalesce(F.length("role"), F.lit(-1)), "role", "text").cast("binary"), 256)
    stored = materialize(numbered.withColumn("same", same), "turns")
    first = stored.groupBy("conv_id", "same").agg(F.min("row_no").alias("first_no"))
    visible = F.rtrim("text", F.lit(_SPACE))
    fault = (
        F.when(visible == "", _BLANK)
        .when(F.col("row_no") > F.col("first_no"), _DUPLICATE)
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), _CUT_OFF)
    )
    return stored.join(first, ["conv_id", "same"]).withColumn("fault", fault).drop("same", "first_no")


class _Blocks:
    """Cheapest edits of many blocks of turns, one behind the other in the arrays."""

    def __init__(self, role: np.ndarray, fault: np.ndarray, first: np.ndarray, after: np.ndarray):
        """``after`` holds for each block the cost of what follows it, by last role."""
        self.first, self.rows = first, len(role)
        self.count = np.diff(np.r_[first, self.rows])
        self.letter = np.zeros((self.rows, 4), dtype="U1")
        self.inserted = np.zeros((self.rows, 4), dtype=np.int64)
        self.target = np.zeros((self.rows, 4), dtype=np.int64)
        self.cost = after.copy()
        order = np.argsort(-self.count, kind="stable")
        for back in range(1, int(self.count.max(initial=0)) + 1):
            active = order[: np.searchsorted(-self.count[order], -back, side="right")]
            at = first[active] + self.count[active] - back
            self.cost[active] = self._step(at, role[at], fault[at], self.cost[active])

    def _step(self, at: np.ndarray, role: np.ndarray, fault: np.ndarray, ahead: np.ndarray) -> np.ndarray:
        """Choose the edits of one turn of each block; ``ahead`` is the cost behind it."""
        stays = np.where((fault == _BLANK) | (fault == _DUPLICATE), _NEVER, np.where(fault == _CUT_OFF, TRUNCATED, 0))[:, None]
        delete = ahead + DELETE
        keep = np.where(_FOLLOWS[:, role].T, np.take_along_axis(ahead, role[:, None], 1) + stays, _NEVER)
        rerole = ahead[:, _NEXT] + REROLE + stays
        turn = np.minimum(np.minimum(delete, keep), rerole)
        cost = turn.copy()
        for _ in range(2):
            cost = np.minimum(cost, cost[:, _NEXT] + INSERT)
        # In the order of the letters: delete, insert, keep, rerole.
        insert = (delete > cost) & (cost[:, _NEXT] + INSERT == cost)
        letter = np.where(delete == cost, "D", np.where(keep == cost, "K", "R"))
        target = np.where(delete == cost, np.arange(4), np.where(keep == cost, role[:, None], _NEXT))
        inserted = np.zeros_like(cost)
        for _ in range(2):
            letter = np.where(insert, letter[:, _NEXT], letter)
            target = np.where(insert, target[:, _NEXT], target)
            inserted = np.where(insert, inserted[:, _NEXT] + 1, inserted)
        self.letter[at], self.target[at], self.inserted[at] = letter, target, inserted
        return cost

    def _pointers(self) -> list[np.ndarray]:
        """Node behind one turn, behind two, four and so on; ends of blocks point to themselves."""
        block = np.repeat(np.arange(len(self.first)), self.count)
        following = np.arange(1, self.rows + 1)
        last = self.first + self.count - 1
        following[last] = self.rows + block[last]
        ends = np.arange(4 * self.rows, 4 * (self.rows + len(self.first)))
        doubled = [np.r_[(4 * following[:, None] + self.target).ravel(), ends]]
        while 1 << len(doubled) <= self.count.max(initial=0):
            doubled.append(doubled[-1][doubled[-1]])
        return doubled

    def last_roles(self) -> np.ndarray:
        """The last role behind each block, by the last role before it."""
        at = 4 * self.first[:, None] + np.arange(4)
        for pointer in self._pointers():
            at = pointer[at]
        return at % 4

    def path(self, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last role before every turn and behind every block, if ``before`` is that before each block."""
        passed = np.zeros(4 * (self.rows + len(self.first)), dtype=bool)
        passed[4 * self.first + before] = True
        for pointer in reversed(self._pointers()):
            passed[pointer[np.flatnonzero(passed)]] = True
        roles = passed.reshape(-1, 4).argmax(axis=1)
        return roles[: self.rows], roles[self.rows :]


def _by_block(turns: DataFrame, solve: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``solve`` to whole blocks: their turns in order, and the first turn of each."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def solved(part: pd.DataFrame) -> pd.DataFrame:
            key = part[["conv_id", "block"]].to_numpy()
            return solve(part.reset_index(drop=True), np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)]))

        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            if len(held) >= BATCH_TURNS:
                last = held["conv_id"].iloc[-1], held["block"].iloc[-1]
                whole = (held["conv_id"] != last[0]) | (held["block"] != last[1])
                if whole.any():
                    yield solved(held[whole])
                    held = held[~whole]
        if held is not None and len(held):
            yield solved(held)

    order = ["conv_id", "block", "row_no"]
    return turns.repartition("conv_id", "block").sortWithinPartitions(*order).mapInPandas(run, schema)


def _scan(blocks: DataFrame, step: Callable, start: object, descending: bool, schema: str) -> DataFrame:
    """Carry a value through the blocks of each conversation; ``step`` gives a block's value and the next."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, carried = None, start
        for frame in frames:
            values = []
            for conversation, given in zip(frame["conv_id"], frame["given"]):
                if conversation != current:
                    current, carried = conversation, start
                values.append(carried)
                carried = step(np.asarray(given), carried)
            yield frame[["conv_id", "block"]].assign(carried=values)

    order = [F.col("conv_id"), F.col("block").desc() if descending else F.col("block")]
    return blocks.repartition("conv_id").sortWithinPartitions(*order).mapInPandas(run, schema)


def _joints(turns: DataFrame, key: str) -> DataFrame:
    """For the blocks of long conversations: last role ``before`` each and the costs ``after`` it."""

    def through(part: pd.DataFrame, first: np.ndarray) -> pd.DataFrame:
        found = np.empty((len(first), 4, 4), dtype=np.int64)
        for role in range(4):
            after = np.full((len(first), 4), _NEVER)
            after[:, role] = 0
            found[:, :, role] = _Blocks(part["kind"].to_numpy(), part["fault"].to_numpy(), first, after).cost
        return part.loc[first, ["conv_id", "block"]].assign(given=list(found.reshape(-1, 16)))

    def ends(part: pd.DataFrame, first: np.ndarray) -> pd.DataFrame:
        after = np.stack(part["carried"].iloc[first].to_list())
        roles = _Blocks(part["kind"].to_numpy(), part["fault"].to_numpy(), first, after).last_roles()
        return part.loc[first, ["conv_id", "block"]].assign(given=list(roles))

    costs = _by_block(turns, through, f"{key}, given array<long>")
    after = materialize(
        _scan(costs, lambda c, ahead: (c.reshape(4, 4) + ahead).min(axis=1), _END, True, f"{key}, carried array<long>"),
        "repair-costs",
    )
    roles = _by_block(turns.join(after, ["conv_id", "block"]), ends, f"{key}, given array<long>")
    before = _scan(roles, lambda r, last: int(r[last]), _NONE, False, f"{key}, carried long")
    return after.withColumnRenamed("carried", "after").join(
        before.withColumnRenamed("carried", "before"), ["conv_id", "block"]
    )


def cheapest_edits(marked: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The edit of every marked turn and the turns to insert before it.

    ``marked`` holds ``conv_id``, ``row_no``, ``role`` and ``fault``, and is read
    more than once.  ``inserted`` gives the initials of the turns to insert,
    ``edit`` is ``K``, ``R`` or ``D`` and ``edited_role`` the initial of a changed
    role.  One more row behind the last turn, without an edit, holds the turns
    to add there.
    """
    kind = "coalesce(array_position(array('s', 'u', 'a'), left(role, 1)), 0)"
    turns = marked.selectExpr("conv_id", f"row_no div {block_turns} as block", "row_no", f"{kind} as kind", "fault")
    long_ones = turns.where("block > 0").select("conv_id").distinct()
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, block long"
    joints = marked.sparkSession.createDataFrame([], f"{key}, after array<long>, before long")
    if not long_ones.isEmpty():
        joints = materialize(_joints(turns.join(long_ones, "conv_id", "left_semi"), key), "repair-joints")
    more = turns.groupBy("conv_id").agg(F.max("block").alias("last_block"))

    def solve(part: pd.DataFrame, first: np.ndarray) -> pd.DataFrame:
        heads = part.iloc[first]
        after = np.stack([_END if a is None else a for a in heads["after"]])
        before = heads["before"].fillna(_NONE).to_numpy(dtype=np.int64)
        blocks = _Blocks(part["kind"].to_numpy(), part["fault"].to_numpy(), first, after)
        roles, last = blocks.path(before)
        at = np.arange(len(part))
        letters = blocks.letter[at, roles]
        added = blocks.inserted[at, roles]
        pairs = np.where(roles == _USER, "au", "ua")
        edits = part[["conv_id", "row_no"]].assign(
            inserted=[pair[:n] for pair, n in zip(pairs, added)],
            edit=letters,
            edited_role=np.where(letters == "R", np.array(["", "s", "u", "a"])[blocks.target[at, roles]], None),
        )
        closing = heads["block"].to_numpy() == heads["last_block"].to_numpy()
        tails = part.iloc[first + blocks.count - 1][closing]
        missing = np.array(["", "ua", "a", ""])[last[closing]]
        tail = pd.DataFrame({"conv_id": tails["conv_id"], "row_no": tails["row_no"] + 1, "inserted": missing})
        return pd.concat([edits, tail.assign(edit=None, edited_role=None)], ignore_index=True)

    given = turns.join(joints, ["conv_id", "block"], "left").join(more, "conv_id")
    conversation = key.split(",")[0]
    return _by_block(given, solve, f"{conversation}, row_no int, inserted string, edit string, edited_role string")


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every edit of the cheapest repair, in order of ``row_no`` and ``place``.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; the
    turns of a conversation are ordered by ``turn``, then role and text, nulls
    first.  ``edit`` is ``K`` (keep), ``R`` (change the role), ``D`` (delete) or
    ``I`` (insert an empty turn), ``role`` and ``text`` are those of the repaired
    turn, and ``old_role``, ``turn`` and ``fault`` describe the turn as it was,
    null for inserted ones.  Of equally cheap repairs the one whose edits,
    read as a word, come first in the alphabet is taken.

    Null and empty texts are blank and get deleted, like repeated rows.  Rows
    with a null ``conv_id`` are left out, other columns are ignored, and an
    empty table gives no rows.
    """
    marked = materialize(mark_faults(turns, block_turns), "marked-turns")
    edits = cheapest_edits(marked, block_turns)
    names = "element_at(map('u', 'user', 'a', 'assistant'), {})"
    turn = "struct({} as edit, {} as role, {} as text, {} as old_role, {} as turn, {} as fault)"
    kind = marked.schema["turn"].dataType.simpleString()
    new = turn.format("'I'", names.format("x"), "''", "string(null)", f"cast(null as {kind})", "string(null)")
    own = turn.format("edit", f"coalesce({names.format('edited_role')}, role)", "text", "role", "turn", "fault")
    steps = f"concat(transform(filter(split(inserted, ''), x -> x != ''), x -> {new}), filter(array({own}), x -> edit is not null))"
    return edits.join(marked, ["conv_id", "row_no"], "left").selectExpr(
        "conv_id", "row_no", f"posexplode({steps}) as (place, step)"
    ).select("conv_id", "row_no", "place", "step.*")


def repair_report(turns: DataFrame, conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Faults, cost and result of the repair of each conversation.

    ``conversations`` lists in ``conv_id`` what to report; those without turns
    have no faults.  ``gaps`` counts the missing turn numbers, ``illegal`` the
    neighbours whose roles may not follow each other, and ``audit`` is the word
    of all edits.  ``repaired_sha256`` is the digest of the repaired turns as
    lines of role and text.  A conversation is read turn by turn, never held as a whole.
    """
    edits = repair_conversations(turns, block_turns)
    names = ["blank", "duplicate", "truncated", "illegal", "cost"]
    price = {"K": 0, "D": DELETE, "I": INSERT, "R": REROLE}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, reports = None, []

        def report() -> list:
            return [current, *counts.values(), "".join(audit), digest.hexdigest()]

        for frame in frames:
            for conversation, edit, role, text, old_role, fault in frame.itertuples(index=False, name=None):
                if conversation != current:
                    if current is not None:
                        reports.append(report())
                    current, before, audit, digest = conversation, None, [], hashlib.sha256()
                    counts, between = dict.fromkeys(names, 0), b""
                audit.append(edit)
                counts["cost"] += price[edit] + TRUNCATED * (fault == _CUT_OFF and edit != "D")
                if edit != "I":
                    if fault is not None:
                        counts[fault] += 1
                    initial = (old_role or " ")[:1]
                    counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                if edit != "D":
                    digest.update(between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                    between = b"\n"
            yield pd.DataFrame(reports, columns=["conv_id", *names, "audit", "repaired_sha256"])
            reports = []
        if current is not None:
            yield pd.DataFrame([report()], columns=["conv_id", *names, "audit", "repaired_sha256"])

    conversation = f"conv_id {edits.schema['conv_id'].dataType.simpleString()}"
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "row_no", "place")
    reports = ordered.select("conv_id", "edit", "role", "text", "old_role", "fault").mapInPandas(
        run, f"{conversation}, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string"
    )
    gaps = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    found = conversations.select("conv_id").where("conv_id is not null").distinct()
    found = found.join(gaps, "conv_id", "left").join(reports, "conv_id", "left")
    return found.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", *names)),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"),
    )
