"""Repair of conversations whose turns break the order of roles.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Damaged ones are parsed with a generalised LR parser that may
also repair: it can delete a turn, give it another role, or insert an empty one, each
at a cost.  All readings are followed at once on a graph-structured stack.  Readings
whose stacks have the same top accept the same turns from there on, so only the cheapest
of them lives on.

Spark brings the turns of each conversation together in order.  A task reads them one by
one and passes each edit on as soon as all living readings agree on it, so a long
conversation is never held whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.tables import WORD, map_rows

ROLES = {"u": "user", "a": "assistant"}
# What may follow on each top of the stack.  A pair is reduced as soon as it is complete,
# so the top is the start, a system turn, an open pair or a complete one.
FOLLOWS = {"start": {"s": "system", "u": "open"}, "system": {"u": "open"}, "open": {"a": "pair"}, "pair": {"u": "open"}}
ACCEPTED = "start", "pair"
ALTERNATES = "su", "ua", "au"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
# Two inserted turns and a deleted one lead from any top to whatever follows on another.
CATCH_UP = 2 * INSERT + DELETE

EDITS = ("conv_id long, edit string, role string, text string, fault string, missing long, clash boolean, cost int")


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None
    missing: int  # turn numbers skipped right before this one
    clash: bool   # its role cannot follow the role before


class Reading(NamedTuple):
    cost: int
    audit: str     # initials of the edits that readings do not agree on yet
    edits: tuple   # those edits: (edit, role, turn or None, cost)

    def then(self, edit: str, role: str, turn: Turn | None, cost: int) -> Reading:
        return Reading(self.cost + cost, self.audit + edit, (*self.edits, (edit, role, turn, cost)))


def _offer(tops: dict[str, Reading], top: str, reading: Reading) -> bool:
    better = top not in tops or reading[:2] < tops[top][:2]
    if better:
        tops[top] = reading
    return better


def _insert(tops: dict[str, Reading]) -> dict[str, Reading]:
    """Also reach all tops that inserted turns lead to."""
    new = [*tops]
    while new:
        top = new.pop()
        for initial, after in FOLLOWS[top].items():
            if initial in ROLES and _offer(tops, after, tops[top].then("I", ROLES[initial], None, INSERT)):
                new.append(after)
    cheapest = min(reading.cost for reading in tops.values())
    return {top: reading for top, reading in tops.items() if reading.cost <= cheapest + CATCH_UP}


def _read(tops: dict[str, Reading], turn: Turn) -> dict[str, Reading]:
    after: dict[str, Reading] = {}
    extra = TRUNCATED if turn.fault == "truncated" else 0
    for top, reading in tops.items():
        _offer(after, top, reading.then("D", turn.role, turn, DELETE))
        if turn.fault in ("blank", "duplicate"):
            continue
        for initial, following in FOLLOWS[top].items():
            if turn.role[:1] == initial:
                _offer(after, following, reading.then("K", turn.role, turn, extra))
            elif initial in ROLES:
                _offer(after, following, reading.then("R", ROLES[initial], turn, REROLE + extra))
    return _insert(after)


def _settled(tops: dict[str, Reading]) -> int:
    """How many edits all readings agree on."""
    first, *others = [reading.edits for reading in tops.values()]
    n = 0
    while n < len(first) and all(n < len(o) and o[n] is first[n] for o in others):
        n += 1
    return n


def cheapest_edits(turns: Iterator[Turn]) -> Iterator[tuple]:
    """Edits of the cheapest repair in order; of equally cheap ones, that whose initials
    come first in ASCII order."""
    tops = _insert({"start": Reading(0, "", ())})
    for turn in turns:
        tops = _read(tops, turn)
        if n := _settled(tops):
            yield from next(iter(tops.values())).edits[:n]
            tops = {top: Reading(r.cost, r.audit[n:], r.edits[n:]) for top, r in tops.items()}
    yield from min(tops[top] for top in ACCEPTED if top in tops).edits


def _turns(rows: Iterator[tuple]) -> Iterator[Turn]:
    before = last = None
    for _, number, role, text, fault in rows:
        if fault == "none":  # names a conversation, and is no turn
            continue
        missing = number - last - 1 if number is not None and last is not None and number > last else 0
        yield Turn(role, text, fault, missing, before is not None and before + role[:1] not in ALTERNATES)
        before, last = role[:1], number if number is not None else last


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    for edit, role, turn, cost in cheapest_edits(_turns(rows)):
        text, fault, missing, clash = turn[1:] if turn else ("", None, 0, False)
        yield edit, role, text, fault, missing, clash, cost


def _in_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Rows of (conv_id, turn, role, text, fault), each conversation in one task and in order."""
    texts = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"), F.lit(False).alias("named"))
    if conversations is not None:
        names = conversations.select("conv_id").distinct()
        texts = texts.unionByName(names.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                                               F.lit("").alias("text"), F.lit(True).alias("named")))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(F.col("named"), "none").when(~F.col("text").rlike(WORD), "blank")
             .when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    order = [F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text"]
    return (texts.where("conv_id is not null").repartition("conv_id").select(*order, fault.alias("fault"))
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per edit, in order within each conversation: conv_id, edit (K keep, R give
    another role, D delete, I insert), role and text afterwards (of deleted turns, as they
    were), the turn's fault, and its cost.

    Turns are taken by number, null first, then role and text.  A turn's first fault counts:
    blank (no visible character), duplicate (role and text seen earlier in the conversation),
    truncated (does not end in ``.``, ``!`` or ``?``).  Blank and duplicate turns must go.
    Null roles and texts are empty; rows without a conv_id are left out; other columns are
    ignored."""
    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(read, key=lambda r: r[0]):
            for edit in _repaired(group):
                yield conv_id, *edit
    return map_rows(_in_order(turns, conversations), rows, EDITS)


def repair_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation, from the edits of ``repair``: gaps (missing turn numbers),
    blank, duplicate and truncated turns, illegal (neighbours whose roles cannot follow each
    other), cost, audit (initials of the edits) and repaired_sha256 (of the repaired turns
    as ``role:text`` lines).

    ``conversations`` may name ids (conv_id) that have no turns: they have zeros, no edits
    and the hash of an empty text."""
    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(read, key=lambda r: r[0]):
            digest, audit, faults = hashlib.sha256(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
            gaps = illegal = total = kept = 0
            for edit, role, text, fault, missing, clash, cost in _repaired(group):
                audit.append(edit)
                gaps, illegal, total = gaps + missing, illegal + clash, total + cost
                if fault:
                    faults[fault] += 1
                if edit != "D":
                    digest.update(("\n" * bool(kept) + f"{role}:{text}").encode())
                    kept += 1
            yield conv_id, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()

    return map_rows(_in_order(turns, conversations), rows,
                    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                    "audit string, repaired_sha256 string")
