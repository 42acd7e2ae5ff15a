import hashlib
import itertools
import random
import re

from reelpulse.llm import repair

SOUND = re.compile(r"(s?(ua)+)?")
ROLE = {"u": "user", "a": "assistant"}


def faults(turns):
    found, seen = [], set()
    for role, text in turns:
        visible = text.strip(" \t\n\v\f\r")
        found.append("blank" if not visible else "duplicate" if (role, text) in seen
                     else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def every_repair(turns, most_inserted=2):
    """(cost, audit, repaired lines) of the best repair, found by trying all of them."""
    options = []
    for (role, text), fault in zip(turns, faults(turns)):
        options.append([("", 0, "", "")] + [("I", 2, i, f"{ROLE[i]}:") for i in "ua"]
                       + [("II", 4, i + j, f"{ROLE[i]}:\n{ROLE[j]}:") for i, j in ("ua", "au")][:2 * (most_inserted > 1)])
        own = [("D", 3, "", None)]
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            own += [("K", extra, role[:1] or "-", f"{role}:{text}")]
            own += [("R", 2 + extra, i, f"{ROLE[i]}:{text}") for i in "ua"]
        options.append(own)
    options.append([("", 0, "", "")] + [("I", 2, i, f"{ROLE[i]}:") for i in "ua"] + [("II", 4, "ua", "user:\nassistant:")])
    return min((sum(o[1] for o in way), "".join(o[0] for o in way), "\n".join(o[3] for o in way if o[0] not in ("", "D")))
               for way in itertools.product(*options) if SOUND.fullmatch("".join(o[2] for o in way)))


def summary(turns):
    clashes = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, lines = every_repair(turns)
    kinds = faults(turns)
    return (*[kinds.count(k) for k in ("blank", "duplicate", "truncated")], clashes, cost, audit,
            hashlib.sha256(lines.encode()).hexdigest())


def test_equals_trying_every_repair(spark):
    # Damaged chats, made up for the test.
    rng = random.Random(2)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Hi.", "Well", " \n", "So?\n", "No!", "Yes."]
    chats = {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(0, 4))] for c in range(150)}
    rows = [(c, turn * 2, role or None, text, 1) for c, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault long")
    found = {r.conv_id: r for r in repair.repair_summary(data, spark.range(150).toDF("conv_id")).collect()}
    assert {c: tuple(found[c])[2:] for c in chats} == {c: summary(turns) for c, turns in chats.items()}
    assert {c: found[c].gaps for c in chats} == {c: max(len(t) - 1, 0) for c, t in chats.items()}


def test_edits_of_a_long_conversation(spark):
    # Made up for the test: two users in a row, then a system turn in the middle.
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(20_000)]
    turns[101] = (1, 101, "user", "Turn 101.")
    turns[15_000] = (1, 15_000, "system", "Turn 15000" + " very" * 100_000)
    data = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    edits = repair.repair(data).collect()
    assert [(i, e.edit, e.role, e.cost) for i, e in enumerate(edits) if e.edit != "K"] == [
        (101, "R", "assistant", 2), (15_000, "R", "user", 3)]
    assert [e.text for e in edits] == [t[3] for t in turns]


def test_nulls_repeats_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "user", "A."), (1, None, "assistant", "B."), (1, 3, "assistant", "C."), (1, 3, "assistant", "C."),
            (1, 7, None, None), (None, 1, "user", "D.")]
    (row,) = repair.repair_summary(spark.createDataFrame(rows, schema)).collect()
    turns = [("assistant", "B."), ("user", "A."), ("assistant", "C."), ("assistant", "C."), ("", "")]
    assert tuple(row) == (1, 3, *summary(turns))
    assert repair.repair_summary(spark.createDataFrame([], schema)).collect() == []
