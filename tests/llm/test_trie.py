import hashlib
import random
from collections import defaultdict

from reelpulse.llm import trie

TURNS = "conv_id long, turn long, role string, text string, x string"


def plain_trie(sequences):
    """All nodes of {conv_id: [(role, text)]}, found by comparing every opening."""
    members = defaultdict(list)
    for c, turns in sorted(sequences.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = [c for c in convs if len(sequences[c]) == len(node)]
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                  sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def rows_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_equals_comparing_all_openings(spark):
    # Turns are made up for the test.
    rng = random.Random(5)
    sequences = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(["yes", "nö", ""])) for _ in range(rng.randint(1, 13))]
                 for c in rng.sample(range(-50, 20_000), 60)}
    opening = [("user", "hello"), ("assistant", "long answer " * 4000)]
    sequences |= {c: opening + s for c, s in list(sequences.items())[:25]}
    sequences |= {c: opening for c in range(30_000, 40_000, 7)}
    rows = []
    for c, turns in sequences.items():
        numbers = sorted(rng.sample(range(100), len(turns)))
        rows += [(c, None if i == 0 and c % 3 == 0 else n, r or None, t or None, "other")
                 for i, (n, (r, t)) in enumerate(zip(numbers, turns))]
    rng.shuffle(rows)
    found = trie.prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "")], TURNS),
                             spark.createDataFrame([(999_999,), (None,), (30_000,)], "conv_id long"))
    assert rows_of(found) == plain_trie(sequences | {999_999: []})


def test_repeated_rows_are_turns_and_ties_have_one_order(spark):
    rows = [(1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (1, 0, "assistant", "b", ""),
            (2, 5, "assistant", "b", ""), (2, 5, "user", "a", ""), (2, 5, "user", "a", "")]
    found = rows_of(trie.prefix_trie(spark.createDataFrame(rows, TURNS)))
    same = [("assistant", "b"), ("user", "a"), ("user", "a")]
    assert found == plain_trie({1: same, 2: same})


def test_one_conversation_may_be_long(spark):
    rows = spark.range(5000).selectExpr("7L conv_id", "id turn", "'user' role", "string(id) text")
    found = trie.prefix_trie(rows).orderBy("depth").collect()
    assert [r.depth for r in found] == list(range(5001)) and {r.n_leaves for r in found} == {1}


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
    only = trie.prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([(4,)], "conv_id long"))
    assert rows_of(only) == plain_trie({4: []})
