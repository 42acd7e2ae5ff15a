import random
from collections import defaultdict

import pytest

from reelpulse.llm import mixing


def brute_targets(sizes, weights, total, most):
    """Share out by weight, again and again, until no source is above its limit."""
    target, open_sources = {}, set(sizes)
    while open_sources:
        left = total - sum(target.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > most * sizes[s]}
        if not full:
            return target | share
        target |= {s: most * sizes[s] for s in full}
        open_sources -= full
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i:02}": rng.choice([0, 5, 100, rng.randint(1, 10_000)]) for i in range(9)}
    weights = {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(sorted(sizes))}
    rows = mixing.targets(mixing.cyclic_weights(
        spark.createDataFrame([*sizes.items()], "source string, source_size long"))).collect()
    want = brute_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert {r.source: r.target for r in rows} == pytest.approx(want)


def test_mix_comes_near_targets_and_repeats(make_docs):
    rng = random.Random(4)
    docs = [(i, "w " * rng.randint(0, 30), "en", rng.choice(["a", "a", "a", "b", "", None]))
            for i in range(1500)] + [(9000, None, None, None), (None, "x y", None, "b")]
    rows = mixing.mix(make_docs(docs), slices=8).collect()
    again = mixing.mix(make_docs(docs[::-1]).repartition(3), slices=8).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert len(rows) == len(docs) and all(0 <= r.taken <= 2 * r.size for r in rows)
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 15 for s in target)
    assert mixing.mix(make_docs([])).count() == 0


def test_heavier_documents_are_drawn_more_often(make_docs):
    # Junk symbols are made up for the test; both kinds have ten words.
    docs = make_docs([(i, ("word " if i % 2 else "*#*# ") * 10, "en", "a") for i in range(2000)])
    drawn = [r.doc_id % 2 for r in mixing.mix(docs, share=0.3).collect() if r.copies]
    assert sum(drawn) > 0.8 * len(drawn)
