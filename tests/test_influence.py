"""Influence in the repost network.  All messages are made up for the tests."""

import datetime as dt
import json
import random

import numpy as np
import pytest

from reelpulse.plans import graph
from reelpulse.schemas import MESSAGES


def solved(links):
    """Scores from solving the equations directly."""
    names = sorted({n for link in links for n in link})
    n, place = len(names), {name: i for i, name in enumerate(names)}
    passes = np.zeros((n, n))
    for u, v in links:
        passes[place[v], place[u]] = 1
    sums = passes.sum(axis=0)
    passes = np.where(sums > 0, passes / np.maximum(sums, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("shape", ["random", "ring and star"])
def test_scores_equal_a_direct_solution(spark, shape):
    rng = random.Random(3)
    links = {("a", "b"), ("b", "c"), ("c", "a"), *((f"f{i}", "a") for i in range(40))}
    if shape == "random":
        links = {(f"u{int(rng.random() ** 3 * 60)}", f"u{int(rng.random() ** 2 * 80)}") for _ in range(300)}
    posts = [{"user": {"screen_name": u}, "text": f"RT @{v}: é"} for u, v in links] * 2
    posts += [{"user": {"screen_name": ""}, "text": "RT @x: a"}, {"text": "RT @x: a"}, {"user": 5, "text": "RT @x: a"},
              {"user": {"screen_name": "y"}, "text": "RT @: a"}, {"user": {"screen_name": "y"}, "text": " RT @x: a"},
              {"user": {"screen_name": "y"}, "text": "RT @x y: a"}, {"user": {"screen_name": "y"}, "text": "RT @y: a"}]
    rows = [(i, dt.datetime(2024, 1, 1), json.dumps(p)) for i, p in enumerate(posts)]
    found = {r.account: r for r in graph.repost_influence(spark.createDataFrame(rows, MESSAGES)).collect()}
    links = {(u, v) for u, v in links if u != v}
    expected = solved(links)
    assert set(found) == set(expected)
    assert all(found[a].score == pytest.approx(score, rel=1e-3) for a, score in expected.items())
    assert all(found[a].reposters == sum(v == a for _, v in links) for a in expected)


def test_no_reposts(spark):
    assert graph.repost_influence(spark.createDataFrame([], MESSAGES)).collect() == []
