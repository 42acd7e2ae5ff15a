"""Reliability of raters and the history before each rating."""

import random

import numpy as np
import pytest

from reelpulse.plans import raters
from reelpulse.schemas import RATINGS
from tests.compare import assert_same_rows
from tests.conftest import tables_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_history_matches_sql(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(raters.run_ratings_with_history(spark, d), d, raters.RATINGS_WITH_HISTORY_SQL)


def earlier(rows, who, timestamp):
    """Number and mean of the ratings before ``timestamp`` whose movie or user is ``who``; a missing value adds nothing to the sum."""
    values = [value or 0 for key, value, time in rows if key == who and time < timestamp]
    return len(values), sum(values) / len(values) if values else None


@pytest.fixture
def partitions(spark, request):
    """Few partitions leave no movie or user crowded, many make all of them so."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("partitions", [1, 4, 200], indirect=True)
def test_history_of_repeated_and_incomplete_ratings(spark, partitions):
    rng = random.Random(7)
    rows = [(rng.choice([1, 1, 2, 3, None]), rng.choice([7, 7, 8, 9, None]), rng.choice([0.5, 3.0, 5.0, None]),
             rng.choice([None, *(day * raters.DAY + second for day in range(-1, 4) for second in (0, 1, 86399))])) for _ in range(150)]
    rows += rows[:20]
    known = [r for r in rows if r[1] is not None and r[3] is not None]
    want = [(*r, *earlier([x[1:] for x in known], r[1], r[3]), *earlier([(x[0], *x[2:]) for x in known], r[0], r[3]))
            for r in known if r[0] is not None]
    found = raters.ratings_with_history(spark.createDataFrame(rows, RATINGS))
    assert found.columns == ["user_id", "movie_id", "rating", "timestamp", "movie_n", "movie_avg", "user_n", "user_avg"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def shuffled(plan):
    """Rows written to shuffles by a plan that has run."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled(plan.plan())
    below = plan.children()
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled(below.apply(i)) for i in range(below.size()))


def test_history_shuffles_each_rating_once_per_movie_and_user(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(50), rng.randrange(50), 3.0, rng.randrange(1000 * raters.DAY)) for _ in range(5000)]
    found = raters.ratings_with_history(spark.createDataFrame(rows, RATINGS))
    assert len(found.collect()) == len(rows)
    assert 2 * len(rows) <= shuffled(found._jdf.queryExecution().executedPlan()) < 2.2 * len(rows)


def solved(values):
    """Weights after so many steps that nothing changes any more."""
    users, movies = (sorted({key[i] for key in values}) for i in (0, 1))
    u, m = (np.array([names.index(key[i]) for key in values]) for i, names in enumerate((users, movies)))
    v = np.array(list(values.values()))
    score = np.bincount(m, v) / np.bincount(m)
    for _ in range(5000):
        weight = 1 / np.sqrt(0.25 + np.bincount(u, (v - score[m]) ** 2) / np.bincount(u))
        score = np.bincount(m, weight[u] * v) / np.bincount(m, weight[u])
    return dict(zip(users, weight)), dict(zip(movies, score))


def test_careless_raters_get_low_weights(spark, tmp_path):
    rng = random.Random(4)
    worth = [rng.choice([1.5, 3.0, 4.5]) for _ in range(30)]
    rows = [(user, movie, rng.choice([0.5, 5.0]) if user < 5 else worth[movie] + rng.choice([-0.5, 0, 0, 0.5]), 0)
            for user in range(40) for movie in range(30) if rng.random() < 0.5]
    rows += [(50, 99, 1.0, 0), (51, 99, 5.0, 0), (51, 98, 5.0, 0), (51, 98, 4.0, None), (52, 98, 0.5, 0)]  # movies with few raters
    values = {}
    for user, movie, rating, _ in rows:
        values.setdefault((user, movie), []).append(rating)
    weights, scores = solved({key: np.mean(v) for key, v in values.items()})
    found = {r.user_id: r for r in raters.rater_reliability(spark.createDataFrame(rows, RATINGS), f"{tmp_path}/scores").collect()}
    assert {u: r.weight for u, r in found.items()} == pytest.approx(weights, rel=1e-3)
    assert all(r.movies == sum(key[0] == u for key in values) for u, r in found.items())
    assert max(found[u].weight for u in range(5)) < min(found[u].weight for u in range(5, 40))
    assert {r.movie_id: r.score for r in spark.read.parquet(f"{tmp_path}/scores").collect()} == pytest.approx(scores, rel=1e-2)


def test_no_ratings(spark, tmp_path):
    none = spark.createDataFrame([], RATINGS)
    assert raters.rater_reliability(none, f"{tmp_path}/scores").collect() == []
    assert raters.ratings_with_history(none).collect() == []
