"""Tag communities against a union-find over the same tag sets, item
similarity against its SQL, and the learned models on held-out data."""

import pytest
from pyspark.sql import functions as F

from reelpulse.operators import posts as po
from reelpulse.plans import graph, models
from reelpulse.sources import tables
from tests.conftest import tables_dir


def _union_find(tag_sets):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for tags in tag_sets:
        for t in tags:
            parent.setdefault(t, t)
        for t in tags[1:]:
            a, b = find(tags[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    return {t: (min(g), len(g)) for g in groups.values() for t in g}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tag_communities_match_union_find(spark, folder):
    d = tables_dir(folder)
    msgs = tables.posts(spark, d)
    got = {r.tag: (r.community, r.size) for r in graph.tag_communities(msgs).collect()}
    sets = [r.tags for r in po.post_tags(msgs, keep=[]).where(F.size("tags") > 0).collect()]
    assert got == _union_find(sets)


def test_tag_communities_on_a_chain(spark):
    # Made-up posts linking tags in a long chain, plus one isolated tag.
    rows = [(i, None, '{"entities":{"hashtags":[{"text":"t%03d"},{"text":"t%03d"}]}}' % (i, i + 1))
            for i in range(40)] + [(99, None, '{"entities":{"hashtags":[{"text":"solo"}]}}')]
    msgs = spark.createDataFrame(rows, "seq long, ts timestamp, value string")
    got = {r.tag: (r.community, r.size) for r in graph.tag_communities(msgs).collect()}
    assert got["t040"] == ("t000", 41) and got["solo"] == ("solo", 1)


def test_factors_keep_ids_beyond_32_bits(spark):
    big = 3_000_000_000
    rows = [(big + u, big + m, float(1 + (u + m) % 5), u) for u in range(6) for m in range(4)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, timestamp long")
    found = sorted((r.kind, r.id) for r in models.rating_matrix_factorization(ratings, rank=2, max_iter=2).collect())
    assert found == [("movie", big + m) for m in range(4)] + [("user", big + u) for u in range(6)]


def test_held_out_error_beats_the_mean(spark):
    row = models.run_predict_held_out_ratings(spark, tables_dir("sf0.01")).first()
    assert row.n > 0 and row.rmse < row.baseline_rmse


def test_recommendations_are_unrated_catalogue_movies(spark):
    d = tables_dir("odd")
    recs = models.recommend_movies_for_users(tables.movies(spark, d), tables.ratings(spark, d), k=5)
    rated = tables.ratings(spark, d).select("user_id", "movie_id")
    assert recs.join(rated, ["user_id", "movie_id"], "left_semi").isEmpty()
    assert recs.join(tables.movies(spark, d), "movie_id", "left_anti").isEmpty()
    per_user = recs.groupBy("user_id").agg(F.max("rank").alias("m"), F.count("*").alias("c"))
    assert per_user.where("m > 5 OR c > 5").isEmpty()


def test_language_classifier_held_out_accuracy(spark):
    row = models.language_accuracy(tables.posts(spark, tables_dir("sf0.01"))).first()
    assert row.n > 100 and row.accuracy > row.majority_accuracy + 0.1


def test_every_user_with_enough_candidates_gets_k(spark):
    d = tables_dir("odd")
    k = 5
    ratings = tables.ratings(spark, d)
    recs = models.recommend_movies_for_users(tables.movies(spark, d), ratings, k=k)
    users = ratings.select("user_id").distinct().count()
    per_user = recs.groupBy("user_id").count()
    assert per_user.count() == users
    assert per_user.where(F.col("count") != k).isEmpty()


def test_factors_reconstruct_ratings_better_than_the_mean(spark):
    d = tables_dir("odd")
    ratings = tables.ratings(spark, d)
    factors = models.rating_matrix_factorization(ratings)
    users = factors.where("kind = 'user'").select(F.col("id").alias("user_id"),
                                                  F.col("factors").alias("u"))
    items = factors.where("kind = 'movie'").select(F.col("id").alias("movie_id"),
                                                   F.col("factors").alias("v"))
    dot = F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    current = models.latest_ratings(ratings)
    mean = current.agg(F.avg("rating")).first()[0]
    scored = current.join(users, "user_id").join(items, "movie_id").withColumn("p", dot)
    row = scored.agg(F.sqrt(F.avg((F.col("p") - F.col("rating")) ** 2)).alias("rmse"),
                     F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("base"),
                     F.count("*").alias("n")).first()
    assert row.n == current.count() and row.rmse < row.base
