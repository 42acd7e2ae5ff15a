"""Physical plans have the shape the jobs are designed for."""

import contextlib
import io
import re

import pytest

from reelpulse.plans import approx, controls, movies, posts
from reelpulse.sources import tables
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def d():
    return tables_dir("sf0.01")


def test_rating_stats_read_only_two_columns(spark, d):
    p = plan(movies.movie_rating_stats(tables.ratings(spark, d)))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", p)
    assert schemas == ["struct<movie_id:bigint,rating:double>"]
    assert "HashAggregate" in p


def test_top_rated_takes_ordered_before_broadcast_join(spark, d):
    p = plan(movies.run_top_rated_movies(spark, d))
    assert "TakeOrderedAndProject" in p and "BroadcastHashJoin" in p
    assert "struct<movie_id:bigint,title:string>" in p     # genres never read


def test_per_group_top_k_limits_before_shuffle(spark, d):
    p = plan(movies.run_top_k_per_band(spark, d))
    assert p.count("WindowGroupLimit") >= 2


def test_genre_average_reads_two_rating_columns(spark, d):
    assert "struct<movie_id:bigint,rating:double>" in plan(movies.run_avg_rating_by_genre(spark, d))


@pytest.mark.parametrize("job", [movies.run_avg_rating_by_genre, movies.run_ratings_without_movie])
def test_ratings_are_reduced_before_the_join(spark, d, job):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # a catalogue too large to broadcast
    try:
        p = plan(job(spark, d))
    finally:
        spark.conf.set(threshold, before)
    below_join = p[p.index("Join"):]
    assert "HashAggregate" in below_join[:below_join.index("Scan")]


@pytest.mark.parametrize("job", [movies.run_avg_rating_by_genre, movies.run_genre_pair_counts,
                                 posts.run_parse_posts, posts.run_tag_pair_counts,
                                 controls.run_asof_gated_posts,
                                 approx.run_approx_distinct_raters_per_genre])
def test_no_python_in_built_in_jobs(spark, d, job):
    p = plan(job(spark, d))
    assert not any(node in p for node in PYTHON_NODES)


def test_messages_are_parsed_once(spark, d):
    p = plan(posts.run_parse_posts(spark, d))
    physical = p.split("\n\n")[0]
    assert physical.count("Project") >= 1
    details = p[len(physical):]
    assert details.count("from_json(") == 1


BATCH_JOBS = [getattr(m, n) for m in (movies, posts, controls, approx) for n in dir(m)
              if n.startswith("run_")]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_cross_joins(spark, d, job):
    p = plan(job(spark, d))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
