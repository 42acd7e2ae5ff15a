"""Writers produce the promised files and refuse existing output folders."""

import os
import tempfile

import pytest

from reelpulse.plans import movies as mv
from reelpulse.plans import posts as ps
from reelpulse.sources import tables
from tests.conftest import tables_dir


def _new_path(name):
    return os.path.join(tempfile.mkdtemp(prefix="reelpulse-w-"), name)


def test_movie_lines_written_once(spark):
    d = tables_dir("odd")
    out = _new_path("movies")
    mv.write_movies_by_genre(tables.movies(spark, d), out)
    lines = spark.read.text(out)
    assert lines.count() == mv.movies_by_genre(tables.movies(spark, d)).count()
    assert lines.where(~lines.value.startswith("Movie{name=")).count() == 0
    with pytest.raises(Exception):
        mv.write_movies_by_genre(tables.movies(spark, d), out)


def test_post_lines_written(spark):
    d = tables_dir("odd")
    out = _new_path("posts")
    ps.write_post_lines(tables.posts(spark, d), out)
    assert spark.read.text(out).count() == ps.render_post_lines(tables.posts(spark, d)).count()


def test_tables_written(spark):
    d = tables_dir("odd")
    stats, enriched = _new_path("stats"), _new_path("enriched")
    mv.write_movie_rating_stats(tables.ratings(spark, d), stats)
    mv.write_enriched_ratings(tables.movies(spark, d), tables.ratings(spark, d), enriched)
    assert spark.read.parquet(stats).agg({"n": "sum"}).first()[0] == tables.ratings(spark, d).count()
    assert spark.read.parquet(enriched).count() == mv.enrich_ratings(
        tables.movies(spark, d), tables.ratings(spark, d)).count()
