"""Time-based jobs give the same instants whatever the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.plans import movies as mv
from reelpulse.plans import posts as ps
from reelpulse.sources import tables
from tests.conftest import tables_dir

JOBS = [
    ("tag_trend_per_hour", lambda s, d: ps.tag_trend_per_hour(tables.posts(s, d))),
    ("posts_per_language", lambda s, d: ps.posts_per_language(tables.posts(s, d))),
    ("late_arrivals_per_window", lambda s, d: ps.late_arrivals_per_window(tables.posts(s, d))),
    ("ratings_per_month", lambda s, d: mv.ratings_per_month(tables.ratings(s, d))),
    ("genre_rating_by_year", lambda s, d: mv.genre_rating_by_year(tables.movies(s, d),
                                                                 tables.ratings(s, d))),
]


def _instants(df):
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_results_do_not_depend_on_session_zone(spark, name, job):
    d = tables_dir("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _instants(job(spark, d))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = _instants(job(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
