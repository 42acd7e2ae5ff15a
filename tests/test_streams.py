"""Stream jobs replayed over the tables equal their batch definitions."""

import pytest

from reelpulse.plans import controls as ct
from reelpulse.plans import movies as mv
from reelpulse.plans import posts as ps
from reelpulse.plans import streams as st
from tests.compare import assert_same_rows
from tests.conftest import tables_dir

CASES = [
    ("posts_per_language", st.run_posts_per_language, ps.POSTS_PER_LANGUAGE_SQL),
    ("posts_per_language_total", st.run_posts_per_language_total, ps.POSTS_PER_LANGUAGE_TOTAL_SQL),
    ("tag_mentions_per_window", st.run_tag_mentions_per_window, ps.TAG_MENTIONS_PER_WINDOW_SQL),
    ("top_tag_per_window", st.run_top_tag_per_window, ps.TOP_TAG_PER_WINDOW_SQL),
    ("top_tags_per_window", st.run_top_tags_per_window, ps.TOP_TAGS_PER_WINDOW_SQL),
    ("tag_mentions_per_language_window", st.run_tag_mentions_per_language_window,
     ps.TAG_MENTIONS_PER_LANGUAGE_WINDOW_SQL),
    ("distinct_tags_per_window", st.run_distinct_tags_per_window, ps.DISTINCT_TAGS_PER_WINDOW_SQL),
    ("language_switch_state", st.run_language_switch_state, ct.LANGUAGE_SWITCH_STATE_SQL),
    ("merge_latest_ratings", st.run_merge_latest_ratings, mv.MERGE_LATEST_RATINGS_SQL),
    ("ingest_posts_stream", st.run_ingest_posts_stream, ps.PARSE_POSTS_SQL),
    ("posts_in_language", st.run_posts_in_language, ps.POSTS_IN_LANGUAGE_SQL),
    ("ingest_control_stream", st.run_ingest_control_stream, ct.INGEST_CONTROL_STREAM_SQL),
    ("gated_tags", st.run_gated_tags, ct.GATED_TAGS_SQL),
    ("gated_tag_counts_per_window", st.run_gated_tag_counts_per_window,
     ct.GATED_TAG_COUNTS_PER_WINDOW_SQL),
    ("current_posts", st.run_current_posts, ps.CURRENT_POSTS_SQL),
    ("distinct_posts", st.run_distinct_posts, ps.DISTINCT_POSTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_replay_matches_sql(spark, name, job, sql):
    d = tables_dir("odd")
    assert_same_rows(job(spark, d), d, sql)


def test_replay_reads_a_table_saved_as_part_files(spark, tmp_path):
    whole = tables_dir("odd")
    for table in ("posts", "language_controls"):
        spark.read.parquet(f"{whole}/{table}.parquet").repartition(3).write.parquet(
            str(tmp_path / f"{table}.parquet"))
    for job, sql in ((st.run_ingest_posts_stream, ps.PARSE_POSTS_SQL), (st.run_distinct_posts, ps.DISTINCT_POSTS_SQL),
                     (st.run_gated_tags, ct.GATED_TAGS_SQL)):
        assert_same_rows(job(spark, str(tmp_path)), whole, sql)
